"""Word-count queries over the stored ``speech_lines`` table (src_file, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import text as tx
from contrail.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "speech_lines")


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word with an initial m to q, its count and its initial's bucket (0 to 4)."""
    return tx.word_count(_lines(spark, data_dir))


def word_count_first_token_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.first_token_count(_lines(spark, data_dir))


def word_count_second_token_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.second_token_count(_lines(spark, data_dir))


def word_count_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.word_count_by(_lines(spark, data_dir), ["src_file", "line_no"])


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.word_count_by(_lines(spark, data_dir), ["src_file"])


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.line_tokens(_lines(spark, data_dir), ["src_file", "line_no"])


def word_count_all_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.all_token_count(_lines(spark, data_dir))


def speech_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each speech file is about: its words weighed by use in it against use in other files."""
    return tx.keywords(_lines(spark, data_dir))


def related_speeches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each speech file, the five other files most like it in what they are about."""
    return tx.related_files(_lines(spark, data_dir))


def speech_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of neighbouring words, with how much more often it occurs than chance would have it."""
    return tx.collocations(_lines(spark, data_dir))


def top_words_per_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.top_per_bucket(tx.word_count(_lines(spark, data_dir)), 10)


def word_count_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.case_folded_count(_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.heavy_hitters(_lines(spark, data_dir), 0.001)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.distinct_words_estimate(_lines(spark, data_dir))


# Reference SQL. DuckDB's regexp_split_to_array follows RE2 syntax; \f is written as \x0c.
_TOKENS = r"""
WITH t AS (
  SELECT src_file, line_no, unnest(list_filter(regexp_split_to_array(value, '[ \t\n\r\x0c]+'), lambda x: x <> '')) AS word
  FROM speech_lines
),
q AS (SELECT * FROM t WHERE regexp_matches(word, '^[m-qM-Q]'))
"""
_BUCKET = "CAST(strpos('mnopq', lower(substr(word, 1, 1))) - 1 AS INTEGER)"

WORD_COUNT_JOB_SQL = _TOKENS + f"SELECT word, CAST(count(*) AS BIGINT) AS n, {_BUCKET} AS bucket FROM q GROUP BY word"

WORD_COUNT_PER_LINE_SQL = _TOKENS + "SELECT src_file, line_no, word, CAST(count(*) AS BIGINT) AS n FROM q GROUP BY 1, 2, 3"

WORD_COUNT_PER_FILE_SQL = _TOKENS + "SELECT src_file, word, CAST(count(*) AS BIGINT) AS n FROM q GROUP BY 1, 2"

WORD_COUNT_ALL_TOKENS_SQL = _TOKENS + "SELECT word, CAST(count(*) AS BIGINT) AS n FROM t GROUP BY 1"

WORD_COUNT_CASE_FOLDED_SQL = _TOKENS + "SELECT lower(word) AS word, CAST(count(*) AS BIGINT) AS n FROM q GROUP BY 1"

TOP_WORDS_PER_INITIAL_SQL = _TOKENS + f"""
, c AS (SELECT word, count(*) AS n, {_BUCKET} AS bucket FROM q GROUP BY word)
SELECT bucket, CAST(rank AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY n DESC, word) AS rank FROM c
) WHERE rank <= 10
"""

LINE_TOKENS_SQL = r"""
SELECT src_file, line_no, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT src_file, line_no, unnest(generate_series(1, len(toks))) AS pos, unnest(toks) AS token
  FROM (SELECT src_file, line_no, list_filter(regexp_split_to_array(value, '[ \t\n\r\x0c]+'), lambda x: x <> '') AS toks
        FROM speech_lines)
)
"""

_FIRST_TWO = r"""
WITH t AS (
  SELECT list_filter(regexp_split_to_array(value, '[ \t\n\r\x0c]+'), lambda x: x <> '') AS toks FROM speech_lines
)
"""

WORD_COUNT_FIRST_TOKEN_JOB_SQL = _FIRST_TWO + f"""
, q AS (SELECT toks[1] AS word FROM t WHERE len(toks) >= 1 AND regexp_matches(toks[1], '^[m-qM-Q]'))
SELECT word, CAST(count(*) AS BIGINT) AS n, {_BUCKET} AS bucket FROM q GROUP BY word
"""

WORD_COUNT_SECOND_TOKEN_JOB_SQL = _FIRST_TWO + f"""
, q AS (SELECT toks[2] AS word FROM t WHERE len(toks) >= 2 AND regexp_matches(toks[1], '^[m-qM-Q]'))
SELECT word, CAST(count(*) AS BIGINT) AS n, {_BUCKET} AS bucket FROM q GROUP BY word
"""

APPROX_TOP_WORDS_SQL = _TOKENS + """
, c AS (SELECT word, count(*) AS n FROM q GROUP BY word)
SELECT word, CAST(n AS BIGINT) AS n_est FROM c WHERE n >= 0.001 * (SELECT sum(n) FROM c)
"""

SPEECH_KEYWORDS_SQL = r"""
WITH t AS (SELECT src_file, unnest(regexp_split_to_array(value, '[ \t\n\r\x0c]+')) AS word FROM speech_lines),
c AS (SELECT src_file, word, count(*) AS n FROM t WHERE word <> '' GROUP BY ALL),
w AS (
  SELECT *, count(*) OVER (PARTITION BY word) AS n_files, (SELECT count(*) FROM (SELECT DISTINCT src_file FROM c)) AS files FROM c
),
x AS (SELECT src_file, word, n, n_files, n * ln(files / n_files) AS weight FROM w)
SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY weight DESC, word) AS rank FROM x
"""

RELATED_SPEECHES_SQL = f"""
WITH k AS ({SPEECH_KEYWORDS_SQL}),
u AS (SELECT src_file, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY src_file)) AS share FROM k WHERE weight > 0),
s AS (
  SELECT a.src_file, b.src_file AS other_file, round(least(sum(a.share * b.share), 1), 9) AS similarity
  FROM u a JOIN u b ON a.word = b.word AND a.src_file <> b.src_file GROUP BY 1, 2
)
SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY similarity DESC, other_file) AS rank FROM s WHERE similarity > 0 QUALIFY rank <= 5
"""

SPEECH_COLLOCATIONS_SQL = r"""
WITH t AS (SELECT list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda x: x <> '') AS t FROM speech_lines),
p AS (SELECT unnest(list_zip(t[:-2], t[2:])) AS p FROM t WHERE len(t) > 1),
c AS (SELECT p[1] AS word, p[2] AS next_word, count(*) AS n FROM p GROUP BY 1, 2)
SELECT word, next_word, n, n * ln(n * sum(n) OVER () / (sum(n) OVER (PARTITION BY word)::DOUBLE * sum(n) OVER (PARTITION BY next_word))) AS weight FROM c
"""
