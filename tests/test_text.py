import math
import tempfile

import pytest
from pyspark.sql import functions as F

from contrail.operators import text as tx
from contrail.plans import text_queries as q
from contrail.sources.tables import read_table
from tests.helpers import check_against_sql, shuffled_rows

# Lines of made-up prose with the separators and oddities the tokenizer must respect.
LINES = [
    "map Map map, map", "  quiet night\towl", "apple pear", "", "only", '"quoted ñu Ölm 9pm',
    "Never again", "mid word\x0bvertical　wide", "ño decomposed", "ｍ full-width",
    "tab\tq\fpage\rret",
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("f", i, v) for i, v in enumerate(LINES)], "src_file string, line_no long, value string")


def test_word_count_hand_lines(lines):
    got = {r.word: (r.n, r.bucket) for r in tx.word_count(lines).collect()}
    assert got == {
        "map": (2, 0), "Map": (1, 0), "map,": (1, 0), "quiet": (1, 4), "night": (1, 1), "owl": (1, 2),
        "pear": (1, 3), "only": (1, 2), "Never": (1, 1), "mid word\x0bvertical　wide": (1, 0),
        "ño": (1, 1), "q": (1, 4), "page": (1, 3),
    }


def test_first_and_second_tokens(lines):
    first = {r.word: r.n for r in tx.first_token_count(lines).collect()}
    assert first == {"map": 1, "quiet": 1, "only": 1, "Never": 1, "mid word\x0bvertical　wide": 1, "ño": 1}
    second = {r.word: r.bucket for r in tx.second_token_count(lines).collect()}
    assert second == {"Map": 0, "night": 1, "again": -1, "decomposed": -1}


def test_per_line_sums_to_total(lines):
    per_line = tx.word_count_by(lines, ["src_file", "line_no"]).groupBy("word").sum("n").collect()
    total = {r.word: r.n for r in tx.word_count(lines).collect()}
    assert {r[0]: r[1] for r in per_line} == total


def test_case_folded(lines):
    got = {r.word: r.n for r in tx.case_folded_count(lines).collect()}
    assert got["map"] == 3 and got["map,"] == 1


def test_empty_input(spark):
    empty = spark.createDataFrame([], "value string")
    assert tx.word_count(empty).count() == 0


@pytest.mark.parametrize("name", [
    "word_count_job", "word_count_per_line", "word_count_per_file", "word_count_all_tokens",
    "word_count_case_folded", "top_words_per_initial", "line_tokens", "word_count_first_token_job",
    "word_count_second_token_job", "approx_top_words", "speech_collocations",
])
def test_queries_match_reference_sql(spark, sf_small, name):
    df = getattr(q, name)(spark, sf_small)
    check_against_sql(df, getattr(q, name.upper() + "_SQL"), sf_small)


def test_distinct_estimate_close(spark, sf_mid):
    est = q.approx_distinct_words(spark, sf_mid).collect()[0].n_distinct
    exact = q.word_count_job(spark, sf_mid).count()
    assert abs(est - exact) <= 0.02 * exact


def test_keywords_weigh_rare_words(spark, sf_small):
    rows = [("a", "to be to"), ("b", "to go"), ("c", " ")]
    got = {(r.src_file, r.word): (r.n, r.n_files, round(r.weight, 4), r["rank"]) for r in tx.keywords(spark.createDataFrame(rows, "src_file string, value string")).collect()}
    assert got == {("a", "to"): (2, 2, 0.0, 2), ("a", "be"): (1, 1, 0.6931, 1), ("b", "to"): (1, 2, 0.0, 2), ("b", "go"): (1, 1, 0.6931, 1)}
    check_against_sql(q.speech_keywords(spark, sf_small), q.SPEECH_KEYWORDS_SQL, sf_small)


def test_related_files_by_hand(spark):
    # "the" is in every file and weighs nothing; c and d use the same words equally often.
    rows = [("a", "the sea sea"), ("b", "the sea hill"), ("c", "the fox"), ("d", "fox the"), ("e", "the"), ("f", "")]
    found = tx.related_files(spark.createDataFrame(rows, "src_file string, value string")).collect()
    got = {(r.src_file, r.other_file): (r.similarity, r["rank"]) for r in found}
    sea, hill = math.log(5 / 2), math.log(5)
    near = round(sea / math.hypot(sea, hill), 9)
    assert got == {("a", "b"): (near, 1), ("b", "a"): (near, 1), ("c", "d"): (1.0, 1), ("d", "c"): (1.0, 1)}
    assert tx.related_files(spark.createDataFrame([], "src_file string, value string")).count() == 0


def test_related_files_shuffle_no_weights_for_each_pair_of_blocks(spark):
    # 12 made-up files of 200 words, half of them shared with the next file; 7 blocks
    rows = [(f"f{i}", " ".join(f"w{w}" for w in range(100 * i, 100 * i + 200))) for i in range(12)]
    found = tx.related_files(spark.createDataFrame(rows, "src_file string, value string"), block_files=2)
    assert 22 <= shuffled_rows(found) <= 12 * 7 * 5


@pytest.mark.parametrize("sizes", [{}, {"block_files": 2}, {"block_words": 300}])
def test_related_files_in_any_blocks(spark, sf_mid, sizes):
    lines = read_table(spark, sf_mid, "speech_lines")
    # More, shorter files than the table has, so that they need several blocks.
    lines = lines.withColumn("src_file", F.concat_ws("/", "src_file", (F.col("line_no") % 3).cast("string")))
    with tempfile.TemporaryDirectory() as folder:
        lines.toPandas().to_parquet(f"{folder}/speech_lines.parquet")
        check_against_sql(tx.related_files(lines, **sizes), q.RELATED_SPEECHES_SQL, folder)
