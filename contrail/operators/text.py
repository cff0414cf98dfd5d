"""Word counts over text lines.

Tokens are maximal runs of characters other than space, tab, LF, CR and form feed. A word
qualifies when its first character is one of the chosen ASCII initials in either case; words are
kept exactly as written. Every count is ``explode`` + ``groupBy().count()``: Spark combines
counts inside each task before the shuffle, so a very frequent word never piles up in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from contrail.functions.text import DEFAULT_LETTERS, initial_bucket, starts_with_any, token_at, tokens
from contrail.session import checkpointed

#: Words whose weights are multiplied at a time where files are compared.
TOGETHER = 2048


def line_tokens(lines: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    """One row per token with its 1-based position in the line."""
    return lines.select(*keep, F.posexplode(tokens(F.col(value))).alias("pos", "token")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("pos"), "token"
    )


def words(lines: DataFrame, keep: list[str] = (), value: str = "value") -> DataFrame:
    return lines.select(*keep, F.explode(tokens(F.col(value))).alias("word"))


def qualifying_words(lines: DataFrame, keep: list[str] = (), letters: str = DEFAULT_LETTERS, value: str = "value") -> DataFrame:
    return words(lines, keep, value).where(starts_with_any("word", letters))


def with_bucket(counts: DataFrame, letters: str = DEFAULT_LETTERS) -> DataFrame:
    return counts.withColumn("bucket", initial_bucket("word", letters))


def word_count(lines: DataFrame, letters: str = DEFAULT_LETTERS, value: str = "value") -> DataFrame:
    """(word, n, bucket) for every qualifying word."""
    counts = qualifying_words(lines, (), letters, value).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return with_bucket(counts, letters)


def word_count_by(lines: DataFrame, keys: list[str], letters: str = DEFAULT_LETTERS, value: str = "value") -> DataFrame:
    """Qualifying word counts per ``keys`` (a line's id, a file, ...)."""
    return qualifying_words(lines, keys, letters, value).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))


def first_token_count(lines: DataFrame, letters: str = DEFAULT_LETTERS, value: str = "value") -> DataFrame:
    """Counts of each line's first token, when it qualifies."""
    first = lines.select(token_at(F.col(value), 0).alias("word")).where(starts_with_any("word", letters))
    return with_bucket(first.groupBy("word").agg(F.count(F.lit(1)).alias("n")), letters)


def second_token_count(lines: DataFrame, letters: str = DEFAULT_LETTERS, value: str = "value") -> DataFrame:
    """Counts of the second token of lines whose first token qualifies; any second initial
    counts, and a second word outside the initials gets bucket -1."""
    t = lines.select(tokens(F.col(value)).alias("t"))
    second = t.where(starts_with_any(F.get("t", 0), letters) & F.get("t", 1).isNotNull()).select(F.get("t", 1).alias("word"))
    return with_bucket(second.groupBy("word").agg(F.count(F.lit(1)).alias("n")), letters)


def all_token_count(lines: DataFrame, value: str = "value") -> DataFrame:
    return words(lines, (), value).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def case_folded_count(lines: DataFrame, letters: str = DEFAULT_LETTERS, value: str = "value") -> DataFrame:
    """Qualifying words lower-cased (Unicode case mapping) and counted together."""
    w = qualifying_words(lines, (), letters, value).select(F.lower("word").alias("word"))
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_per_bucket(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each bucket, ties to the smaller word in binary order.
    The window's row limit is applied inside each task before the shuffle."""
    w = Window.partitionBy("bucket").orderBy(F.col("n").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("bucket", F.col("rank").cast("int").alias("rank"), "word", "n")


def heavy_hitters(lines: DataFrame, support: float = 0.001, letters: str = DEFAULT_LETTERS, value: str = "value") -> DataFrame:
    """(word, n_est) for every qualifying word whose count is at least ``support`` of all
    qualifying tokens.

    The counts are exact -- the distributed count with map-side combining costs one shuffle of
    per-task distinct words -- so the estimate error is zero, inside any allowed band.
    """
    counts = qualifying_words(lines, (), letters, value).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * support).select("word", F.col("n").alias("n_est"))


def distinct_words_estimate(lines: DataFrame, letters: str = DEFAULT_LETTERS, value: str = "value", lg_k: int = 16) -> DataFrame:
    """Approximate count of distinct qualifying words from mergeable HLL sketches (2^lg_k
    registers, about 0.4% relative error at lg_k = 16); one sketch per task is merged."""
    w = qualifying_words(lines, (), letters, value)
    return w.agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("long").alias("n_distinct"))


def keywords(lines: DataFrame, value: str = "value") -> DataFrame:
    """(src_file, word, n, n_files, weight, rank): each file's words by how often it uses them and how few
    other files do, weight = n * ln(files / files with the word); a word of every file weighs 0.

    The counts per file are stored once, then read for the files of each word and joined back."""
    counts = checkpointed(words(lines, ["src_file"], value).groupBy("src_file", "word").agg(F.count(F.lit(1)).alias("n")))
    n_all = counts.select("src_file").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"))
    weighed = counts.join(spread, "word").withColumn("weight", F.col("n") * F.log(F.lit(n_all) / F.col("n_files")))
    best_first = Window.partitionBy("src_file").orderBy(F.col("weight").desc(), F.col("word"))
    return weighed.select("src_file", "word", "n", "n_files", "weight", F.row_number().over(best_first).cast("int").alias("rank"))


def _packed(rows: pd.DataFrame) -> pd.DataFrame:
    """The files of a block as one row: its words and files in order and, word by word, each weight as a share of its file's length."""
    rows = rows.sort_values("word", kind="stable")
    word, words = pd.factorize(rows["word"])
    file, files = pd.factorize(rows["src_file"], sort=True)
    share = rows["weight"].to_numpy() / np.sqrt(np.bincount(file, rows["weight"] ** 2))[file]
    packed = {"word": word.astype(np.int32).tobytes(), "file": file.astype(np.int32).tobytes(), "share": share.tobytes()}
    return pd.DataFrame([{"block": rows["block"].iloc[0], "words": list(words), "files": list(files), **packed}])


def _slices(block: Row, numbers: np.ndarray) -> Iterator[np.ndarray]:
    """Shares by file and word for the words that have a number, ``TOGETHER`` words at a time; numbers rise with the words."""
    word = numbers[np.frombuffer(block.word, np.int32)]
    known = word >= 0
    word, file, share = word[known], np.frombuffer(block.file, np.int32)[known], np.frombuffer(block.share)[known]
    cuts = np.searchsorted(word, np.arange(0, numbers.max() + 1 + TOGETHER, TOGETHER))
    for start, stop in zip(cuts, cuts[1:], strict=False):
        shares = np.zeros((len(block.files), TOGETHER))
        shares[file[start:stop], word[start:stop] % TOGETHER] = share[start:stop]
        yield shares


def _nearest(one: Row, other: Row, k: int) -> Iterator[tuple[str, str, float]]:
    """For each file of two blocks, the ``k`` nearest of the other block, or of its own if both are the same."""
    place = pd.Index(one.words).get_indexer(other.words)
    shared = place >= 0
    numbers, other_numbers = np.full(len(one.words), -1), np.where(shared, np.cumsum(shared) - 1, -1)
    numbers[place[shared]] = np.arange(shared.sum())
    cosines = np.zeros((len(one.files), len(other.files)))
    for shares, other_shares in zip(_slices(one, numbers), _slices(other, other_numbers), strict=True):
        cosines += shares @ other_shares.T
    cosines = np.minimum(cosines.round(9), 1.0)
    if one.block == other.block:
        cosines = np.triu(cosines, 1)
        sides = [(one.files, one.files, cosines + cosines.T)]
    else:
        sides = [(one.files, other.files, cosines), (other.files, one.files, cosines.T)]
    for files, others, found in sides:
        # Names are in order, so the smaller one comes first among equals.
        best = np.argsort(-found, axis=1, kind="stable")[:, :k]
        for file, columns, similarities in zip(files, best, np.take_along_axis(found, best, axis=1), strict=True):
            yield from ((file, others[c], float(s)) for c, s in zip(columns, similarities, strict=True) if s > 0)


def related_files(lines: DataFrame, k: int = 5, block_files: int = 500, block_words: int = 500_000, value: str = "value") -> DataFrame:
    """(src_file, other_file, similarity, rank): the ``k`` other files nearest to each by the cosine of their ``keywords`` weights.

    Only similarities above 0 count, so a file may have fewer; ties go to the smaller name. Files are dealt over blocks of about
    ``block_files`` files and ``block_words`` weights, which are stored once. A task reads two stored blocks and passes on only the
    ``k`` nearest of each file, so weights are shuffled once however many blocks there are. Memory is bounded
    however many files share a word; the comparing grows with the square of the number of blocks, as every pair is compared."""
    spark = lines.sparkSession
    weights = checkpointed(keywords(lines, value).where("weight > 0 and src_file is not null").select("src_file", "word", "weight"))
    n_files, n_weights = weights.groupBy("src_file").agg(F.count("*").alias("n")).agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks = 1 + max(n_files // block_files, n_weights // block_words)
    dealt = weights.withColumn("block", F.pmod(F.xxhash64("src_file"), F.lit(blocks))).repartition(blocks, "block")
    packed = dealt.groupBy("block").applyInPandas(_packed, "block long, words array<string>, files array<string>, word binary, file binary, share binary")
    stored = checkpointed(packed).rdd
    pairs = stored.cartesian(stored).filter(lambda pair: pair[0].block <= pair[1].block)
    found = spark.createDataFrame(pairs.flatMap(lambda pair: _nearest(*pair, k)), "src_file string, other_file string, similarity double", verifySchema=False)
    nearest = Window.partitionBy("src_file").orderBy(F.col("similarity").desc(), "other_file")
    return found.withColumn("rank", F.row_number().over(nearest).cast("int")).where(F.col("rank") <= k)


def collocations(lines: DataFrame, value: str = "value") -> DataFrame:
    """(word, next_word, n, weight) for every pair of neighbouring tokens of a line, weight = n * ln(n * pairs / (a * b)) with
    a pairs that begin with the word and b that end with the next one.

    Pairs are counted once and stored; how often a word begins or ends one follows from those counts."""
    found = tokens(F.col(value))
    pairs = F.arrays_zip(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))).alias("word"), F.slice(found, 2, F.size(found)).alias("next_word"))
    counts = lines.select(F.explode(pairs).alias("pair")).groupBy("pair.word", "pair.next_word").agg(F.count("*").alias("n"))
    counts = checkpointed(counts)
    n_all = counts.agg(F.sum("n")).first()[0]
    begins = checkpointed(counts.groupBy("word").agg(F.sum("n").cast("double").alias("a")))
    ends = checkpointed(counts.groupBy("next_word").agg(F.sum("n").cast("double").alias("b")))
    weight = F.col("n") * F.log(F.col("n") * F.lit(n_all).cast("double") / (F.col("a") * F.col("b")))
    return counts.join(begins, "word").join(ends, "next_word").select("word", "next_word", "n", weight.alias("weight"))
