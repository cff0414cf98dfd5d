"""Removal of repeated passages with a suffix array over lines.

Every text is a sequence of lines, and every line that occurs more than once gets an integer: the place
in the suffix array where the suffixes that begin with it start. Prefix doubling then joins the
intervals of two adjacent runs of 2**k lines into the interval of a run of 2**(k+1): its place is that of the
first run plus the number of suffixes that go on with something smaller. A run that occurs
once has no interval and drops out, so each step handles fewer rows than the one before.

Suffixes whose longest common prefix holds at least ``min_words`` words form an interval too, the one where two
overlapping runs of 2**k lines agree. Its first suffix in reading order stays; the others begin
later copies. Such copies from each line on and up to each line add up to the whole repeated run, however
long it is.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import running_total, stored, with_groups, word_count

#: Words that a run of lines must have to count as a repeated passage.
MIN_WORDS = 50

ASCII_BLANKS = " \t\n\x0b\x0c\r"


def _intervals(runs: DataFrame, within: str | None, following: str, name: str, order: Column) -> DataFrame:
    """For every run that occurs more than once, the start ``name`` of its interval of the suffix array.

    ``runs`` has a row per suffix: the interval ``within`` which it lies so far, and what follows.
    """
    keys = [within] if within else []
    counts = runs.groupBy(*keys, following).agg(F.count("*").alias("n")).where("n > 1").withColumn("order", order)
    placed = running_total(counts, F.col("n"), "smaller", keys, "order", [following])
    start = F.col("smaller") + F.col(within) if within else F.col("smaller")
    return placed.select(*keys, following, start.alias(name))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc`` (doc_id, text_hash), ``first`` and ``last``: runs of lines that are later copies.

    Counts only lines with words, from 0; both ends are included. Runs overlap where a copy is longer
    than ``min_words``. Documents are read in the order of id and text hash, nulls first; rows equal in both
    are one document.
    """
    content = F.transform(F.split("text", "\n"), lambda x: F.struct(word_count(x).alias("words"), F.unhex(F.md5(x)).alias("id")))
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")
    lines = docs.select(doc, F.posexplode(F.filter(content, lambda x: x["words"] > 0)).alias("at", "line"))
    lines = lines.select("doc", F.col("at").cast("long").alias("at"), "line.words", "line.id")
    rows = stored(lines.join(_intervals(lines, None, "id", "run0", F.xxhash64("id")), "id").drop("id"), "repeated-lines")
    # Interval starts fill the range up to the number of rows; as an order they take the top bits.
    spare = 63 - rows.count().bit_length()
    runs = 1
    while 1 << runs <= min_words:
        run, ahead = f"run{runs - 1}", Window.partitionBy("doc").orderBy("at").rangeBetween(1 << runs - 1, 1 << runs - 1)
        pairs = rows.withColumn("next", F.first(run).over(ahead))
        known = pairs.where(F.col(run).isNotNull() & F.col("next").isNotNull())
        longer = _intervals(known, run, "next", f"run{runs}", F.shiftleft("next", spare))
        rows = stored(pairs.join(longer, [run, "next"], "left").drop("next"), "repeated-lines")
        runs += 1
    return _later_copies(rows, runs, min_words)


def _later_copies(rows: DataFrame, runs: int, min_words: int) -> DataFrame:
    """The shortest passages of ``min_words`` from each line on and up to each line, if they occur and have
    occurred before. The former cover a repeated run up to its last lines, the latter those too."""
    lines = Window.partitionBy("doc")
    before = lines.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("stop", F.sum("words").over(before)).withColumn("start", F.col("stop") - F.col("words"))
    rows = rows.withColumn("runs", F.array(*[f"run{k}" for k in range(runs)]))
    line = F.struct("at", "start", "stop", "words", "runs")
    onward = F.last(F.struct("at", "stop", "words")).over(lines.orderBy("start").rangeBetween(0, min_words - 1))
    back = F.first(line).over(lines.orderBy("stop").rangeBetween(1 - min_words, 0))
    ends = rows.select("doc", F.col("at").alias("tail_at"), F.col("runs").alias("tails"))

    def passage(first: Column, last: Column) -> Column:
        return F.struct(first["at"].alias("at"), last["at"].alias("last"), (last["stop"] - first["start"]).alias("words"), last["words"].alias("last_words"), first["runs"].alias("runs"))

    found = rows.select("doc", line.alias("line"), onward.alias("onward"), back.alias("back"))
    onward, back = passage(F.col("line"), F.col("onward")), passage(F.col("back"), F.col("line"))
    # A passage that is the shortest from both ends counts once.
    both = F.array(onward, F.when(back["words"] - back["last_words"] >= min_words, back))
    length = F.col("last") - F.col("at") + 1
    # Two runs of 2**k lines, from either end, cover the passage.
    k = (F.length(F.bin(length)) - 1).alias("k")
    passages = (
        found.select("doc", F.explode(F.filter(both, lambda p: p["words"] >= min_words)).alias("passage")).select("doc", "passage.*")
        .where(length < 1 << runs)
        .select("doc", "at", "last", length.alias("length"), "runs", k)
        .withColumn("tail_at", F.expr("last - shiftleft(1L, k) + 1"))
        .join(ends, ["doc", "tail_at"])
        .select("doc", "at", "last", "length", F.get("runs", F.col("k")).alias("head"), F.get("tails", F.col("k")).alias("tail"))
        .where("head is not null and tail is not null")
    )
    passages = stored(passages, "passages")
    interval = ["length", "head", "tail"]
    later = with_groups(passages, interval, F.struct("doc", "at"), least=2).where(F.struct("doc", "at") != F.col("first"))
    # Where a passage repeats itself, a copy may begin inside the first one, whose lines stay.
    own_end = F.when(F.col("first.doc") == F.col("doc"), F.col("first.at") + F.col("length"))
    return later.select("doc", F.greatest("at", own_end).alias("first"), "last")


def _without(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """Texts without the given runs of lines, and how many lines went."""
    out = []
    for text, own in zip(texts, runs, strict=True):
        if text is None:
            out.append((None, 0))
            continue
        kept, at, gone = [], 0, 0
        spans = sorted((r["first"], r["last"]) for r in own)
        end = 0  # lines with words before this number are covered by the runs so far
        begin = 0
        for line in text.split("\n"):
            if not line.strip(ASCII_BLANKS):
                kept.append(line)
                continue
            while begin < len(spans) and spans[begin][0] <= at:
                end = max(end, spans[begin][1] + 1)
                begin += 1
            if at < end:
                gone += 1
            else:
                kept.append(line)
            at += 1
        out.append(("\n".join(kept) if any(line.strip(ASCII_BLANKS) for line in kept) else "", gone))
    return pd.DataFrame(out, columns=["text", "removed"])


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` (with doc_id and text) without later copies of passages, and ``removed_lines``.

    Of every passage of at least ``min_words`` words in whole lines, the first copy stays, within a document as
    across documents. Shorter repeats stay. A text of which nothing is left becomes empty; null stays
    null. All rows are returned, with their other columns; repeated rows are treated alike.
    """
    runs = repeated_passages(docs.select("doc_id", "text"), min_words)
    runs = runs.groupBy(F.col("doc").alias("__doc")).agg(F.collect_list(F.struct("first", "last")).alias("__runs"))
    rows = docs.withColumn("__doc", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))).join(runs, "__doc", "left")
    changed = F.col("__runs").isNotNull()
    without = F.pandas_udf(_without, "struct<text string, removed int>")
    rows = rows.withColumn("__new", without(F.when(changed, F.col("text")), F.col("__runs")))
    return rows.withColumns({"text": F.when(changed, F.col("__new.text")).otherwise(F.col("text")), "removed_lines": F.col("__new.removed")}).drop("__doc", "__runs", "__new")
