"""Mixing sources to target weights along a training run.

Every source has a target number of words and a schedule: the rate at which the run draws on it at
time t, from 0 (start) to 1 (end). The integral of the rate is the source's cumulative demand. A document's
place in its source, counted in words, is looked up in the inverse of that demand, which gives the time
at which the run reaches the document. Sorting all documents by that time gives the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import running_total, stored, word_count

#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5.0, 2.0, 1.0)
#: Rate at the start of a run for each of these weights, as a multiple of the mean rate; the rate
#: changes evenly to 2 minus that. Heavy sources lead, light ones are kept for the end.
START_RATES = (1.4, 1.0, 0.6)
#: Words the mix takes, as a multiple of all words there are.
SHARE = 1.5
#: How often a source may be repeated.
LIMIT = 2


def source_targets(sources: DataFrame, share: float = SHARE, limit: int = LIMIT, weights: tuple[float, ...] = WEIGHTS, start_rates: tuple[float, ...] = START_RATES) -> DataFrame:
    """``sources`` (source, source_size) with ``target`` and ``start_rate``.

    Together the targets are ``share`` of all words, split by weight. None exceeds ``limit`` times
    its source's size; what a source can't give goes to the others by their weights. With
    the sources ordered by limit per weight, those at their limit come first, so one pass of running
    sums finds the words per unit of weight for the rest. The table has a row per source.
    """
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)

    def pick(values: tuple[float, ...]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), place + 1)

    rows = sources.select("source", "source_size", pick(weights).alias("weight"), pick(start_rates).alias("start_rate"))
    most = F.col("source_size") * float(limit)
    by_ratio = Window.orderBy(most / F.col("weight"), F.asc_nulls_last("source"))
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) * float(share) - (F.sum(most).over(by_ratio.rowsBetween(Window.unboundedPreceding, 0)) - most)
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("unit", left / weight_left)
    fits = F.when(F.col("unit") <= most / F.col("weight"), F.col("unit"))
    unit = F.coalesce(F.max(fits).over(whole), F.lit(float("inf")))
    return rows.withColumn("target", F.least(most, unit * F.col("weight"))).select("source", "source_size", "target", "start_rate")


def run_time(words_before: Column, target: Column, start_rate: Column) -> Column:
    """Time at which a run has taken ``words_before`` words of a source: the inverse of the demand
    ``target * (r * t + (1 - r) * t**2)``, with r the start rate."""
    done = words_before / target
    return F.least(F.lit(1.0), 2 * done / (start_rate + F.sqrt(start_rate * start_rate + 4 * (1 - start_rate) * done)))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", limit: int = LIMIT, **options) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_hash, size, source, source_size, target, taken, copies.

    ``copies`` lists the times at which the run takes the document, always as a whole, and ``taken`` its words
    in all of them. A source is read in hash order, again from its start if its target exceeds its size. The
    document within which the target lies is taken if that ends nearer to the target than leaving it out. Texts
    without words are never taken. Null is a source of its own. Equal rows are separate documents.
    """
    rows = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
        .withColumn("order", F.xxhash64("doc_id", "text_hash")),
        "mix-sizes",
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), limit=limit, **options)
    targets = targets.select(F.struct("source").alias("key"), "source_size", "target", "start_rate")
    placed = running_total(rows, F.col("size"), "before", ["source"], "order", ["doc_id", "size"])
    placed = placed.withColumn("key", F.struct("source")).join(targets, "key")

    def words_before(n: Column) -> Column:
        return n * F.col("source_size") + F.col("before")

    rounds = F.filter(F.array(*[F.lit(n).cast("long") for n in range(limit)]), lambda n: (F.col("size") > 0) & (words_before(n) + F.col("size") / 2 <= F.col("target")))
    copies = F.transform(rounds, lambda n: run_time(words_before(n), F.col("target"), F.col("start_rate")))
    taken = F.size("copies") * F.col("size")
    return placed.withColumn("copies", copies).select("doc_id", "text_hash", "size", "source", "source_size", "target", taken.alias("taken"), "copies")


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` in the order in which a run reads them, repeated as often as
    it takes them.

    Needs columns doc_id, text and source; others are kept. Rows with equal doc_id and text are taken alike.
    """
    plan = plan_mix(docs, **options).where(F.size("copies") > 0)
    plan = plan.groupBy(F.struct("doc_id", "text_hash").alias("__key")).agg(F.first("copies").alias("__copies"))
    rows = docs.withColumn("__key", F.struct("doc_id", F.xxhash64("text").alias("text_hash"))).join(plan, "__key")
    return rows.withColumn("__time", F.explode("__copies")).orderBy("__time", "doc_id").select(*docs.columns)
