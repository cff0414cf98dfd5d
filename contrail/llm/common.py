"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import work_path

#: ASCII white space: what separates words everywhere in this package.
BLANKS = r"\x20\x09-\x0D"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under the shared checkpoint folder and reads it back, so that
    later steps neither repeat its work nor depend on the executors that did it."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{BLANKS}]+")), F.lit(0)).cast("long")


def running_total(df: DataFrame, value: Column, name: str, within: list[str], order: str, ties: list[str]) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows that come before, in each group.

    ``order`` names an evenly spread 64-bit hash. Its top 12 bits cut every group into 4096
    slices, whose sums are added up first, so that no task ever holds a whole group. Rows that agree
    in ``order`` go by ``ties``; rows that agree in all columns are interchangeable.
    """
    part = F.struct(*within, F.shiftrightunsigned(F.col(order), 52).alias("slice"))
    rows = df.withColumn("__value", value).withColumn("__part", part)
    sums = rows.groupBy("__part").agg(F.sum("__value").alias("__sum"))
    slices = Window.partitionBy(*[f"__part.{c}" for c in within]).orderBy("__part.slice")
    starts = sums.select("__part", (F.sum("__sum").over(slices) - F.col("__sum")).alias("__start"))
    inside = Window.partitionBy("__part").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.join(starts, "__part")
        .withColumn(name, F.col("__start") + F.sum("__value").over(inside) - F.col("__value"))
        .drop("__part", "__value", "__start")
    )


def with_groups(rows: DataFrame, keys: list[str], order: Column, least: int = 1) -> DataFrame:
    """``rows`` of groups of at least ``least``, with their group's smallest ``order`` as ``first`` and its size as ``n``.

    The rows of a frequent group are dealt over as many parts as a shuffle has partitions, and its result
    goes to each part that has rows, so that no task reads a whole group.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(order), F.lit(parts)))
    groups = dealt.groupBy(*keys).agg(F.min(order).alias("first"), F.count("*").alias("n"), F.collect_set("__part").alias("__parts"))
    results = groups.where(F.col("n") >= least).withColumn("__part", F.explode("__parts")).drop("__parts")
    return dealt.join(results, [*keys, "__part"]).drop("__part")
