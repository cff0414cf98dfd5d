"""File outputs. Writers refuse an existing output folder unless told otherwise."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.monthly import sort_within_groups


def write_lines(df: DataFrame, path: str, line: Column, mode: str = "errorifexists") -> None:
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_key_values(df: DataFrame, path: str, key: str, value: str, mode: str = "errorifexists") -> None:
    """'key<TAB>value' lines."""
    write_lines(df, path, F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")), mode)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Delimited rows with no header."""
    df.write.mode(mode).option("header", False).csv(path, sep=sep)


def _write_empty(df: DataFrame, path: str, key: str, values: Iterable[int]) -> None:
    """Gives every value without rows its own output, holding one empty file."""
    spark = df.sparkSession
    present = {file.split("/")[-2] for file in spark.read.text(path).inputFiles()}
    for value in values:
        if f"{key}={value}" not in present:
            spark.createDataFrame([], "value string").coalesce(1).write.mode("append").text(f"{path.rstrip('/')}/{key}={value}")


def write_by_bucket(df: DataFrame, path: str, bucket: str, order_by: list[str], line: Column,
                    mode: str = "errorifexists", expected: Iterable[int] = ()) -> None:
    """One output folder per bucket value (``<bucket>=<v>``), rows ordered by ``order_by`` within it.

    Rows are range-partitioned on (bucket, order keys) and sorted within partitions, so each
    bucket's part files, read in name order, are in order; a large bucket still spreads over
    several tasks. ``expected`` buckets get an output even without rows.
    """
    (
        df.select(bucket, *order_by, line.alias("value"))
        .repartitionByRange(bucket, *order_by)
        .sortWithinPartitions(bucket, *order_by)
        .select(bucket, "value")
        .write.mode(mode)
        .partitionBy(bucket)
        .text(path)
    )
    _write_empty(df, path, bucket, expected)


def write_sharded(df: DataFrame, path: str, shard: str, order_by: list[str], line: Column,
                  mode: str = "errorifexists", expected: Iterable[int] = ()) -> None:
    """One output folder per shard holding one file, rows ordered by ``order_by`` inside it.
    ``expected`` shards get an output even without rows."""
    (
        sort_within_groups(df.select(shard, *order_by, line.alias("value")), [shard], order_by)
        .select(shard, "value")
        .write.mode(mode)
        .partitionBy(shard)
        .text(path)
    )
    _write_empty(df, path, shard, expected)


def write_by_initial(counts: DataFrame, path: str, initials: int, mode: str = "errorifexists") -> None:
    """Word counts (word, n, bucket) as 'word<TAB>n' lines, one ``bucket=<k>`` output for each of the
    ``initials``, with or without words, in binary order within each."""
    line = F.concat_ws("\t", "word", F.col("n").cast("string"))
    write_by_bucket(counts, path, "bucket", ["word"], line, mode, range(initials))
