"""Text files read as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Every line of a file or folder of text files as ``value``; optionally its file as ``src_file``.

    Line ends (LF, CRLF or CR) are stripped by the reader. Files are split across tasks.
    """
    df = spark.read.text(path)
    if with_file:
        df = df.select(F.col("_metadata.file_path").alias("src_file"), "value")
    return df


def non_empty(lines: DataFrame, value: str = "value") -> DataFrame:
    """Drops zero-length lines; lines of white space stay."""
    return lines.where(F.length(value) > 0)


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files as (src_file, line_no, value), line_no counting from 1 in each file.

    Numbering is distributed: every task numbers the rows of its own file split, and each split
    is offset by the line counts of the earlier splits of its file, taken from a small table
    with one row per split. No file is ever gathered into a single task.
    """
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    blocks = rows.groupBy("src_file", "block").agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("first_id"))
    earlier = Window.partitionBy("src_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("src_file", "block", "first_id", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return rows.join(offsets, ["src_file", "block"]).select(
        "src_file", (F.col("before") + F.col("_id") - F.col("first_id") + 1).alias("line_no"), "value"
    )
