"""Parquet tables: immutable snapshots, and names that stand for the newest one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Writes a new snapshot; refuses an existing folder, so a table being read is never overwritten in place."""
    writer = df.write.mode("errorifexists")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def read_back(spark: SparkSession, path: str, written: DataFrame) -> DataFrame:
    """The stored rows of ``written``, with its columns also where it had no rows."""
    return spark.read.schema(written.schema).parquet(path).select(*written.columns)


def replace_table(df: DataFrame, name: str, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Makes ``df`` the whole contents of the table ``name`` in the session's catalog; returns them as stored.

    The rows are written to ``path``, a new folder, and the name is switched to it in one step once they are complete, for every
    session that shares the catalog. Whoever reads the earlier contents can go on: their folder stays until
    its owner deletes it. Spark refuses a name that belongs to anything but a view.
    """
    write_snapshot(df, path, partition_by)
    spark = df.sparkSession
    if not spark.read.schema(df.schema).parquet(path).inputFiles():  # no rows, no partitions: keep the columns
        df.limit(0).write.mode("append").parquet(path)
    columns = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{path}`")
    return spark.table(name)
