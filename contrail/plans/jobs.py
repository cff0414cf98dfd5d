"""End-to-end jobs over files: read input paths, compute, write output paths.

Writers refuse an existing output folder, so a rerun never mixes two results. Run one from the command line with::

    spark-submit -m contrail.plans.jobs word_count <input> <output>
    python -m contrail.plans.jobs two_leg_delay <input> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.formatting import format_summary
from contrail.operators import itineraries as it
from contrail.operators import keyed as kd
from contrail.operators import monthly as mo
from contrail.operators import quality as qa
from contrail.operators import text as tx
from contrail.plans.keyed_queries import load_flight_table, upsert_results
from contrail.plans.line_queries import SUMMARY_LABEL
from contrail.sinks.files import write_by_initial, write_delimited, write_lines, write_sharded
from contrail.sources.flight_csv import accepted_rows, may_contain, parse_lines, read_flights, read_rejected, rejected_rows
from contrail.sources.text import non_empty, read_lines, read_numbered_lines

KEEP = ["src_file", "line_no"]


def _parsed_files(spark: SparkSession, input_path: str, *must_contain: str) -> DataFrame:
    lines = non_empty(read_numbered_lines(spark, input_path))
    if must_contain:
        lines = lines.where(may_contain("value", *must_contain))
    return parse_lines(lines, keep=KEEP)


def two_leg_delay_job(spark: SparkSession, input_path: str, output_path: str, rejected_path: str | None = None) -> DataFrame:
    """Flight CSV files (fixed 55-column schema) in; one 'n,total,mean' line out, no header. Lines that aren't
    flight records are left out, and listed at ``rejected_path`` if it is given."""
    result = it.two_leg_delay(read_flights(spark, input_path))
    if rejected_path:
        read_rejected(spark, input_path).write.mode("errorifexists").parquet(rejected_path)
    write_delimited(result.coalesce(1), output_path)
    return result


def two_leg_summary_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Raw flight CSV files in; one 'label<TAB>n, mean, total' line out. Empty lines are skipped
    and unparsable lines rejected."""
    t = it.two_leg_delay(accepted_rows(_parsed_files(spark, input_path, "ORD", "JFK"), KEEP))
    line = F.concat(F.lit(SUMMARY_LABEL), F.lit("\t"), format_summary(F.col("n"), F.col("avg_delay"), F.col("total_delay")))
    write_lines(t.coalesce(1), output_path, line)
    return t


def monthly_report_job(spark: SparkSession, input_path: str, output_path: str, rounding: str | None = "ceil",
                       shards: int = 11) -> DataFrame:
    """Raw flight CSV files in; per airline one report line, written into ``shards`` outputs
    (``shard=<k>``), airlines in text order within each."""
    report = mo.monthly_report(accepted_rows(_parsed_files(spark, input_path, "2008"), KEEP), rounding=rounding, shards=shards)
    write_sharded(report, output_path, "shard", ["AirlineID"], F.col("report"), expected=range(shards))
    return report


def monthly_exact_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Raw flight CSV files in; per airline 'AirlineID<TAB>(1,avg),...,(12,avg),' out."""
    report = mo.monthly_report(accepted_rows(_parsed_files(spark, input_path, "2008"), KEEP), rounding=None)
    write_lines(report, output_path, F.col("report"))
    return report


def parse_job(spark: SparkSession, input_path: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Raw flight CSV files in; a typed flight table and a quarantine of every other line, empty
    ones included, out."""
    parsed = parse_lines(read_numbered_lines(spark, input_path), keep=KEEP)
    accepted_rows(parsed, KEEP).write.mode("errorifexists").parquet(table_path)
    rejected_rows(parsed, KEEP).write.mode("errorifexists").parquet(quarantine_path)
    return spark.read.parquet(table_path)


def word_count_job(spark: SparkSession, input_path: str, output_path: str, letters: str = "mnopq",
                   tokens: str = "all") -> DataFrame:
    """Text files in; 'word<TAB>n' lines out, one output per initial (``bucket=<k>``), words in
    binary order. ``tokens`` is 'all', 'first' (each line's first word) or 'second' (the
    second word of lines whose first word qualifies; other initials go to bucket -1)."""
    lines = read_lines(spark, input_path)
    counts = {
        "all": tx.word_count, "first": tx.first_token_count, "second": tx.second_token_count,
    }[tokens](lines, letters)
    write_by_initial(counts, output_path, len(letters))
    return counts


def dedup_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """A flight table in; the same table with exact repeated rows removed out."""
    out = qa.dedup(spark.read.parquet(input_path))
    out.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def monthly_table_job(spark: SparkSession, flights_path: str, table_path: str, results_path: str,
                      snapshot_path: str, name: str | None = None, year: int = 2008) -> DataFrame:
    """Loads the keyed flight table from a flight table, then upserts each airline's monthly means of
    ``year``, scanned back from the stored table, into a new snapshot of the result table. With ``name``, the
    load replaces the contents of the catalog's table of this name."""
    table = load_flight_table(spark, spark.read.parquet(flights_path), table_path, name)
    valid = kd.scan_table(table, year).where(F.col("AirlineID").isNotNull() & F.col("ArrDelayMinutes").isNotNull())
    wide = mo.wide_means(valid.select("AirlineID", F.lit(year).alias("Year"), "Month", "ArrDelayMinutes",
                                      F.lit(0.0).alias("Cancelled"), F.lit(0.0).alias("Diverted")), year)
    return upsert_results(spark, spark.read.parquet(results_path), wide, snapshot_path)


def keyed_monthly_job(spark: SparkSession, cells_path: str, results_path: str, snapshot_path: str,
                      year: int = 2008) -> DataFrame:
    """A stored keyed table of string cells in; each airline's monthly means of ``year`` upserted
    into a new snapshot of the result table."""
    wide = mo.wide_means(kd.counted_cells(spark.read.parquet(cells_path), year), year)
    return upsert_results(spark, spark.read.parquet(results_path), wide, snapshot_path)


def stream_ingest_job(spark: SparkSession, lines_folder: str, table_path: str, quarantine_path: str,
                      checkpoint: str, once: bool = False) -> None:
    """Raw flight lines arriving as Parquet files (src_file, line_no, value) in a folder: parses
    them into the typed table (partitioned by Year and Month) and quarantines bad lines, exactly
    once across restarts. Runs until stopped, or ``once`` over what is there now."""
    from contrail.streaming.common import table_stream
    from contrail.streaming.jobs import LINE_SCHEMA, ingest_flight_lines

    lines = table_stream(spark, lines_folder, schema=LINE_SCHEMA)
    ingest_flight_lines(lines, table_path, quarantine_path, checkpoint, available_now=once)
    if not once:
        spark.streams.awaitAnyTermination()


def stream_ingest_once_job(spark: SparkSession, lines_folder: str, table_path: str, quarantine_path: str,
                           checkpoint: str) -> None:
    stream_ingest_job(spark, lines_folder, table_path, quarantine_path, checkpoint, once=True)


JOBS = {
    "two_leg_delay": two_leg_delay_job,
    "two_leg_summary": two_leg_summary_job,
    "monthly_report": monthly_report_job,
    "monthly_exact": monthly_exact_job,
    "parse": parse_job,
    "word_count": word_count_job,
    "dedup": dedup_job,
    "monthly_table": monthly_table_job,
    "keyed_monthly": keyed_monthly_job,
    "stream_ingest": stream_ingest_job,
    "stream_ingest_once": stream_ingest_once_job,
}


def main(argv: list[str] | None = None) -> None:
    from contrail.session import build_session

    ap = argparse.ArgumentParser(prog="contrail", description="Run one contrail job over files.")
    ap.add_argument("job", choices=sorted(JOBS))
    ap.add_argument("paths", nargs="+")
    args = ap.parse_args(argv)
    spark = build_session()
    JOBS[args.job](spark, *args.paths)


if __name__ == "__main__":
    main()
