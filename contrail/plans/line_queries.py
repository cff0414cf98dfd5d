"""Queries over raw flight CSV lines (``flight_csv_lines``: src_file, line_no, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.formatting import format_summary
from contrail.operators import itineraries as it
from contrail.operators import monthly as mo
from contrail.sources.flight_csv import accepted_rows, extract_fields, may_contain, parse_lines
from contrail.sources.tables import read_table

KEEP = ["src_file", "line_no"]
SUMMARY_LABEL = "The total count and average delay are:"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_csv_lines")


def parsed_flights(spark: SparkSession, data_dir: str, *must_contain: str) -> DataFrame:
    """Accepted, typed lines; with ``must_contain``, lines holding none of those texts are
    skipped before parsing (only for callers that would drop such lines anyway)."""
    lines = _lines(spark, data_dir)
    if must_contain:
        lines = lines.where(may_contain("value", *must_contain))
    return accepted_rows(parse_lines(lines, keep=KEEP), KEEP)


def parse_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines as typed 55-column flight rows, keyed by (src_file, line_no)."""
    return parsed_flights(spark, data_dir)


def extract_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty lines cut into the 55 named text fields by the legacy comma rule."""
    return extract_fields(_lines(spark, data_dir))


def csv_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, accepted records, and rejected lines by kind (blank, header, other)."""
    parsed = parse_lines(_lines(spark, data_dir), keep=KEEP)
    blank = F.col("value").rlike("^[ \\t\\r]*$")
    # The first field, with one pair of surrounding quotes removed, is exactly Year.
    header = F.col("value").rlike('^(?:"Year"|Year)(?:,|$)')
    kind = (
        F.when(F.col("accepted"), "accepted")
        .when(blank, "blank")
        .when(F.coalesce(header, F.lit(False)), "header")
        .otherwise("other")
    )
    k = parsed.select("src_file", kind.alias("kind"))
    return k.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("kind") == "accepted", 1)).alias("n_accepted"),
        F.count(F.when(F.col("kind") == "blank", 1)).alias("n_blank"),
        F.count(F.when(F.col("kind") == "header", 1)).alias("n_header"),
        F.count(F.when(F.col("kind") == "other", 1)).alias("n_other_rejected"),
    )


def two_leg_delay_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-leg ORD -> JFK delay over parsed lines, with the labelled 'n, mean, total' summary."""
    t = it.two_leg_delay(parsed_flights(spark, data_dir, "ORD", "JFK"))
    return t.select(
        F.lit(SUMMARY_LABEL).alias("label"), "n", "total_delay", "avg_delay",
        format_summary(F.col("n"), F.col("avg_delay"), F.col("total_delay")).alias("summary"),
    )


def monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline: 2008 monthly means of whole-minute delays, rounded up, as one text line."""
    return mo.monthly_report(parsed_flights(spark, data_dir, "2008"), rounding="ceil")


def monthly_report_trunc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report with the whole-minute sum divided by the count and truncated."""
    return mo.monthly_report(parsed_flights(spark, data_dir, "2008"), rounding="trunc")


def monthly_report_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded 2008 monthly means per airline, all twelve months, zero-filled (long form)."""
    return mo.dense_monthly(parsed_flights(spark, data_dir, "2008"))


def _extract_sql() -> str:
    from contrail.schema import FLIGHT_COLUMNS

    cols = ",\n       ".join(f"replace(p[{i + 1}], chr(1), ', ') AS {name}" for i, name in enumerate(FLIGHT_COLUMNS))
    return (
        "SELECT src_file, line_no,\n       " + cols + "\n"
        "FROM (SELECT src_file, line_no, string_split(replace(value, ', ', chr(1)), ',') AS p\n"
        "      FROM flight_csv_lines WHERE length(value) > 0)"
    )


# A comma followed by a blank does not split: ', ' is set aside as chr(1) before splitting.
EXTRACT_FIELDS_SQL = _extract_sql()
