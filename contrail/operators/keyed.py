"""The keyed flight table: loading rows under unique composite keys, scanning, checking, upserting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.flights import to_number
from contrail.functions.keys import key_part, key_parts, make_key
from contrail.operators.flights import with_validity
from contrail.operators.monthly import month_aggregates
from contrail.schema import MONTH_COLUMNS

CELL_COLUMNS = ["AirlineID", "Year", "Month", "ArrDelayMinutes", "Cancelled", "Diverted"]


def keyed_rows(flights: DataFrame) -> DataFrame:
    """One row per flight -- cancelled, diverted and repeated rows included -- under the key
    'seq,AirlineID,Year,valid'.

    ``seq`` comes from ``monotonically_increasing_id``: unique across the table and computed
    inside each scan task, so no window has to gather a busy airline into one task.
    """
    return with_validity(flights).select(
        F.monotonically_increasing_id().alias("_seq"),
        "AirlineID",
        F.col("Year").cast("int").alias("Year"),
        F.col("Month").cast("int").alias("Month"),
        F.col("ArrDelayMinutes").cast("double").alias("ArrDelayMinutes"),
        F.col("Cancelled").cast("double").alias("Cancelled"),
        F.col("Diverted").cast("double").alias("Diverted"),
        "is_valid",
    ).select(
        make_key("_seq", "AirlineID", "Year", F.when(F.col("is_valid"), "1").otherwise("0")).alias("row_key"),
        "AirlineID", "Year", "Month", "ArrDelayMinutes", "Cancelled", "Diverted", "is_valid",
    )


def scan_cells(cells: DataFrame, year: int = 2008) -> DataFrame:
    """Stored string cells of valid flights of ``year``: (row_key, AirlineID, Month, ArrDelayMinutes).

    A row qualifies when its Year cell is ``year`` and both flag cells parse to 0; an absent
    cell fails. Month and delay are parsed, NULL when absent, empty or not a number.
    """
    ok = (
        (to_number("Year", "int") == year)
        & (to_number("Cancelled") == 0)
        & (to_number("Diverted") == 0)
    )
    return cells.where(ok).select(
        "row_key", "AirlineID", to_number("Month", "int").alias("Month"), to_number("ArrDelayMinutes").alias("ArrDelayMinutes")
    )


def scan_table(table: DataFrame, year: int = 2008, valid: bool = True) -> DataFrame:
    """Typed keyed-table rows of one year and validity: (row_key, AirlineID, Month, ArrDelayMinutes).
    On a table partitioned by Year, the year test prunes partitions."""
    return table.where((F.col("Year") == year) & (F.col("is_valid") == valid)).select(
        "row_key", "AirlineID", "Month", "ArrDelayMinutes"
    )


def validate_cells(cells: DataFrame) -> DataFrame:
    """(row_key, problem) for every stored row whose key disagrees with its cells or lacks a cell.

    Checks, first failure reported: missing_cell, key_parts (not exactly 4), airline, year, valid.
    """
    parts = key_parts("row_key")
    flags_zero = F.coalesce((to_number("Cancelled") == 0) & (to_number("Diverted") == 0), F.lit(False))
    want_valid = F.when(flags_zero, F.lit("1")).otherwise(F.lit("0"))
    missing = F.lit(False)
    for c in CELL_COLUMNS:
        missing = missing | F.col(c).isNull()
    problem = (
        F.when(missing, "missing_cell")
        .when(F.size(parts) != 4, "key_parts")
        .when(key_part("row_key", 1) != F.col("AirlineID"), "airline")
        .when(key_part("row_key", 2) != F.col("Year"), "year")
        .when(key_part("row_key", 3) != want_valid, "valid")
    )
    return cells.select("row_key", problem.alias("problem")).where(F.col("problem").isNotNull())


def repair_cells(cells: DataFrame) -> DataFrame:
    """The stored rows with sound keys and the cells that the keys tell; no row is lost.

    A sound key is 'seq,AirlineID,yyyy,flag'; an older load left out the last comma. An old key becomes
    the sound key it stands for, unless another row has that one. Null cells are filled from the key: the
    airline, the year, and both status flags where the key's flag says that neither was set. Other keys
    and cells stay, so repairing twice changes nothing. Rows that compete for a key meet in one shuffle.
    """
    form = r"^([^,]*),([^,]*),([0-9]{4}),?([01])\z"
    part = [F.nullif(F.regexp_extract("row_key", form, i), F.lit("")) for i in range(5)]
    old = F.col("row_key").rlike(r"^[^,]*,[^,]*,[0-9]{4}[01]\z")
    sound = F.when(old, F.regexp_replace("row_key", r"([01])\z", ",$1")).otherwise(F.col("row_key"))
    taken = F.max(F.col("row_key") == F.col("_sound")).over(Window.partitionBy("_sound"))
    no_flag = F.when(part[4] == "1", F.lit("0.00"))
    told = {"AirlineID": part[2], "Year": part[3], "Cancelled": no_flag, "Diverted": no_flag}
    return cells.withColumn("_sound", sound).withColumn("_taken", taken).select(
        F.when(F.col("_taken"), F.col("row_key")).otherwise(F.col("_sound")).alias("row_key"),
        *[F.coalesce(c, told[c]).alias(c) if c in told else F.col(c) for c in CELL_COLUMNS],
    )


def counted_cells(cells: DataFrame, year: int = 2008) -> DataFrame:
    """Typed (AirlineID, Month, ArrDelayMinutes, flags, Year) rows of cells that count for means."""
    typed = cells.select(
        "AirlineID",
        to_number("Year", "int").alias("Year"),
        to_number("Month", "int").alias("Month"),
        to_number("ArrDelayMinutes").alias("ArrDelayMinutes"),
        to_number("Cancelled").alias("Cancelled"),
        to_number("Diverted").alias("Diverted"),
    )
    return typed.where(F.col("Month").between(1, 12) & (F.col("Year") == year))


def upsert(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``current`` with the same keys; the others survive.
    ``updates`` must hold each key once."""
    return current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)


def with_written_at(wide: DataFrame) -> DataFrame:
    return wide.select("AirlineID", *MONTH_COLUMNS, F.current_timestamp().alias("written_at"))


def audit_means(cells: DataFrame, stored: DataFrame, year: int = 2008) -> DataFrame:
    """Every airline and month of the stored wide means beside what the cells give now, and whether the two agree:
    ok, differs, missing, or no_flights where the airline has none in the year."""
    now = month_aggregates(counted_cells(cells, year), year).withColumn("flies", F.lit(True))
    months = [F.struct(F.lit(m).alias("Month"), F.col(f"m{m:02d}").alias("stored"), F.col(f"n{m:02d}").alias("n"), F.col(f"s{m:02d}").alias("s")) for m in range(1, 13)]
    rows = stored.select("AirlineID", *MONTH_COLUMNS).join(now, "AirlineID", "full_outer").select("AirlineID", "flies", F.inline(F.array(*months)))
    computed = F.coalesce(F.try_divide("s", "n"), F.lit(0.0))
    status = F.when(F.col("flies").isNull(), "no_flights").when(F.col("stored").isNull(), "missing").when(F.abs(F.col("stored") - computed) > 1e-6, "differs").otherwise("ok")
    return rows.select("AirlineID", "Month", "stored", F.coalesce("n", F.lit(0)).alias("n"), computed.alias("computed"), status.alias("status"))
