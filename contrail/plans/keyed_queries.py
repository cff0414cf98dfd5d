"""Keyed flight table jobs: load, scan, validate, and monthly means upserted into a result table.

Stored tables are Parquet folders under the session's shared checkpoint folder. A load writes a whole new
table and can switch a name in the catalog to it; a result upsert writes a new snapshot and never the table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import keyed as kd
from contrail.operators import monthly as mo
from contrail.schema import MONTH_COLUMNS
from contrail.session import checkpointed, work_path
from contrail.sinks.tables import read_back, replace_table, write_snapshot
from contrail.sources.tables import read_table

TABLE_COLUMNS = ["row_key", "AirlineID", "Year", "Month", "ArrDelayMinutes", "Cancelled", "Diverted", "is_valid"]
RESULT_COLUMNS = ["AirlineID", *MONTH_COLUMNS, "written_at"]


def load_flight_table(spark: SparkSession, flights: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Stores every flight as a keyed table in the new folder ``path``, partitioned by Year; returns it.
    With ``name``, the rows replace all that the catalog's table of this name held before."""
    rows = kd.keyed_rows(flights)
    if name:
        return replace_table(rows, name, path, partition_by=("Year",))
    write_snapshot(rows, path, partition_by=("Year",))
    return read_back(spark, path, rows)


def upsert_results(spark: SparkSession, current: DataFrame, wide: DataFrame, path: str) -> DataFrame:
    """Upserts wide monthly rows by AirlineID into ``current`` and stores the result as a new
    snapshot at ``path``; returns the stored snapshot."""
    # one row per airline, stored because the upsert reads it twice
    merged = kd.upsert(current.select(*RESULT_COLUMNS), checkpointed(kd.with_written_at(wide)), ["AirlineID"])
    write_snapshot(merged, path)
    return read_back(spark, path, merged)


def flight_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight under a unique row key, stored as a new keyed table."""
    flights = read_table(spark, data_dir, "flight_records")
    return load_flight_table(spark, flights, work_path(spark, "flight_table"))


def keyed_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table with three-part keys of an older load rewritten and absent cells restored from
    the keys, stored as a new snapshot; the table that is read stays as it is."""
    repaired = kd.repair_cells(read_table(spark, data_dir, "flight_cells"))
    path = work_path(spark, "flight_cells")
    write_snapshot(repaired, path)
    return read_back(spark, path, repaired)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored cells of valid 2008 flights: row key, airline, parsed month and delay."""
    return kd.scan_cells(read_table(spark, data_dir, "flight_cells"))


def keyed_table_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows whose key disagrees with their cells, or that lack a cell."""
    return kd.validate_cells(read_table(spark, data_dir, "flight_cells"))


def stored_means_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which months of the stored result table are missing, wrong or no longer backed by flights."""
    return kd.audit_means(read_table(spark, data_dir, "flight_cells"), read_table(spark, data_dir, "airline_month_means"))


def monthly_from_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """2008 monthly means per airline from the stored cells, upserted into the result table."""
    cells = kd.counted_cells(read_table(spark, data_dir, "flight_cells"))
    wide = mo.wide_means(cells)
    current = read_table(spark, data_dir, "airline_month_means")
    return upsert_results(spark, current, wide, work_path(spark, "airline_month_means"))


def monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the keyed table from flight records, then upserts each airline's unrounded 2008
    monthly means, read back from the valid 2008 rows of the stored table, into the result table."""
    flights = read_table(spark, data_dir, "flight_records")
    table = load_flight_table(spark, flights, work_path(spark, "flight_table"))
    valid = kd.scan_table(table, 2008).where(F.col("AirlineID").isNotNull() & F.col("ArrDelayMinutes").isNotNull())
    wide = mo.wide_means(valid.select(
        "AirlineID", F.lit(2008).alias("Year"), "Month", "ArrDelayMinutes",
        F.lit(0.0).alias("Cancelled"), F.lit(0.0).alias("Diverted"),
    ))
    current = read_table(spark, data_dir, "airline_month_means")
    return upsert_results(spark, current, wide, work_path(spark, "airline_month_means"))


_WIDE_SQL = """
  SELECT AirlineID,
         {cols}
  FROM src GROUP BY AirlineID
"""
_MONTH_SQL = "coalesce(avg(ArrDelayMinutes) FILTER (WHERE Month = {m}), 0.0) AS m{m:02d}"
_WIDE = _WIDE_SQL.format(cols=",\n         ".join(_MONTH_SQL.format(m=m) for m in range(1, 13)))

MONTHLY_TABLE_SQL = """
WITH src AS (
  SELECT AirlineID, Month, ArrDelayMinutes FROM flight_records
  WHERE Year = 2008 AND Cancelled = 0 AND Diverted = 0 AND AirlineID IS NOT NULL AND ArrDelayMinutes IS NOT NULL
),
wide AS (""" + _WIDE + """)
SELECT * EXCLUDE (written_at), written_at FROM (
  SELECT a.* FROM airline_month_means a WHERE a.AirlineID NOT IN (SELECT AirlineID FROM wide)
  UNION ALL
  SELECT w.*, NULL AS written_at FROM wide w
)
"""

MONTHLY_FROM_KEYED_TABLE_SQL = """
WITH typed AS (
  SELECT AirlineID,
         TRY_CAST(Year AS DOUBLE) AS y, TRY_CAST(Month AS DOUBLE) AS mo,
         TRY_CAST(ArrDelayMinutes AS DOUBLE) AS d,
         TRY_CAST(Cancelled AS DOUBLE) AS c, TRY_CAST(Diverted AS DOUBLE) AS v
  FROM flight_cells
),
src AS (
  SELECT AirlineID, CAST(trunc(mo) AS INTEGER) AS Month, d AS ArrDelayMinutes FROM typed
  WHERE y = 2008 AND c = 0 AND v = 0 AND AirlineID IS NOT NULL AND d IS NOT NULL AND trunc(mo) BETWEEN 1 AND 12
),
wide AS (""" + _WIDE + """)
SELECT * EXCLUDE (written_at), written_at FROM (
  SELECT a.* FROM airline_month_means a WHERE a.AirlineID NOT IN (SELECT AirlineID FROM wide)
  UNION ALL
  SELECT w.*, NULL AS written_at FROM wide w
)
"""

TABLE_SCAN_SQL = """
SELECT row_key, AirlineID,
       CAST(trunc(TRY_CAST(Month AS DOUBLE)) AS INTEGER) AS Month,
       TRY_CAST(ArrDelayMinutes AS DOUBLE) AS ArrDelayMinutes
FROM flight_cells
WHERE TRY_CAST(Year AS DOUBLE) = 2008 AND TRY_CAST(Cancelled AS DOUBLE) = 0 AND TRY_CAST(Diverted AS DOUBLE) = 0
"""

KEYED_TABLE_REPAIR_SQL = r"""
WITH k AS (
  SELECT *, regexp_extract(row_key, '^([^,]*),([^,]*),([0-9]{4}),?([01])$', ['seq', 'airline', 'year', 'flag']) AS p,
         regexp_matches(row_key, '^[^,]*,[^,]*,[0-9]{4}[01]$') AS is_old
  FROM flight_cells
),
w AS (SELECT *, CASE WHEN is_old THEN concat_ws(',', p.seq, p.airline, p.year, p.flag) END AS sound FROM k)
SELECT CASE WHEN is_old AND sound NOT IN (SELECT row_key FROM flight_cells WHERE row_key IS NOT NULL) THEN sound ELSE row_key END AS row_key,
       coalesce(AirlineID, nullif(p.airline, '')) AS AirlineID, coalesce("Year", nullif(p.year, '')) AS "Year",
       "Month", ArrDelayMinutes,
       coalesce(Cancelled, CASE WHEN p.flag = '1' THEN '0.00' END) AS Cancelled,
       coalesce(Diverted, CASE WHEN p.flag = '1' THEN '0.00' END) AS Diverted
FROM w
"""

KEYED_TABLE_VALIDATION_SQL = """
WITH k AS (
  SELECT *, string_split(row_key, ',') AS p,
         coalesce(TRY_CAST(Cancelled AS DOUBLE) = 0 AND TRY_CAST(Diverted AS DOUBLE) = 0, false) AS ok
  FROM flight_cells
),
c AS (
  SELECT row_key,
    CASE
      WHEN AirlineID IS NULL OR Year IS NULL OR Month IS NULL OR ArrDelayMinutes IS NULL
           OR Cancelled IS NULL OR Diverted IS NULL THEN 'missing_cell'
      WHEN len(p) <> 4 THEN 'key_parts'
      WHEN p[2] <> AirlineID THEN 'airline'
      WHEN p[3] <> Year THEN 'year'
      WHEN p[4] <> CASE WHEN ok THEN '1' ELSE '0' END THEN 'valid'
    END AS problem
  FROM k
)
SELECT row_key, problem FROM c WHERE problem IS NOT NULL
"""
