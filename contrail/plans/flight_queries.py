"""Delay statistics and data-quality queries over the stored ``flight_records`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import delays as dl
from contrail.operators import monthly as mo
from contrail.operators import quality as qa
from contrail.session import checkpointed, work_path
from contrail.sinks.tables import read_back, write_snapshot
from contrail.sources.flight_csv import accepted_rows, parse_lines, rejected_rows
from contrail.sources.tables import read_table


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records")


def unusual_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each airport's disrupted departures of a day were from the usual."""
    return dl.unusual_days(_flights(spark, data_dir))


def flight_delay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with the delay record of its airline, origin and route over the four weeks before."""
    return dl.delay_history(_flights(spark, data_dir))


def delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each run of an aircraft's late flights began, how far it carried on, and whether it ended that day."""
    return dl.delay_chains(read_table(spark, data_dir, "aircraft_flights"))


def flight_record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight records with gaps filled from their other columns, stored as a new table."""
    repaired = qa.repair_records(_flights(spark, data_dir))
    path = work_path(spark, "repaired_flights")
    write_snapshot(repaired, path)
    return read_back(spark, path, repaired)


def flight_file_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight table after a delivery of raw files, as a new snapshot; rejected lines go to a quarantine beside it."""
    parsed = parse_lines(read_table(spark, data_dir, "flight_csv_lines"))
    path = work_path(spark, "redelivered_flights")
    write_snapshot(rejected_rows(parsed, ["src_file", "line_no"]), f"{path}/quarantine")
    table = qa.take_redelivery(_flights(spark, data_dir), checkpointed(accepted_rows(parsed, ["src_file"])))
    write_snapshot(table, f"{path}/flights")
    return read_back(spark, f"{path}/flights", table)


def monthly_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean delay per airline and month of 2008 over completed flights."""
    return mo.monthly_delay(_flights(spark, data_dir), 2008).select("AirlineID", "Month", "n", "avg_delay")


def monthly_avg_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline and month of 2008: the mean of whole-minute delays rounded up and truncated."""
    return mo.whole_minute_monthly(_flights(spark, data_dir), 2008)


def monthly_delay_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each airline's monthly mean delay changed as later files delivered more flights of the month."""
    return qa.restated_means(_flights(spark, data_dir))


def monthly_avg_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.mean_delay(_flights(spark, data_dir), ["Origin", "Year", "Month"])


def route_monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.mean_delay(_flights(spark, data_dir), ["Origin", "Dest", "Year", "Month"], with_max=True)


def route_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and month, the mean delay and its trailing 12-month flight-weighted mean."""
    return dl.moving_route_delay(_flights(spark, data_dir), 12)


def airline_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.year_over_year(_flights(spark, data_dir))


def delay_share_late15(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.late_share(_flights(spark, data_dir), ["AirlineID", "Year", "Month"])


def cancellation_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.cancellation_rates(_flights(spark, data_dir))


def delay_by_departure_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.mean_delay(_flights(spark, data_dir), ["AirlineID", "DepTimeBlk"], need_airline=True, late_share=True)


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.cause_breakdown(_flights(spark, data_dir))


def top_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.top_delayed(_flights(spark, data_dir), 10)


def tail_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return dl.tail_rotations(_flights(spark, data_dir))


def flight_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.dedup(_flights(spark, data_dir))


def flight_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.file_quality(_flights(spark, data_dir))


def late_delivered_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.late_rows(_flights(spark, data_dir))


_COUNTED = "Cancelled = 0 AND Diverted = 0 AND ArrDelayMinutes IS NOT NULL"

MONTHLY_AVG_SQL = f"""
SELECT AirlineID, Month, CAST(count(*) AS BIGINT) AS n, avg(ArrDelayMinutes) AS avg_delay
FROM flight_records WHERE {_COUNTED} AND Year = 2008 AND AirlineID IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_AVG_WHOLE_SQL = f"""
SELECT AirlineID, Month, CAST(count(*) AS BIGINT) AS n,
       CAST(ceil(sum(trunc(ArrDelayMinutes)) / count(*)) AS BIGINT) AS avg_ceil,
       CAST(floor(sum(trunc(ArrDelayMinutes)) / count(*)) AS BIGINT) AS avg_trunc
FROM flight_records WHERE {_COUNTED} AND Year = 2008 AND AirlineID IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_AVG_BY_ORIGIN_SQL = f"""
SELECT Origin, Year, Month, CAST(count(*) AS BIGINT) AS n, avg(ArrDelayMinutes) AS avg_delay
FROM flight_records WHERE {_COUNTED} GROUP BY 1, 2, 3
"""

ROUTE_MONTHLY_DELAY_SQL = f"""
SELECT Origin, Dest, Year, Month, CAST(count(*) AS BIGINT) AS n, avg(ArrDelayMinutes) AS avg_delay,
       max(ArrDelayMinutes) AS max_delay
FROM flight_records WHERE {_COUNTED} GROUP BY 1, 2, 3, 4
"""

ROUTE_DELAY_TREND_SQL = f"""
WITH m AS (
  SELECT Origin, Dest, Year, Month, count(*) AS n, sum(ArrDelayMinutes) AS s
  FROM flight_records WHERE {_COUNTED} GROUP BY 1, 2, 3, 4
)
SELECT Origin, Dest, Year, Month, CAST(n AS BIGINT) AS n, s / n AS avg_delay,
       CAST(sum(n) OVER w AS BIGINT) AS n_window, sum(s) OVER w / sum(n) OVER w AS moving_avg_delay
FROM m
WINDOW w AS (PARTITION BY Origin, Dest ORDER BY Year * 12 + Month - 1 RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

AIRLINE_YEAR_OVER_YEAR_SQL = f"""
SELECT AirlineID, Month,
       avg(ArrDelayMinutes) FILTER (WHERE Year = 2007) AS avg_2007,
       avg(ArrDelayMinutes) FILTER (WHERE Year = 2008) AS avg_2008,
       avg(ArrDelayMinutes) FILTER (WHERE Year = 2008) - avg(ArrDelayMinutes) FILTER (WHERE Year = 2007) AS change
FROM flight_records WHERE {_COUNTED} AND AirlineID IS NOT NULL AND Year IN (2007, 2008) GROUP BY 1, 2
"""

DELAY_SHARE_LATE15_SQL = f"""
SELECT AirlineID, Year, Month, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE ArrDelayMinutes >= 15) AS BIGINT) AS n_late,
       count(*) FILTER (WHERE ArrDelayMinutes >= 15) / count(*) AS share_late
FROM flight_records WHERE {_COUNTED} AND AirlineID IS NOT NULL GROUP BY 1, 2, 3
"""

CANCELLATION_RATE_MONTHLY_SQL = """
SELECT AirlineID, Year, Month, CAST(count(*) AS BIGINT) AS n_flights,
       CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS n_cancelled,
       CAST(count(*) FILTER (WHERE Diverted = 1) AS BIGINT) AS n_diverted,
       count(*) FILTER (WHERE Cancelled = 1) / count(*) AS cancel_rate
FROM flight_records WHERE AirlineID IS NOT NULL GROUP BY 1, 2, 3
"""

DELAY_BY_DEPARTURE_BLOCK_SQL = f"""
SELECT AirlineID, DepTimeBlk, CAST(count(*) AS BIGINT) AS n, avg(ArrDelayMinutes) AS avg_delay,
       count(*) FILTER (WHERE ArrDelayMinutes >= 15) / count(*) AS share_late
FROM flight_records WHERE {_COUNTED} AND AirlineID IS NOT NULL GROUP BY 1, 2
"""

_CAUSE = "coalesce(sum(TRY_CAST({c} AS DOUBLE)), 0.0) AS {n}"

DELAY_CAUSE_BREAKDOWN_SQL = """
SELECT AirlineID, Year, Month,
       CAST(count(*) FILTER (WHERE CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL OR NASDelay IS NOT NULL
                             OR SecurityDelay IS NOT NULL OR LateAircraftDelay IS NOT NULL) AS BIGINT) AS n_with_cause,
       """ + ",\n       ".join(_CAUSE.format(c=c, n=n) for c, n in dl.CAUSES) + """
FROM flight_records WHERE AirlineID IS NOT NULL GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE CarrierDelay IS NOT NULL OR WeatherDelay IS NOT NULL OR NASDelay IS NOT NULL
                        OR SecurityDelay IS NOT NULL OR LateAircraftDelay IS NOT NULL) > 0
"""

TOP_DELAYED_FLIGHTS_SQL = f"""
SELECT Year, Month, CAST(rank AS INTEGER) AS rank, FlightDate, AirlineID, FlightNum, Origin, Dest, ArrDelayMinutes
FROM (
  SELECT *, row_number() OVER (PARTITION BY Year, Month
                               ORDER BY ArrDelayMinutes DESC, FlightDate, AirlineID, FlightNum, Origin, Dest) AS rank
  FROM flight_records WHERE {_COUNTED} AND AirlineID IS NOT NULL
) WHERE rank <= 10
"""

TAIL_ROTATIONS_SQL = """
WITH f AS (
  SELECT * FROM flight_records
  WHERE Cancelled = 0 AND Diverted = 0 AND TailNum IS NOT NULL AND DepTime IS NOT NULL AND ArrTime IS NOT NULL
),
r AS (
  SELECT TailNum, FlightDate, Origin, Dest, DepTime, ArrTime, FlightNum,
         row_number() OVER w AS seq, lag(Dest) OVER w AS prev_dest, lag(ArrTime) OVER w AS prev_arr
  FROM f WINDOW w AS (PARTITION BY TailNum, FlightDate ORDER BY DepTime, ArrTime, Origin, Dest, FlightNum)
)
SELECT TailNum, FlightDate, CAST(seq AS INTEGER) AS seq, Origin, Dest, DepTime, ArrTime, FlightNum, prev_dest,
       CAST((DepTime // 100) * 60 + DepTime % 100 - ((prev_arr // 100) * 60 + prev_arr % 100) AS INTEGER) AS turn_minutes
FROM r
"""

FLIGHT_DEDUP_SQL = "SELECT DISTINCT * FROM flight_records"

_LATE = """(CAST(regexp_extract(src_file, '/([0-9]{4})/([0-9]{2})/', 1) AS INTEGER) * 12
            + CAST(regexp_extract(src_file, '/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER) - 1)
           - (year(FlightDate) * 12 + month(FlightDate) - 1)"""

LATE_DELIVERED_FLIGHTS_SQL = f"""
SELECT src_file, FlightDate, AirlineID, FlightNum, Origin, Dest, CAST({_LATE} AS INTEGER) AS months_late
FROM flight_records WHERE regexp_matches(src_file, '/[0-9]{{4}}/[0-9]{{2}}/') AND {_LATE} >= 1
"""

FLIGHT_FILE_QUALITY_SQL = f"""
WITH d AS (SELECT DISTINCT src_file, * EXCLUDE (src_file) FROM flight_records),
nd AS (SELECT src_file, count(*) AS n_distinct FROM d GROUP BY 1)
SELECT f.src_file, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - any_value(nd.n_distinct) AS BIGINT) AS n_repeats,
       CAST(count(*) FILTER (WHERE Cancelled = 1) AS BIGINT) AS n_cancelled,
       CAST(count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelayMinutes IS NULL) AS BIGINT) AS n_missing_delay,
       CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(Origin, '[A-Z]{{3}}'), false)
                              OR NOT coalesce(regexp_full_match(Dest, '[A-Z]{{3}}'), false)) AS BIGINT) AS n_bad_code,
       CAST(count(*) FILTER (WHERE regexp_matches(f.src_file, '/[0-9]{{4}}/[0-9]{{2}}/') AND {_LATE} >= 1) AS BIGINT) AS n_late,
       min(FlightDate) AS min_date, max(FlightDate) AS max_date
FROM flight_records f JOIN nd USING (src_file) GROUP BY 1
"""


def airport_delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and day, how much late-aircraft delay follows a late arrival of the same aircraft that day."""
    return dl.delay_propagation(read_table(spark, data_dir, "aircraft_flights"))


AIRPORT_DELAY_PROPAGATION_SQL = """
WITH f AS (SELECT *, TRY_CAST(LateAircraftDelay AS DOUBLE) AS minutes FROM aircraft_flights WHERE Cancelled = 0 AND Diverted = 0),
d AS (
  SELECT *, EXISTS (SELECT 1 FROM f e WHERE e.TailNum = f.TailNum AND e.FlightDate = f.FlightDate AND e.ArrDelayMinutes >= 15
                    AND CAST(e.CRSDepTime AS INT) < CAST(f.CRSDepTime AS INT)) AS follows
  FROM f WHERE minutes > 0
)
SELECT Origin AS airport, FlightDate AS day, count(*) AS n, sum(minutes) AS late_aircraft_minutes, count(*) FILTER (follows) AS n_following,
  coalesce(sum(minutes) FILTER (follows), 0) AS following_minutes, coalesce(sum(minutes) FILTER (follows), 0) / sum(minutes) AS share_following
FROM d GROUP BY 1, 2
"""

MONTHLY_DELAY_RESTATEMENTS_SQL = """
WITH f AS (
  SELECT *, regexp_extract(src_file, '/([0-9]{4})/([0-9]{2})/', 1) || regexp_extract(src_file, '/([0-9]{4})/([0-9]{2})/', 2) AS d
  FROM flight_records WHERE Cancelled = 0 AND Diverted = 0 AND AirlineID IS NOT NULL AND ArrDelayMinutes IS NOT NULL
),
g AS (
  SELECT AirlineID, "Year", "Month", CAST(d AS INTEGER) AS delivered, count(*) AS n_new, sum(ArrDelayMinutes) AS s
  FROM f WHERE d <> '' GROUP BY ALL
),
r AS (
  SELECT AirlineID, "Year", "Month", delivered, n_new, CAST(sum(n_new) OVER w AS BIGINT) AS n, sum(s) OVER w / sum(n_new) OVER w AS avg_delay
  FROM g WINDOW w AS (PARTITION BY AirlineID, "Year", "Month" ORDER BY delivered)
)
SELECT *, avg_delay - lag(avg_delay) OVER (PARTITION BY AirlineID, "Year", "Month" ORDER BY delivered) AS change FROM r
"""

UNUSUAL_AIRPORT_DAYS_SQL = """
WITH f AS (
  SELECT Origin AS airport, FlightDate AS day,
         CASE WHEN Cancelled = 1 OR Diverted = 1 OR ArrDelayMinutes >= 15 THEN 1 WHEN Cancelled = 0 AND Diverted = 0 AND ArrDelayMinutes < 15 THEN 0 END AS bad
  FROM flight_records
), p AS (SELECT airport, avg(bad) AS p FROM f WHERE bad IS NOT NULL GROUP BY 1)
SELECT airport, day, count(*) AS n_flights, sum(bad)::BIGINT AS n_disrupted, count(*) * any_value(p) AS expected,
       CASE WHEN any_value(p) > 0 AND any_value(p) < 1 THEN round((sum(bad) - count(*) * any_value(p)) / sqrt(count(*) * any_value(p) * (1 - any_value(p))), 6) END AS score
FROM f JOIN p USING (airport) WHERE bad IS NOT NULL GROUP BY 1, 2
"""

FLIGHT_DELAY_HISTORY_SQL = """
WITH f AS (SELECT * FROM flight_records WHERE Cancelled = 0 AND Diverted = 0 AND AirlineID IS NOT NULL AND ArrDelayMinutes IS NOT NULL)
SELECT FlightDate, AirlineID, FlightNum, Origin, Dest, CRSDepTime, ArrDelayMinutes,
       count(*) OVER a AS airline_n, avg(ArrDelayMinutes) OVER a AS airline_delay, count(*) OVER o AS origin_n, avg(ArrDelayMinutes) OVER o AS origin_delay,
       count(*) OVER r AS route_n, avg(ArrDelayMinutes) OVER r AS route_delay
FROM f WINDOW
  a AS (PARTITION BY AirlineID ORDER BY FlightDate RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
  o AS (PARTITION BY Origin ORDER BY FlightDate RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
  r AS (PARTITION BY Origin, Dest ORDER BY FlightDate RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
"""

DELAY_CHAINS_SQL = """
WITH f AS (
  SELECT TailNum, FlightDate, CRSDepTime, Origin, Dest, max(ArrDelayMinutes) AS d FROM aircraft_flights
  WHERE Cancelled = 0 AND Diverted = 0 AND TailNum IS NOT NULL AND ArrDelayMinutes IS NOT NULL GROUP BY ALL
), g AS (
  SELECT *, row_number() OVER day AS i, count(*) OVER (PARTITION BY TailNum, FlightDate) AS flights FROM f
  WINDOW day AS (PARTITION BY TailNum, FlightDate ORDER BY CRSDepTime, Origin, Dest)
), runs AS (SELECT *, i - row_number() OVER (PARTITION BY TailNum, FlightDate ORDER BY i) AS run FROM g WHERE d >= 15)
SELECT TailNum, FlightDate, row_number() OVER (PARTITION BY TailNum, FlightDate ORDER BY min(i))::INT AS chain, arg_min(CRSDepTime, i) AS start_time,
       arg_min(Origin, i) AS start_airport, arg_max(Dest, i) AS end_airport, count(*) AS n_flights, arg_min(d, i) AS first_delay,
       sum(d) - arg_min(d, i) AS later_delay, max(i) < any_value(flights) AS recovered
FROM runs GROUP BY TailNum, FlightDate, run
"""
