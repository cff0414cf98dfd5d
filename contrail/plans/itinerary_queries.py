"""Two-leg itinerary queries over the stored ``flight_records`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.functions.flights import loose_period
from contrail.operators import flights as fl
from contrail.operators import itineraries as it
from contrail.schema import ITINERARY_COLUMNS
from contrail.sources.tables import read_table

_LEG_COLS = ["FlightDate", "Year", "Month", "Origin", "Dest", "AirlineID", "DepTime", "ArrTime",
             "ArrDelayMinutes", "Cancelled", "Diverted"]


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_records").select(*_LEG_COLS)


def _legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.period_legs(_flights(spark, data_dir))


def two_leg_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and pair-weighted mean delay of same-day ORD -> hub -> JFK itineraries,
    June 2007 to May 2008."""
    return it.two_leg_delay(_flights(spark, data_dir))


def two_leg_delay_loose_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same with the historical loose period test on each leg's Year and Month columns."""
    f = fl.completed(_flights(spark, data_dir)).where(loose_period())
    return it.overall(it.pair_totals(fl.legs(f)))


def two_leg_delay_join_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-leg total computed join-first: legs are paired on (day, hub) before the status,
    period and time tests. Equal to :func:`two_leg_delay`."""
    return it.pair_sums(it.filter_pairs(it.join_first_pairs(_flights(spark, data_dir))))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub, scheduled ORD -> hub -> JFK connections that were made, missed through delay, or lost to a
    cancelled or diverted flight, June 2007 to May 2008."""
    return it.connection_outcomes(fl.legs(fl.in_period(read_table(spark, data_dir, "flight_records"))))


def missed_connection_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub, how many passengers with a missed ORD -> hub -> JFK connection still get a flight that day, and how late they are."""
    return it.rebookings(fl.legs(fl.in_period(read_table(spark, data_dir, "flight_records"))))


def completed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed flights projected to the ten itinerary columns, repeats kept."""
    return fl.project(fl.completed(read_table(spark, data_dir, "flight_records")), ITINERARY_COLUMNS)


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """First legs out of ORD and second legs into JFK in the period, with their hub."""
    return it.leg_rows(_legs(spark, data_dir))


def same_day_hub_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every first/second leg combination on the same day through the same hub."""
    return it.pair_legs(_legs(spark, data_dir))


def connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every connecting itinerary (strict hhmm time test) with its combined delay."""
    return it.connections(_legs(spark, data_dir))


def delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.delay_by_day(_legs(spark, data_dir))


def delay_by_day_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.delay_by_day_hub(_legs(spark, data_dir))


def running_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.running_delay(it.delay_by_day_hub(_legs(spark, data_dir)))


def two_leg_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.by_month(_legs(spark, data_dir))


def two_leg_delay_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.all_route_totals(_flights(spark, data_dir))


def hub_connection_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.hub_ranking(_legs(spark, data_dir)).select("hub", "n", "total_delay", "avg_delay", "rank")


def connection_airline_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.airline_mix(_legs(spark, data_dir))


def itinerary_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.delay_histogram(_legs(spark, data_dir))


def connection_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of layover minutes of ORD -> hub -> JFK connections, per hub, in 15-minute bands."""
    return it.layover_bands(_legs(spark, data_dir))


# Reference SQL: the same results stated directly over the stored tables.
_LEGS_SQL = """
WITH f AS (
  SELECT * FROM flight_records
  WHERE Cancelled = 0 AND Diverted = 0
    AND FlightDate BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
),
l1 AS (SELECT FlightDate, Dest AS hub, AirlineID, DepTime, ArrTime, ArrDelayMinutes
       FROM f WHERE Origin = 'ORD' AND Dest <> 'JFK'),
l2 AS (SELECT FlightDate, Origin AS hub, AirlineID, DepTime, ArrTime, ArrDelayMinutes
       FROM f WHERE Dest = 'JFK' AND Origin <> 'ORD'),
pairs AS (
  SELECT l1.FlightDate, l1.hub,
         l1.AirlineID AS a1, l2.AirlineID AS a2,
         l1.ArrDelayMinutes + l2.ArrDelayMinutes AS delay
  FROM l1 JOIN l2 ON l1.FlightDate = l2.FlightDate AND l1.hub = l2.hub
  WHERE l1.ArrTime < l2.DepTime
)
"""

TWO_LEG_DELAY_SQL = _LEGS_SQL + """
SELECT CAST(count(delay) AS BIGINT) AS n,
       CAST(coalesce(sum(delay), 0) AS DOUBLE) AS total_delay,
       CAST(sum(delay) / count(delay) AS DOUBLE) AS avg_delay
FROM pairs
"""

TWO_LEG_DELAY_LOOSE_RANGE_SQL = """
WITH f AS (
  SELECT * FROM flight_records
  WHERE Cancelled = 0 AND Diverted = 0
    AND ((Year = 2007 AND Month >= 6) OR (Year <= 2008 AND Month <= 5))
),
l1 AS (SELECT FlightDate, Dest AS hub, ArrTime, ArrDelayMinutes FROM f WHERE Origin = 'ORD' AND Dest <> 'JFK'),
l2 AS (SELECT FlightDate, Origin AS hub, DepTime, ArrDelayMinutes FROM f WHERE Dest = 'JFK' AND Origin <> 'ORD'),
pairs AS (
  SELECT l1.ArrDelayMinutes + l2.ArrDelayMinutes AS delay
  FROM l1 JOIN l2 ON l1.FlightDate = l2.FlightDate AND l1.hub = l2.hub
  WHERE l1.ArrTime < l2.DepTime
)
SELECT CAST(count(delay) AS BIGINT) AS n,
       CAST(coalesce(sum(delay), 0) AS DOUBLE) AS total_delay,
       CAST(sum(delay) / count(delay) AS DOUBLE) AS avg_delay
FROM pairs
"""

TWO_LEG_DELAY_JOIN_FIRST_SQL = TWO_LEG_DELAY_SQL

COMPLETED_FLIGHTS_SQL = """
SELECT Year, Month, FlightDate, Origin, Dest, DepTime, ArrTime, ArrDelayMinutes, Diverted, Cancelled
FROM flight_records WHERE Cancelled = 0 AND Diverted = 0
"""

FLIGHT_LEGS_SQL = """
WITH f AS (
  SELECT * FROM flight_records
  WHERE Cancelled = 0 AND Diverted = 0
    AND FlightDate BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
)
SELECT FlightDate, Dest AS hub, 1 AS leg, AirlineID, DepTime, ArrTime, ArrDelayMinutes
FROM f WHERE Origin = 'ORD' AND Dest <> 'JFK'
UNION ALL
SELECT FlightDate, Origin AS hub, 2 AS leg, AirlineID, DepTime, ArrTime, ArrDelayMinutes
FROM f WHERE Dest = 'JFK' AND Origin <> 'ORD'
"""

_RAW_PAIRS_SQL = """
WITH f AS (
  SELECT * FROM flight_records
  WHERE Cancelled = 0 AND Diverted = 0
    AND FlightDate BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
),
l1 AS (SELECT * FROM f WHERE Origin = 'ORD' AND Dest <> 'JFK'),
l2 AS (SELECT * FROM f WHERE Dest = 'JFK' AND Origin <> 'ORD')
SELECT l1.FlightDate, l1.Dest AS hub,
       l1.AirlineID AS leg1_AirlineID, l1.DepTime AS leg1_DepTime, l1.ArrTime AS leg1_ArrTime,
       l1.ArrDelayMinutes AS leg1_ArrDelayMinutes,
       l2.AirlineID AS leg2_AirlineID, l2.DepTime AS leg2_DepTime, l2.ArrTime AS leg2_ArrTime,
       l2.ArrDelayMinutes AS leg2_ArrDelayMinutes
FROM l1 JOIN l2 ON l1.FlightDate = l2.FlightDate AND l1.Dest = l2.Origin
"""

SAME_DAY_HUB_PAIRS_SQL = _RAW_PAIRS_SQL

CONNECTIONS_SQL = (
    "SELECT *, leg1_ArrDelayMinutes + leg2_ArrDelayMinutes AS total_delay FROM ("
    + _RAW_PAIRS_SQL
    + ") p WHERE leg1_ArrTime < leg2_DepTime"
)

DELAY_BY_DAY_SQL = _LEGS_SQL + """
SELECT FlightDate AS day, CAST(count(delay) AS BIGINT) AS n, CAST(sum(delay) AS DOUBLE) AS total_delay
FROM pairs WHERE delay IS NOT NULL GROUP BY FlightDate
"""

DELAY_BY_DAY_HUB_SQL = _LEGS_SQL + """,
keys AS (SELECT DISTINCT FlightDate, hub FROM l1 UNION SELECT DISTINCT FlightDate, hub FROM l2),
agg AS (SELECT FlightDate, hub, count(delay) AS n, sum(delay) AS total FROM pairs GROUP BY 1, 2)
SELECT k.FlightDate AS day, k.hub, CAST(coalesce(a.n, 0) AS BIGINT) AS n,
       CAST(coalesce(a.total, 0) AS DOUBLE) AS total_delay
FROM keys k LEFT JOIN agg a ON k.FlightDate = a.FlightDate AND k.hub = a.hub
"""

RUNNING_DELAY_SQL = """
WITH h AS (""" + DELAY_BY_DAY_HUB_SQL + """)
SELECT day, hub,
       CAST(sum(n) OVER w AS BIGINT) AS n,
       CAST(sum(total_delay) OVER w AS DOUBLE) AS total_delay,
       CAST(CASE WHEN sum(n) OVER w = 0 THEN NULL ELSE sum(total_delay) OVER w / sum(n) OVER w END AS DOUBLE) AS avg_delay
FROM h
WINDOW w AS (ORDER BY day, hub ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TWO_LEG_DELAY_BY_MONTH_SQL = _LEGS_SQL + """
SELECT CAST(year(FlightDate) * 100 + month(FlightDate) AS INTEGER) AS month,
       CAST(count(delay) AS BIGINT) AS n, CAST(sum(delay) AS DOUBLE) AS total_delay,
       CAST(sum(delay) / count(delay) AS DOUBLE) AS avg_delay
FROM pairs WHERE delay IS NOT NULL GROUP BY 1
"""

TWO_LEG_DELAY_ALL_ROUTES_SQL = """
WITH f AS (
  SELECT * FROM flight_records
  WHERE Cancelled = 0 AND Diverted = 0
    AND FlightDate BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
),
pairs AS (
  SELECT a.Origin AS origin, b.Dest AS dest, a.ArrDelayMinutes + b.ArrDelayMinutes AS delay
  FROM f a JOIN f b ON a.FlightDate = b.FlightDate AND a.Dest = b.Origin
  WHERE a.ArrTime < b.DepTime AND a.Origin <> b.Dest AND a.Dest <> b.Dest AND b.Origin <> a.Origin
)
SELECT origin, dest, CAST(count(delay) AS BIGINT) AS n, CAST(sum(delay) AS DOUBLE) AS total_delay,
       CAST(sum(delay) / count(delay) AS DOUBLE) AS avg_delay
FROM pairs WHERE delay IS NOT NULL GROUP BY 1, 2
"""

HUB_CONNECTION_RANKING_SQL = _LEGS_SQL + """,
h AS (SELECT hub, count(delay) AS n, sum(delay) AS total FROM pairs WHERE delay IS NOT NULL GROUP BY hub)
SELECT hub, CAST(n AS BIGINT) AS n, CAST(total AS DOUBLE) AS total_delay, CAST(total / n AS DOUBLE) AS avg_delay,
       CAST(row_number() OVER (ORDER BY n DESC, hub) AS INTEGER) AS rank
FROM h
"""

CONNECTION_AIRLINE_MIX_SQL = _LEGS_SQL + """
SELECT CASE WHEN a1 IS NOT NULL AND a1 = a2 THEN 'same' ELSE 'mixed' END AS kind,
       CAST(count(delay) AS BIGINT) AS n, CAST(sum(delay) AS DOUBLE) AS total_delay,
       CAST(sum(delay) / count(delay) AS DOUBLE) AS avg_delay
FROM pairs WHERE delay IS NOT NULL GROUP BY 1
"""

ITINERARY_DELAY_HISTOGRAM_SQL = _LEGS_SQL + """
SELECT CAST(floor(delay / 15) * 15 AS INTEGER) AS band_start, CAST(count(*) AS BIGINT) AS n
FROM pairs WHERE delay IS NOT NULL GROUP BY 1
"""

CONNECTION_LAYOVERS_SQL = """
WITH c AS (""" + CONNECTIONS_SQL + """)
SELECT hub,
       CAST(floor(((leg2_DepTime // 100) * 60 + leg2_DepTime % 100 - ((leg1_ArrTime // 100) * 60 + leg1_ArrTime % 100)) / 15) * 15 AS INTEGER) AS band_start,
       CAST(count(*) AS BIGINT) AS n
FROM c GROUP BY 1, 2
"""

MISSED_CONNECTIONS_SQL = """
WITH f AS (
  SELECT *, coalesce(Cancelled = 0 AND Diverted = 0, false) AS flown,
         TRY_CAST(CRSDepTime AS INTEGER) AS dep, TRY_CAST(CRSArrTime AS INTEGER) AS arr
  FROM flight_records WHERE FlightDate BETWEEN DATE '2007-06-01' AND DATE '2008-05-31'
),
p AS (
  SELECT a.Dest AS hub, a.flown AND b.flown AS flown,
         a.arr // 100 * 60 + a.arr % 100 + TRY_CAST(a.ArrDelay AS DOUBLE) < b.dep // 100 * 60 + b.dep % 100 + b.DepDelay AS made
  FROM f a JOIN f b ON a.FlightDate = b.FlightDate AND a.Dest = b.Origin
  WHERE a.Origin = 'ORD' AND a.Dest <> 'JFK' AND b.Dest = 'JFK' AND b.Origin <> 'ORD' AND a.arr > a.dep AND a.arr < b.dep
)
SELECT hub, count(*) AS n_scheduled, count(*) FILTER (flown AND made) AS n_made, count(*) FILTER (flown AND NOT made) AS n_missed,
       count(*) FILTER (NOT flown) AS n_lost, count(*) FILTER (flown AND made IS NULL) AS n_unknown,
       count(*) FILTER (flown AND NOT made) / nullif(count(*) FILTER (flown AND made IS NOT NULL), 0) AS share_missed
FROM p GROUP BY hub
"""

MISSED_CONNECTION_REBOOKING_SQL = """
WITH f AS (
  SELECT *, TRY_CAST(CRSDepTime AS INTEGER) AS dep, TRY_CAST(CRSArrTime AS INTEGER) AS arr, TRY_CAST(ArrDelay AS DOUBLE) AS ad, TRY_CAST(CRSElapsedTime AS DOUBLE) AS e
  FROM flight_records WHERE FlightDate BETWEEN DATE '2007-06-01' AND DATE '2008-05-31' AND Cancelled = 0 AND Diverted = 0
),
g AS (SELECT *, dep // 100 * 60 + dep % 100 AS due, due + DepDelay AS gone, due + e + ad AS reach FROM f WHERE Dest = 'JFK' AND Origin <> 'ORD'),
missed AS (
  SELECT a.FlightDate, a.Dest AS hub, a.arr // 100 * 60 + a.arr % 100 + a.ad AS here, b.due + b.e AS planned
  FROM f a JOIN g b ON a.FlightDate = b.FlightDate AND a.Dest = b.Origin
  WHERE a.Origin = 'ORD' AND a.Dest <> 'JFK' AND a.arr > a.dep AND a.arr < b.dep AND here >= b.gone
),
taken AS (SELECT hub, planned, (SELECT min(reach) FROM g WHERE g.FlightDate = m.FlightDate AND g.Origin = m.hub AND g.gone > m.here) AS reach FROM missed m)
SELECT hub, count(*) AS n_missed, count(reach) AS n_rebooked, count(*) - count(reach) AS n_stranded, avg(reach - planned) AS avg_late FROM taken GROUP BY hub
"""
