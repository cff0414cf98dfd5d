"""Delay statistics over flight records: per airline, airport, route, month and hour block."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.flights import hhmm_minutes, is_completed, safe_ratio, to_number

CAUSES = [
    ("CarrierDelay", "carrier"),
    ("WeatherDelay", "weather"),
    ("NASDelay", "nas"),
    ("SecurityDelay", "security"),
    ("LateAircraftDelay", "late_aircraft"),
]


def with_delay(flights: DataFrame, need_airline: bool = True) -> DataFrame:
    """Completed flights with a delay (and, by default, an airline)."""
    cond = is_completed() & F.col("ArrDelayMinutes").isNotNull()
    if need_airline:
        cond = cond & F.col("AirlineID").isNotNull()
    return flights.where(cond)


def mean_delay(flights: DataFrame, by: list[str], need_airline: bool = False, with_max: bool = False,
               late_share: bool = False, late_minutes: float = 15.0) -> DataFrame:
    """n and mean delay (optionally max delay and late share) of counted flights per ``by``."""
    d = F.col("ArrDelayMinutes")
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(d).alias("avg_delay")]
    if with_max:
        aggs.append(F.max(d).alias("max_delay"))
    if late_share:
        aggs.append(F.avg(F.when(d >= late_minutes, 1.0).otherwise(0.0)).alias("share_late"))
    return with_delay(flights, need_airline).groupBy(*by).agg(*aggs)


def late_share(flights: DataFrame, by: list[str], late_minutes: float = 15.0) -> DataFrame:
    """n, n_late (delay >= late_minutes) and their share per ``by``."""
    late = F.col("ArrDelayMinutes") >= late_minutes
    out = with_delay(flights).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(late, 1)).alias("n_late")
    )
    return out.withColumn("share_late", safe_ratio("n_late", "n"))


def year_over_year(flights: DataFrame, this_year: int = 2008, last_year: int = 2007) -> DataFrame:
    """Monthly mean delay per airline in two years side by side, and the change."""
    d, y = F.col("ArrDelayMinutes"), F.col("Year")
    out = with_delay(flights).where(y.isin(last_year, this_year)).groupBy("AirlineID", "Month").agg(
        F.avg(F.when(y == last_year, d)).alias(f"avg_{last_year}"),
        F.avg(F.when(y == this_year, d)).alias(f"avg_{this_year}"),
    )
    return out.withColumn("change", F.col(f"avg_{this_year}") - F.col(f"avg_{last_year}"))


def cancellation_rates(flights: DataFrame) -> DataFrame:
    """Rows, cancelled and diverted counts and the cancellation rate per airline and month."""
    out = flights.where(F.col("AirlineID").isNotNull()).groupBy("AirlineID", "Year", "Month").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count(F.when(F.col("Cancelled") == 1, 1)).alias("n_cancelled"),
        F.count(F.when(F.col("Diverted") == 1, 1)).alias("n_diverted"),
    )
    return out.withColumn("cancel_rate", safe_ratio("n_cancelled", "n_flights"))


def cause_breakdown(flights: DataFrame) -> DataFrame:
    """Delay minutes by cause per airline and month, over rows with any cause value."""
    parsed = [to_number(src).alias(name) for src, name in CAUSES]
    any_cause = F.lit(False)
    for src, _ in CAUSES:
        any_cause = any_cause | F.col(src).isNotNull()
    rows = flights.where(F.col("AirlineID").isNotNull()).select(
        "AirlineID", "Year", "Month", any_cause.alias("has_cause"), *parsed
    )
    out = rows.groupBy("AirlineID", "Year", "Month").agg(
        F.count(F.when(F.col("has_cause"), 1)).alias("n_with_cause"),
        *[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for _, name in CAUSES],
    )
    return out.where(F.col("n_with_cause") > 0)


def top_delayed(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most delayed counted flights of each month.

    ``row_number() <= k`` over a per-month window is planned with a partial group limit before
    the shuffle, so a busy month sends at most ``k`` rows per task across the network.
    """
    w = Window.partitionBy("Year", "Month").orderBy(
        F.col("ArrDelayMinutes").desc(), "FlightDate", "AirlineID", "FlightNum", "Origin", "Dest"
    )
    ranked = with_delay(flights).select(
        "Year", "Month", "FlightDate", "AirlineID", "FlightNum", "Origin", "Dest", "ArrDelayMinutes",
        F.row_number().over(w).alias("rank"),
    )
    return ranked.where(F.col("rank") <= k).select(
        "Year", "Month", F.col("rank").cast("int").alias("rank"), "FlightDate", "AirlineID", "FlightNum",
        "Origin", "Dest", "ArrDelayMinutes",
    )


def tail_rotations(flights: DataFrame) -> DataFrame:
    """Each aircraft's completed flights of a day in departure order, with the previous flight's
    destination and the turn time in minutes (hhmm converted; may be negative)."""
    w = Window.partitionBy("TailNum", "FlightDate").orderBy("DepTime", "ArrTime", "Origin", "Dest", "FlightNum")
    f = flights.where(
        is_completed() & F.col("TailNum").isNotNull() & F.col("DepTime").isNotNull() & F.col("ArrTime").isNotNull()
    )
    out = f.select(
        "TailNum", "FlightDate", "Origin", "Dest", "DepTime", "ArrTime", "FlightNum",
        F.row_number().over(w).cast("int").alias("seq"),
        F.lag("Dest").over(w).alias("prev_dest"),
        F.lag("ArrTime").over(w).alias("prev_arr"),
    )
    return out.select(
        "TailNum", "FlightDate", "seq", "Origin", "Dest", "DepTime", "ArrTime", "FlightNum", "prev_dest",
        (hhmm_minutes("DepTime") - hhmm_minutes("prev_arr")).cast("int").alias("turn_minutes"),
    )


def moving_route_delay(flights: DataFrame, months: int = 12) -> DataFrame:
    """Per route and month: the month's counted flights and mean delay, and the mean over the
    trailing ``months`` calendar months (flight-weighted, months without flights add nothing).

    Flights are first reduced to one row per (route, month); the window then runs per route
    over at most one row per calendar month.
    """
    per_month = with_delay(flights, need_airline=False).groupBy("Origin", "Dest", "Year", "Month").agg(
        F.count(F.lit(1)).alias("n"), F.sum("ArrDelayMinutes").alias("s")
    )
    idx = F.col("Year") * 12 + F.col("Month") - 1
    w = Window.partitionBy("Origin", "Dest").orderBy(idx).rangeBetween(-(months - 1), 0)
    return per_month.select(
        "Origin", "Dest", "Year", "Month", "n",
        (F.col("s") / F.col("n")).alias("avg_delay"),
        F.sum("n").over(w).alias("n_window"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("moving_avg_delay"),
    )


def delay_propagation(flights: DataFrame, late: float = 15.0) -> DataFrame:
    """Departures with late-aircraft delay per airport and day, and those of them whose aircraft had
    arrived ``late`` minutes or more behind schedule on an earlier flight of the day.

    Only the first late flight of an aircraft's day matters, so one minimum per aircraft and day tells for
    every departure whether it follows one. Departures without a tail number follow none.
    """
    rows = flights.where(is_completed()).withColumns({"dep": F.col("CRSDepTime").try_cast("int"), "minutes": F.col("LateAircraftDelay").try_cast("double")})
    first = rows.where((F.col("ArrDelayMinutes") >= late) & F.col("TailNum").isNotNull()).groupBy("TailNum", "FlightDate").agg(F.min("dep").alias("first_late"))
    delayed = rows.where("minutes > 0").join(first, ["TailNum", "FlightDate"], "left")
    following = F.when(F.col("first_late") < F.col("dep"), F.col("minutes"))
    totals = delayed.groupBy(F.col("Origin").alias("airport"), F.col("FlightDate").alias("day")).agg(
        F.count("*").alias("n"), F.sum("minutes").alias("late_aircraft_minutes"), F.count(following).alias("n_following"),
        F.coalesce(F.sum(following), F.lit(0.0)).alias("following_minutes"),
    )
    return totals.withColumn("share_following", F.col("following_minutes") / F.col("late_aircraft_minutes"))


def unusual_days(flights: DataFrame, late: float = 15.0) -> DataFrame:
    """Per airport and day, how far the number of cancelled, diverted and late departures was from what the
    airport's share over the whole table lets expect, in standard deviations."""
    minutes = F.col("ArrDelayMinutes")
    disrupted = F.when((F.col("Cancelled") == 1) | (F.col("Diverted") == 1) | (minutes >= late), 1).when(is_completed() & (minutes < late), 0)
    days = (
        flights.select(F.col("Origin").alias("airport"), F.col("FlightDate").alias("day"), disrupted.alias("disrupted")).where("disrupted is not null")
        .groupBy("airport", "day").agg(F.count("*").alias("n_flights"), F.sum("disrupted").alias("n_disrupted"))
    )
    always = Window.partitionBy("airport")  # a row for each day
    share = F.sum("n_disrupted").over(always) / F.sum("n_flights").over(always)
    expected = F.col("n_flights") * F.col("share")
    score = F.when((F.col("share") > 0) & (F.col("share") < 1), F.round((F.col("n_disrupted") - expected) / F.sqrt(expected * (1 - F.col("share"))), 6))
    return days.withColumn("share", share).select("airport", "day", "n_flights", "n_disrupted", expected.alias("expected"), score.alias("score"))


def delay_history(flights: DataFrame, days: int = 28) -> DataFrame:
    """Every counted flight with number and mean delay of its airline's, origin's and route's flights in the ``days`` before.

    Flights are first summed per group and day, so a window holds one row for each day, however busy the group."""
    counted = with_delay(flights)
    out = counted.select("FlightDate", "AirlineID", "FlightNum", "Origin", "Dest", "CRSDepTime", "ArrDelayMinutes")
    for name, keys in (("airline", ["AirlineID"]), ("origin", ["Origin"]), ("route", ["Origin", "Dest"])):
        daily = counted.groupBy(*keys, "FlightDate").agg(F.count("*").alias("n"), F.sum("ArrDelayMinutes").alias("s"))
        before = Window.partitionBy(*keys).orderBy(F.unix_date("FlightDate")).rangeBetween(-days, -1)
        n = F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{name}_n")
        out = out.join(daily.select(*keys, "FlightDate", n, (F.sum("s").over(before) / F.sum("n").over(before)).alias(f"{name}_delay")), [*keys, "FlightDate"])
    records = [f"{name}_{value}" for name in ("airline", "origin", "route") for value in ("n", "delay")]
    return out.select("FlightDate", "AirlineID", "FlightNum", "Origin", "Dest", "CRSDepTime", "ArrDelayMinutes", *records)


def delay_chains(flights: DataFrame, late: float = 15.0) -> DataFrame:
    """Runs of flights that an aircraft made late in a row on one day, in the order of the timetable.

    Repeated rows of a flight count once, with the largest delay."""
    legs = flights.where(is_completed() & F.col("TailNum").isNotNull() & F.col("ArrDelayMinutes").isNotNull())
    legs = legs.groupBy("TailNum", "FlightDate", "CRSDepTime", "Origin", "Dest").agg(F.max("ArrDelayMinutes").alias("delay"))
    day = Window.partitionBy("TailNum", "FlightDate").orderBy("CRSDepTime", "Origin", "Dest")
    is_late = F.col("delay") >= late
    begins = is_late & ~F.coalesce(F.lag(is_late).over(day), F.lit(False))
    rows = legs.withColumns({"begins": begins, "at": F.row_number().over(day), "last": F.lead("delay").over(day).isNull()})
    rows = rows.withColumn("chain", F.sum(F.col("begins").cast("int")).over(day).cast("int")).where(is_late)
    return rows.groupBy("TailNum", "FlightDate", "chain").agg(
        F.min_by("CRSDepTime", "at").alias("start_time"), F.min_by("Origin", "at").alias("start_airport"), F.max_by("Dest", "at").alias("end_airport"),
        F.count("*").alias("n_flights"), F.min_by("delay", "at").alias("first_delay"),
        F.coalesce(F.sum(F.when(~F.col("begins"), F.col("delay"))), F.lit(0.0)).alias("later_delay"), (~F.max("last")).alias("recovered"),
    )
