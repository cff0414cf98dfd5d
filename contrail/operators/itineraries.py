"""Same-day two-leg itineraries: pairing legs through a hub, and pair aggregates.

A pair is a first leg and a second leg with equal FlightDate and hub where the first leg's
ArrTime is strictly below the second leg's DepTime (bare hhmm integers; a null time never pairs).
Every combination counts, so repeated rows multiply pairs. A pair's delay is the sum of both
legs' ArrDelayMinutes; pairs with a null delay are left out of counts and sums.

Listing pairs (:func:`pair_legs`, :func:`connections`) is an equi-join on (FlightDate, hub), with busy
hub-days dealt over several tasks: its output *is* the pairs. Aggregates over pairs never build them. :func:`pair_totals` first
collapses each side to one row per (keys, clock time) with a count and a delay sum -- a partial
aggregate that runs before the shuffle, so a hot hub or day is combined map-side -- and then
sweeps each (FlightDate, hub) group in descending time order with a running window. A group holds
at most one row per distinct hhmm value per side (2 x 2401), whatever the data volume, so neither
skew nor pair growth reaches a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.flights import hhmm_minutes, in_months, is_completed, is_valid, safe_ratio, to_number, year_month
from contrail.operators.flights import (
    DEFAULT_DEST, DEFAULT_END, DEFAULT_ORIGIN, DEFAULT_START, completed, in_period, period_legs,
)
from contrail.operators.flights import legs as tag_legs

LEG_COLUMNS = ["AirlineID", "DepTime", "ArrTime", "ArrDelayMinutes"]
#: Pairs of a hub-day that one task lists.
PAIRS_TOGETHER = 5_000_000


def leg_rows(legs: DataFrame) -> DataFrame:
    """The tagged legs projected to FlightDate, hub, leg and the copied leg columns."""
    return legs.select("FlightDate", "hub", "leg", *LEG_COLUMNS)


def _side(legs: DataFrame, leg: int, prefix: str) -> DataFrame:
    return legs.where(F.col("leg") == leg).select(
        "FlightDate", "hub", *[F.col(c).alias(f"{prefix}_{c}") for c in LEG_COLUMNS]
    )


def _busy_hub_days(legs: DataFrame) -> DataFrame:
    """(FlightDate, hub) whose pairs are too many for one task, with the number of ``parts`` to deal them over."""
    n = [F.sum(F.when(F.col("leg") == leg, 1).otherwise(0)) for leg in (1, 2)]
    parts = F.ceil(n[0].cast("double") * n[1] / PAIRS_TOGETHER).cast("int")
    return legs.groupBy("FlightDate", "hub").agg(parts.alias("parts")).where("parts > 1")


def pair_legs(legs: DataFrame) -> DataFrame:
    """Every (leg 1, leg 2) combination with equal FlightDate and hub, before any time test.

    On a busy hub-day the first legs are dealt over several parts and the second legs repeated for each, so that no
    task lists all its pairs."""
    # At most one row for each day and airport, however many flights there are.
    busy = F.broadcast(_busy_hub_days(legs))
    parts = F.coalesce("parts", F.lit(1))
    one = _side(legs, 1, "leg1").join(busy, ["FlightDate", "hub"], "left")
    one = one.withColumn("part", F.pmod(F.monotonically_increasing_id(), parts).cast("int")).drop("parts")
    two = _side(legs, 2, "leg2").join(busy, ["FlightDate", "hub"], "left")
    two = two.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
    return one.join(two, ["FlightDate", "hub", "part"], "inner").drop("part")


def connections(legs: DataFrame) -> DataFrame:
    """Pairs whose first leg arrives strictly before the second departs, with their total delay
    (NULL when either delay is NULL)."""
    pairs = pair_legs(legs).where(F.col("leg1_ArrTime") < F.col("leg2_DepTime"))
    return pairs.withColumn("total_delay", F.col("leg1_ArrDelayMinutes") + F.col("leg2_ArrDelayMinutes"))


def join_first_pairs(flights: DataFrame, origin: str = DEFAULT_ORIGIN, dest: str = DEFAULT_DEST) -> DataFrame:
    """Leg pairs joined before any status or period test, keeping what those tests need.

    Catalyst still pushes the later status and period tests below the join, to both scans; the
    result equals filtering first."""
    cols = ["FlightDate", "hub", "AirlineID", "DepTime", "ArrTime", "ArrDelayMinutes", "Cancelled", "Diverted"]
    tagged = tag_legs(flights, origin, dest)

    def side(leg: int, prefix: str) -> DataFrame:
        return tagged.where(F.col("leg") == leg).select(
            "FlightDate", "hub", *[F.col(c).alias(f"{prefix}_{c}") for c in cols[2:]]
        )

    return side(1, "leg1").join(side(2, "leg2"), ["FlightDate", "hub"], "inner")


def filter_pairs(pairs: DataFrame, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END) -> DataFrame:
    """Keeps joined pairs whose legs are both completed and whose (shared) date is in the period,
    and whose first leg arrives strictly before the second departs."""
    cond = is_completed("leg1_Cancelled", "leg1_Diverted") & is_completed("leg2_Cancelled", "leg2_Diverted")
    if start is not None or end is not None:
        cond = cond & in_months(start, end, year_col=None)
    return pairs.where(cond & (F.col("leg1_ArrTime") < F.col("leg2_DepTime")))


def pair_sums(pairs: DataFrame) -> DataFrame:
    """Pair-weighted total over listed pairs: one row (n, total_delay, avg_delay)."""
    d = F.col("leg1_ArrDelayMinutes") + F.col("leg2_ArrDelayMinutes")
    out = pairs.agg(F.count(d).alias("n"), F.coalesce(F.sum(d), F.lit(0.0)).alias("total_delay"))
    return out.withColumn("avg_delay", safe_ratio("total_delay", "n"))


def pair_totals(legs: DataFrame, keys: tuple[str, ...] = ("FlightDate", "hub")) -> DataFrame:
    """Counted pairs ``n`` and their delay sum ``total_delay`` per ``keys`` (which must include
    FlightDate and hub). Every key with any leg appears, with n = 0 when it has no pair."""
    keys = list(keys)
    countable = (
        F.col("ArrDelayMinutes").isNotNull()
        & F.when(F.col("leg") == 1, F.col("ArrTime")).otherwise(F.col("DepTime")).isNotNull()
    )
    sides = (
        legs.select(
            *keys,
            "leg",
            F.when(F.col("leg") == 1, F.col("ArrTime")).otherwise(F.col("DepTime")).alias("t"),
            F.when(countable, F.lit(1)).otherwise(F.lit(0)).alias("one"),
            F.when(countable, F.col("ArrDelayMinutes")).alias("d"),
        )
        .groupBy(*keys, "leg", "t")
        .agg(F.sum("one").cast("long").alias("c"), F.coalesce(F.sum("d"), F.lit(0.0)).alias("s"))
    )
    return _sweep(sides, keys)


def _sweep(sides: DataFrame, keys: list[str]) -> DataFrame:
    """Pair counts and delay sums per ``keys`` of legs collapsed to (keys, leg, t) with a count ``c`` and a
    delay sum ``s``."""
    # Descending time, first legs before second legs at equal time: the running sums seen by a
    # first-leg row cover exactly the second legs departing strictly after it arrives.
    later = (
        Window.partitionBy(*keys)
        .orderBy(F.col("t").desc_nulls_last(), F.col("leg").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    swept = sides.select(
        *keys,
        "leg",
        "c",
        "s",
        F.sum(F.when(F.col("leg") == 2, F.col("c")).otherwise(0)).over(later).alias("c2"),
        F.sum(F.when(F.col("leg") == 2, F.col("s")).otherwise(0.0)).over(later).alias("s2"),
    )
    first = F.col("leg") == 1
    return swept.groupBy(*keys).agg(
        F.sum(F.when(first, F.col("c") * F.col("c2")).otherwise(0)).cast("long").alias("n"),
        F.sum(F.when(first, F.col("s") * F.col("c2") + F.col("c") * F.col("s2")).otherwise(0.0)).alias("total_delay"),
    )


def overall(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Merges partial (n, total_delay) rows into a pair-weighted mean -- not a mean of means."""
    agg = [
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum("total_delay"), F.lit(0.0)).alias("total_delay"),
    ]
    out = totals.groupBy(*group_cols).agg(*agg) if group_cols else totals.agg(*agg)
    return out.withColumn("avg_delay", safe_ratio("total_delay", "n"))


def two_leg_delay(flights: DataFrame, origin: str = DEFAULT_ORIGIN, dest: str = DEFAULT_DEST,
                  start: str | None = DEFAULT_START, end: str | None = DEFAULT_END) -> DataFrame:
    """One row: counted pairs, total delay and pair-weighted mean delay; (0, 0.0, NULL) when empty."""
    return overall(pair_totals(period_legs(flights, origin, dest, start, end)))


def delay_by_day_hub(legs: DataFrame) -> DataFrame:
    """Pair count and delay per (day, hub) for every (day, hub) that has any leg."""
    return pair_totals(legs).select(F.col("FlightDate").alias("day"), "hub", "n", "total_delay")


def delay_by_day(legs: DataFrame) -> DataFrame:
    """Pair count and delay per day with at least one counted pair."""
    t = pair_totals(legs).where(F.col("n") > 0)
    return t.groupBy(F.col("FlightDate").alias("day")).agg(
        F.sum("n").cast("long").alias("n"), F.sum("total_delay").alias("total_delay")
    )


def by_month(legs: DataFrame) -> DataFrame:
    """Pair count, delay and mean per yyyyMM month with at least one counted pair."""
    t = pair_totals(legs).where(F.col("n") > 0).withColumn("month", year_month("FlightDate"))
    return overall(t, "month")


def running_delay(hub_totals: DataFrame) -> DataFrame:
    """Running n, total and mean after each (day, hub), in day then hub order.

    The running sum is split in two so that no window spans the whole table: a per-day window
    over hubs, plus the totals of all earlier days. Days are few (one row per calendar day), so
    the day-level prefix runs over a small table and is joined back on ``day``.
    """
    within = Window.partitionBy("day").orderBy("hub").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = hub_totals.groupBy("day").agg(F.sum("n").alias("dn"), F.sum("total_delay").alias("dt"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select(
        "day",
        F.coalesce(F.sum("dn").over(before), F.lit(0)).alias("n0"),
        F.coalesce(F.sum("dt").over(before), F.lit(0.0)).alias("t0"),
    )
    run = hub_totals.select(
        "day", "hub",
        F.sum("n").over(within).alias("rn"),
        F.sum("total_delay").over(within).alias("rt"),
    )
    out = run.join(offsets, "day").select(
        "day", "hub",
        (F.col("n0") + F.col("rn")).cast("long").alias("n"),
        (F.col("t0") + F.col("rt")).alias("total_delay"),
    )
    return out.withColumn("avg_delay", safe_ratio("total_delay", "n"))


def hub_ranking(legs: DataFrame) -> DataFrame:
    """Hubs ranked by counted pairs (ties by hub in binary order), with total and mean delay."""
    per_hub = overall(pair_totals(legs).where(F.col("n") > 0), "hub")
    # One row per hub: the ranking window spans a table bounded by the number of airports.
    w = Window.orderBy(F.col("n").desc(), F.col("hub").asc())
    return per_hub.withColumn("rank", F.row_number().over(w).cast("int"))


def airline_mix(legs: DataFrame) -> DataFrame:
    """Pairs flown on one airline ('same': equal non-null AirlineID) against the rest ('mixed')."""
    # Each leg counts once among all legs and once among its airline's, so one sweep gives both totals.
    groups = F.array(
        F.struct(F.lit(False).alias("same"), F.lit("").alias("carrier")),
        F.struct(F.lit(True).alias("same"), F.col("AirlineID").alias("carrier")),
    )
    grouped = legs.select("*", F.inline(groups)).where(F.col("carrier").isNotNull())
    both = pair_totals(grouped, ("FlightDate", "hub", "same", "carrier")).agg(
        F.sum(F.when(~F.col("same"), F.col("n")).otherwise(0)).alias("an"),
        F.sum(F.when(~F.col("same"), F.col("total_delay")).otherwise(0.0)).alias("at"),
        F.sum(F.when(F.col("same"), F.col("n")).otherwise(0)).alias("sn"),
        F.sum(F.when(F.col("same"), F.col("total_delay")).otherwise(0.0)).alias("st"),
    )
    kinds = F.array(
        F.struct(F.lit("same").alias("kind"), F.col("sn").alias("n"), F.col("st").alias("total_delay")),
        F.struct(F.lit("mixed").alias("kind"), (F.col("an") - F.col("sn")).alias("n"), (F.col("at") - F.col("st")).alias("total_delay")),
    )
    rows = both.select(F.explode(kinds).alias("k")).select(
        "k.kind", F.col("k.n").cast("long").alias("n"), "k.total_delay"
    )
    return rows.where(F.col("n") > 0).withColumn("avg_delay", safe_ratio("total_delay", "n"))


def _collapsed(legs: DataFrame, leg: int, time_col: str, extra: list[str]) -> DataFrame:
    """One side of the pairs, collapsed to distinct (FlightDate, hub, extra, time, delay) with a count."""
    return (
        legs.where((F.col("leg") == leg) & F.col(time_col).isNotNull() & F.col("ArrDelayMinutes").isNotNull())
        .groupBy("FlightDate", "hub", *extra, F.col(time_col).alias("t"), F.col("ArrDelayMinutes").alias("d"))
        .agg(F.count(F.lit(1)).alias("c"))
    )


def delay_histogram(legs: DataFrame, width: int = 15) -> DataFrame:
    """Counted pairs per band of combined delay, band_start = width * floor(delay / width).

    Each side is first collapsed to distinct (day, hub, time, delay) with a count, so repeats
    and hot keys shrink before the equi-join; pairs are counted as products of those counts.
    """
    one = _collapsed(legs, 1, "ArrTime", []).alias("a")
    two = _collapsed(legs, 2, "DepTime", []).alias("b")
    joined = one.join(two, ["FlightDate", "hub"]).where(F.col("a.t") < F.col("b.t"))
    band = (F.floor((F.col("a.d") + F.col("b.d")) / width) * width).cast("int")
    return joined.groupBy(band.alias("band_start")).agg(F.sum(F.col("a.c") * F.col("b.c")).cast("long").alias("n"))


def layover_bands(legs: DataFrame, width: int = 15) -> DataFrame:
    """Connections per hub and band of layover minutes (second leg's DepTime minus first leg's
    ArrTime, hhmm converted), band_start = width * floor(minutes / width).

    Each side is collapsed to distinct (day, hub, time) with a count before the equi-join."""
    def side(leg: int, time_col: str, name: str) -> DataFrame:
        return (
            legs.where((F.col("leg") == leg) & F.col(time_col).isNotNull())
            .groupBy("FlightDate", "hub", F.col(time_col).alias(name))
            .agg(F.count(F.lit(1)).alias(f"c_{name}"))
        )

    pairs = side(1, "ArrTime", "t1").join(side(2, "DepTime", "t2"), ["FlightDate", "hub"]).where(F.col("t1") < F.col("t2"))
    band = (F.floor((hhmm_minutes("t2") - hhmm_minutes("t1")) / width) * width).cast("int")
    return pairs.groupBy("hub", band.alias("band_start")).agg(F.sum(F.col("c_t1") * F.col("c_t2")).cast("long").alias("n"))


def all_route_totals(flights: DataFrame, start: str | None = DEFAULT_START, end: str | None = DEFAULT_END) -> DataFrame:
    """Counted two-leg pairs and delays for every ordered pair of distinct airports (A, B).

    Leg 1 is any completed flight A -> H, leg 2 any completed flight H -> B on the same day,
    with A, H and B distinct. Each side is collapsed to distinct (day, hub, end airport, time) with a
    count and delay sum and repeated for every airport at the other end; a sweep per (day, A, H, B) then
    counts the pairs, so work grows with legs times airports and never with pairs of legs.
    """
    f = in_period(completed(flights), start, end).where(F.col("ArrDelayMinutes").isNotNull())

    def side(leg: int, hub: str, end: str, time: str, name: str) -> DataFrame:
        return (
            f.where(F.col(time).isNotNull() & (F.col("Origin") != F.col("Dest")))
            .groupBy("FlightDate", F.col(hub).alias("hub"), F.col(end).alias(name), F.lit(leg).alias("leg"), F.col(time).alias("t"))
            .agg(F.count(F.lit(1)).alias("c"), F.sum("ArrDelayMinutes").alias("s"))
        )

    one, two = side(1, "Dest", "Origin", "ArrTime", "origin"), side(2, "Origin", "Dest", "DepTime", "dest")
    at = ["FlightDate", "hub"]
    sides = one.join(two.select(*at, "dest").distinct(), at).unionByName(two.join(one.select(*at, "origin").distinct(), at))
    totals = _sweep(sides.where(F.col("origin") != F.col("dest")), [*at, "origin", "dest"])
    return overall(totals.where(F.col("n") > 0), "origin", "dest")


def connection_outcomes(legs: DataFrame) -> DataFrame:
    """Per hub, the scheduled connections and how many were made, missed, lost or can't be told.

    ``legs`` are tagged legs of any status. A connection is scheduled when the first leg lands on the day it
    leaves and before the second is due to depart, by the timetable. It is lost when either leg was cancelled
    or diverted (or its flags are null), unknown without both actual delays, and made when the first leg
    arrived before the second left. Each side is collapsed to distinct (day, hub, times) with a count before
    the equi-join, so a hub-day holds at most one row per timetable minute and delay, however many its flights.
    """
    def side(leg: int, due: str, delay: str, number: int) -> DataFrame:
        rows = legs.where(F.col("leg") == leg).select(
            "FlightDate", "hub", to_number("CRSDepTime", "int").alias("dep"), to_number(due, "int").alias("due"),
            is_valid().alias("flown"), to_number(F.col(delay).cast("string")).alias("delay"),
        )
        if leg == 1:
            rows = rows.where(F.col("due") > F.col("dep"))
        actual = F.when(F.col("flown"), hhmm_minutes("due") + F.col("delay"))
        return rows.groupBy("FlightDate", "hub", F.col("due").alias(f"due{number}"), F.col("flown").alias(f"flown{number}"), actual.alias(f"at{number}")).agg(
            F.count(F.lit(1)).alias(f"c{number}")
        )

    pairs = side(1, "CRSArrTime", "ArrDelay", 1).join(side(2, "CRSDepTime", "DepDelay", 2), ["FlightDate", "hub"])
    made = F.col("at1") < F.col("at2")
    outcome = F.when(~(F.col("flown1") & F.col("flown2")), "lost").when(made.isNull(), "unknown").when(made, "made").otherwise("missed")
    c = F.col("c1") * F.col("c2")

    def n_of(kind: str) -> Column:
        return F.sum(F.when(outcome == kind, c).otherwise(0)).cast("long").alias(f"n_{kind}")

    counts = pairs.where(F.col("due1") < F.col("due2")).groupBy("hub").agg(
        F.sum(c).cast("long").alias("n_scheduled"), *[n_of(k) for k in ("made", "missed", "lost", "unknown")]
    )
    return counts.withColumn("share_missed", safe_ratio("n_missed", F.col("n_made") + F.col("n_missed")))


def rebookings(legs: DataFrame) -> DataFrame:
    """Per hub, the missed connections of :func:`connection_outcomes`, how many of them still get a flight that day, and how much
    later than planned those reach the destination, in minutes.

    Passengers take the flight that arrives first among those that leave after they have landed. One sweep of a hub-day, back from its
    last departure, tells that for every minute; flights and missed connections are collapsed to minutes before it.
    """
    flown = legs.where(is_completed())
    arrived = hhmm_minutes(to_number("CRSArrTime", "int")) + to_number(F.col("ArrDelay").cast("string"))
    due = hhmm_minutes(to_number("CRSDepTime", "int"))
    planned = due + to_number("CRSElapsedTime")
    day = ["FlightDate", "hub"]
    first = flown.where((F.col("leg") == 1) & (to_number("CRSArrTime", "int") > to_number("CRSDepTime", "int")) & arrived.isNotNull())
    first = first.groupBy(*day, to_number("CRSArrTime", "int").alias("due1"), arrived.alias("t")).agg(F.count("*").alias("c1"))
    second = flown.where((F.col("leg") == 2) & F.col("DepDelay").isNotNull())
    left = due + F.col("DepDelay")
    missable = second.groupBy(*day, to_number("CRSDepTime", "int").alias("due2"), left.alias("left"), planned.alias("planned")).agg(F.count("*").alias("c2"))
    missed = first.join(missable, day).where((F.col("due1") < F.col("due2")) & (F.col("t") >= F.col("left")))
    missed = missed.groupBy(*day, "t").agg(F.sum(F.col("c1") * F.col("c2")).alias("n"), F.sum(F.col("c1") * F.col("c2") * F.col("planned")).alias("planned"))
    reach = planned + to_number(F.col("ArrDelay").cast("string"))
    flights = second.where(reach.isNotNull()).groupBy(*day, left.alias("t")).agg(F.min(reach).alias("reach"))
    # At the same minute passengers come first: they need a flight that leaves strictly later.
    later = Window.partitionBy(*day).orderBy(F.desc("t"), F.col("n").isNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = missed.unionByName(flights, allowMissingColumns=True).select("hub", "n", "planned", F.min("reach").over(later).alias("reach")).where("n is not null")
    n_rebooked = F.coalesce(F.sum(F.when(F.col("reach").isNotNull(), F.col("n"))), F.lit(0))
    late = F.sum(F.col("n") * F.col("reach") - F.col("planned"))
    return swept.groupBy("hub").agg(F.sum("n").alias("n_missed"), n_rebooked.alias("n_rebooked"), (F.sum("n") - n_rebooked).alias("n_stranded"), safe_ratio(late, n_rebooked).alias("avg_late"))
