"""Mean arrival delay per airline and month, in long, wide and text-report form.

The wide forms are one aggregation: each airline's twelve monthly counts and sums are
conditional aggregates in a single ``groupBy(AirlineID)``, so filling months without flights
needs no join and a busy airline is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.flights import is_completed, safe_ratio
from contrail.functions.formatting import java_double
from contrail.operators.flights import in_year
from contrail.schema import MONTH_COLUMNS

MONTHS = list(range(1, 13))


def counted(flights: DataFrame, year: int | None = 2008) -> DataFrame:
    """Completed flights with an airline and a delay, optionally of one year."""
    known = flights.where(is_completed() & F.col("AirlineID").isNotNull() & F.col("ArrDelayMinutes").isNotNull())
    return known if year is None else in_year(known, year)


def monthly_delay(flights: DataFrame, year: int = 2008, by: tuple[str, ...] = ("AirlineID", "Month")) -> DataFrame:
    """Counted flights and their unrounded mean delay per airline and month (long form)."""
    return counted(flights, year).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg("ArrDelayMinutes").alias("avg_delay")
    )


def _delay(rounding: str | None) -> Column:
    d = F.col("ArrDelayMinutes")
    return d if rounding is None else d.cast("long")  # whole minutes, truncated


def month_aggregates(flights: DataFrame, year: int = 2008, rounding: str | None = None) -> DataFrame:
    """One row per airline with ``n01..n12`` and ``s01..s12`` (count and delay sum per month)."""
    d = _delay(rounding)
    aggs = []
    for m in MONTHS:
        hit = F.col("Month") == m
        aggs.append(F.count(F.when(hit, F.lit(1))).alias(f"n{m:02d}"))
        aggs.append(F.sum(F.when(hit, d)).alias(f"s{m:02d}"))
    return counted(flights, year).groupBy("AirlineID").agg(*aggs)


def month_value(m: int, rounding: str | None) -> Column:
    """The month's value from its count and sum; 0 for a month without flights."""
    n, s = F.col(f"n{m:02d}"), F.col(f"s{m:02d}")
    if rounding is None:
        return F.coalesce(safe_ratio(s, n), F.lit(0.0))
    if rounding == "ceil":
        return F.coalesce(F.ceil(safe_ratio(s, n)), F.lit(0)).cast("long")
    if rounding == "trunc":
        return F.coalesce(F.floor(safe_ratio(s, n)), F.lit(0)).cast("long")
    raise ValueError(f"unknown rounding {rounding!r}")


def whole_minute_monthly(flights: DataFrame, year: int = 2008) -> DataFrame:
    """(AirlineID, Month, n, avg_ceil, avg_trunc): each delay truncated to whole minutes, then
    the month's mean rounded up, and the whole-minute sum divided by the count and truncated."""
    d = F.col("ArrDelayMinutes").cast("long")
    out = counted(flights, year).groupBy("AirlineID", "Month").agg(F.count(F.lit(1)).alias("n"), F.sum(d).alias("s"))
    return out.select(
        "AirlineID", "Month", "n",
        F.ceil(F.col("s") / F.col("n")).cast("long").alias("avg_ceil"),
        F.floor(F.col("s") / F.col("n")).cast("long").alias("avg_trunc"),
    )


def wide_means(flights: DataFrame, year: int = 2008) -> DataFrame:
    """(AirlineID, m01 .. m12): unrounded monthly means, 0.0 where a month had no flights."""
    agg = month_aggregates(flights, year)
    return agg.select("AirlineID", *[month_value(m, None).alias(c) for m, c in zip(MONTHS, MONTH_COLUMNS)])


def dense_monthly(flights: DataFrame, year: int = 2008) -> DataFrame:
    """Every observed airline with all twelve months: (AirlineID, Month, n, avg_delay), zero-filled."""
    agg = month_aggregates(flights, year)
    rows = F.array(*[
        F.struct(F.lit(m).alias("Month"), F.col(f"n{m:02d}").cast("long").alias("n"), month_value(m, None).alias("avg_delay"))
        for m in MONTHS
    ])
    return agg.select("AirlineID", F.inline(rows))


def series_text(rounding: str | None) -> Column:
    """'(1,v),(2,v),...,(12,v),' with the trailing comma, from the month aggregates."""
    parts = []
    for m in MONTHS:
        v = month_value(m, rounding)
        parts += [F.lit(f"({m},"), java_double(v) if rounding is None else v.cast("string"), F.lit("),")]
    return F.concat(*parts)


def shard_of(key: str | Column = "AirlineID", shards: int = 11) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.abs(k.try_cast("int") % shards).cast("int")


def monthly_report(flights: DataFrame, year: int = 2008, rounding: str | None = "ceil", shards: int = 11) -> DataFrame:
    """(AirlineID, report, shard): 'AirlineID<TAB>(1,v),...,(12,v),' per airline.

    ``rounding='ceil'`` rounds each month's mean of whole-minute delays up, ``'trunc'`` divides
    the whole-minute sum by the count and truncates, ``None`` prints the unrounded mean.
    """
    agg = month_aggregates(flights, year, rounding)
    report = F.concat(F.col("AirlineID"), F.lit("\t"), series_text(rounding))
    return agg.select("AirlineID", report.alias("report"), shard_of("AirlineID", shards).alias("shard"))


def sort_within_groups(df: DataFrame, keys: list[str], order_by: list[str], partitions: int | None = None) -> DataFrame:
    """Clusters rows by ``keys`` (all rows of a key in one partition) and orders each partition
    by keys, then ``order_by`` -- the layout a per-key ordered writer needs."""
    parts = df.repartition(partitions, *keys) if partitions else df.repartition(*keys)
    return parts.sortWithinPartitions(*keys, *order_by)


def month_series(monthly: DataFrame, value: str = "avg_delay") -> DataFrame:
    """Each airline's (Month, value) rows collected into one month-ordered list (at most 12)."""
    return monthly.groupBy("AirlineID").agg(
        F.sort_array(F.collect_list(F.struct("Month", F.col(value).alias("value")))).alias("series")
    )
