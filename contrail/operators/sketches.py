"""Approximate aggregates: quantiles and distinct counts from mergeable per-task sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.delays import with_delay


def delay_quantiles(flights: DataFrame, probs: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate delay quantiles per airline. ``percentile_approx`` returns
    values taken from the data with rank error at most n / accuracy."""
    q = F.percentile_approx("ArrDelayMinutes", list(probs), accuracy)
    out = with_delay(flights).groupBy("AirlineID").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select("AirlineID", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(names)])


def distinct_tails(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct TailNum per (AirlineID, Year) with HyperLogLog++ (relative SD ``rsd``)."""
    f = flights.where(F.col("AirlineID").isNotNull() & F.col("TailNum").isNotNull())
    return f.groupBy("AirlineID", "Year").agg(F.approx_count_distinct("TailNum", rsd).alias("n_tails"))
