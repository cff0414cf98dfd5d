from pyspark.sql import functions as F

from contrail.functions.formatting import format_series, format_summary
from contrail.operators import flights as fl
from contrail.operators import itineraries as it
from contrail.operators import monthly as mo
from contrail.plans import itinerary_queries as iq


def test_summary_text(spark):
    df = spark.createDataFrame([(3, 21.0, 63.0), (0, None, 0.0), (180563, 75.97, 13717461.0)], "n long, a double, t double")
    got = [r[0] for r in df.select(format_summary(F.col("n"), F.col("a"), F.col("t"))).collect()]
    assert got == ["3.0, 21.0, 63.0", "0.0, NaN, 0.0", "180563.0, 75.97, 1.3717461E7"]


def test_series_text(spark):
    df = spark.createDataFrame([([(1, 12), (2, 9)],)], "s array<struct<Month:int,value:int>>")
    assert df.select(format_series(F.col("s"))).first()[0] == "(1,12),(2,9),"


def test_running_total_ends_at_two_leg_total(spark, sf_mid):
    run = iq.running_delay(spark, sf_mid).orderBy(F.col("day").desc(), F.col("hub").desc()).first()
    total = iq.two_leg_delay(spark, sf_mid).first()
    assert (run.n, run.total_delay) == (total.n, total.total_delay)
    assert abs(run.avg_delay - total.avg_delay) < 1e-12


def test_partition_count_does_not_change_results(spark, sf_mid):
    flights = spark.read.parquet(f"{sf_mid}/flight_records.parquet")
    base = it.two_leg_delay(flights).first()
    for n in (1, 3, 17):
        other = it.two_leg_delay(flights.repartition(n)).first()
        assert (other.n, other.total_delay) == (base.n, base.total_delay)


def test_daily_partials_merge_to_total(spark, sf_mid):
    legs = fl.period_legs(spark.read.parquet(f"{sf_mid}/flight_records.parquet"))
    merged = it.overall(it.delay_by_day(legs)).first()
    total = it.overall(it.pair_totals(legs)).first()
    assert (merged.n, merged.total_delay) == (total.n, total.total_delay)


def test_sort_within_groups_layout(spark):
    rows = [(a, m) for a in ("b", "a", "c") for m in (12, 3, 7)]
    df = mo.sort_within_groups(spark.createDataFrame(rows, "AirlineID string, Month int"), ["AirlineID"], ["Month"], 2)
    parts = df.rdd.glom().collect()
    seen = set()
    for p in parts:
        keys = [r.AirlineID for r in p]
        assert keys == sorted(keys)
        for k in set(keys):
            assert k not in seen
            seen.add(k)
            assert [r.Month for r in p if r.AirlineID == k] == [3, 7, 12]
