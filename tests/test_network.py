import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.operators import graph as gr
from contrail.plans import network_queries as q
from tests.helpers import check_against_sql


def completed_rows(spark, data_dir):
    f = spark.read.parquet(f"{data_dir}/flight_records.parquet")
    return f.where("Cancelled = 0 AND Diverted = 0").select("FlightDate", "Origin", "Dest", "DepTime", "ArrTime").collect()


@pytest.mark.parametrize("name", ["min_connections", "route_components"])
def test_graph_queries_match_sql(spark, sf_small, name):
    check_against_sql(getattr(q, name)(spark, sf_small), getattr(q, name.upper() + "_SQL"), sf_small)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reachability_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = completed_rows(spark, data_dir)
    by_day = collections.defaultdict(list)
    for r in rows:
        by_day[r.FlightDate].append(r)
    want = {}
    for day, fl in by_day.items():
        # every chain, explored exhaustively by (airport, arrival, legs) states; the first
        # flight needs no time test, a later one needs DepTime > previous ArrTime (both present)
        stack = [(f.Dest, f.ArrTime, 1) for f in fl if f.Origin == "ORD" and f.Dest != "ORD"]
        seen = set()
        while stack:
            s = stack.pop()
            if s in seen:
                continue
            seen.add(s)
            ap, arr, legs = s
            if arr is None:
                continue
            for f in fl:
                if f.Origin == ap and f.DepTime is not None and f.DepTime > arr and f.Dest != "ORD":
                    stack.append((f.Dest, f.ArrTime, legs + 1))
        for ap, arr, legs in seen:
            e, m = want.get((day, ap), (None, legs))
            e = arr if e is None else (e if arr is None else min(e, arr))
            want[(day, ap)] = (e, min(m, legs))
    got = {(r.FlightDate, r.airport): (r.earliest_arrival, r.min_legs) for r in q.multi_leg_reachability(spark, data_dir).collect()}
    assert got == want


def test_reachability_prefers_fewer_legs_independently(spark):
    import datetime as dt

    d = dt.date(2008, 1, 1)
    # made-up day: ORD->B late direct (1 leg, arrives 2300); ORD->A->B earlier (2 legs, arrives 1000)
    rows = [(d, "ORD", "B", 2000, 2300), (d, "ORD", "A", 600, 700), (d, "A", "B", 800, 1000),
            (d, "B", "C", 2330, 2350), (d, "B", "C", 1100, 1200)]
    df = spark.createDataFrame([(*r, 0.0, 0.0) for r in rows],
                               "FlightDate date, Origin string, Dest string, DepTime int, ArrTime int, Cancelled double, Diverted double")
    got = {r.airport: (r.earliest_arrival, r.min_legs) for r in gr.reachability(df).collect()}
    assert got == {"A": (700, 1), "B": (1000, 1), "C": (1200, 2)}


def test_pagerank_matches_power_iteration(spark, sf_small):
    rows = completed_rows(spark, sf_small)
    nodes = sorted({r.Origin for r in rows} | {r.Dest for r in rows})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for r in rows:
        w[idx[r.Origin], idx[r.Dest]] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = rank[out == 0].sum()
        flow = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0).T @ rank
        rank = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {r.airport: r.rank for r in q.airport_rank(spark, sf_small).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[k] - rank[idx[k]]) for k in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_quantiles_within_rank_error(spark, sf_mid):
    f = spark.read.parquet(f"{sf_mid}/flight_records.parquet").where(
        "Cancelled = 0 AND Diverted = 0 AND AirlineID IS NOT NULL AND ArrDelayMinutes IS NOT NULL")
    delays = collections.defaultdict(list)
    for r in f.select("AirlineID", "ArrDelayMinutes").collect():
        delays[r.AirlineID].append(r.ArrDelayMinutes)
    res = q.approx_delay_quantiles(spark, sf_mid).collect()
    assert {r.AirlineID for r in res} == set(delays)
    for r in res:
        xs = sorted(delays[r.AirlineID])
        n = len(xs)
        assert r.n == n
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_distinct_tails_within_bound(spark, sf_mid):
    f = spark.read.parquet(f"{sf_mid}/flight_records.parquet").where("AirlineID IS NOT NULL AND TailNum IS NOT NULL")
    exact = {(r.AirlineID, r.Year): r.c for r in f.groupBy("AirlineID", "Year").agg(F.countDistinct("TailNum").alias("c")).collect()}
    got = {(r.AirlineID, r.Year): r.n_tails for r in q.approx_distinct_tails(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _counted_2008(spark, data_dir):
    f = spark.read.parquet(f"{data_dir}/flight_records.parquet")
    return f.where("Cancelled = 0 AND Diverted = 0 AND AirlineID IS NOT NULL AND ArrDelayMinutes IS NOT NULL")


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_regressor_beats_airline_mean(spark, data_root, sf):
    sf_mid = f"{data_root}/{sf}"
    f = _counted_2008(spark, sf_mid)
    keys = ["AirlineID", "Origin", "Dest", "Month"]
    actual = f.where("Year = 2008").groupBy(*keys).agg(F.count("*").alias("n"), F.avg("ArrDelayMinutes").alias("a"))
    base = f.where("Year IN (2006, 2007)").groupBy("AirlineID").agg(F.avg("ArrDelayMinutes").alias("b"))
    glob = f.where("Year IN (2006, 2007)").agg(F.avg("ArrDelayMinutes")).first()[0]
    pred = q.arrival_delay_regressor(spark, sf_mid)
    assert pred.count() == actual.count()
    j = actual.join(pred, keys).join(base, "AirlineID", "left").fillna({"b": glob})
    r = j.agg((F.sum(F.col("n") * F.abs(F.col("predicted") - F.col("a"))) / F.sum("n")).alias("m"),
              (F.sum(F.col("n") * F.abs(F.col("b") - F.col("a"))) / F.sum("n")).alias("bm")).first()
    assert r.m <= r.bm


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_classifier_beats_overall_share(spark, data_root, sf):
    sf_mid = f"{data_root}/{sf}"
    f = _counted_2008(spark, sf_mid).withColumn("y", (F.col("ArrDelayMinutes") >= 15).cast("double"))
    keys = ["AirlineID", "Origin", "Month", "DepTimeBlk"]
    share = f.where("Year IN (2006, 2007)").agg(F.avg("y")).first()[0]
    pred = q.arrival_delay_classifier(spark, sf_mid)
    t = f.where("Year = 2008").join(pred, keys)
    assert t.count() == f.where("Year = 2008").count()
    r = t.agg(F.avg((F.col("p_late") - F.col("y")) ** 2).alias("b"), F.avg((F.lit(share) - F.col("y")) ** 2).alias("bb")).first()
    assert r.b <= r.bb
    assert pred.where("p_late < 0 OR p_late > 1").count() == 0


def test_clusters_one_row_per_airline(spark, sf_small):
    c = q.airline_delay_clusters(spark, sf_small)
    rows = c.collect()
    assert len(rows) == len({r.AirlineID for r in rows})
    assert {r.cluster for r in rows} <= {0, 1, 2}
