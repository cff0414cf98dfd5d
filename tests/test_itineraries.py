import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.operators import flights as fl
from contrail.operators import itineraries as it
from contrail.plans import itinerary_queries as q
from tests.helpers import check_against_sql

# Made-up flights covering the pairing rules: duplicates, equal times, cancelled and
# diverted legs, direct flights, days outside the period, overnight arrivals, null times.
ROWS = [
    # id, date, airline, origin, dest, dep, arr, delay, cancelled, diverted
    (1, "2007-06-01", "100", "ORD", "ATL", 700, 900, 10.0, 0.0, 0.0),
    (2, "2007-06-01", "200", "ATL", "JFK", 1000, 1200, 20.0, 0.0, 0.0),
    (3, "2007-06-01", "200", "ATL", "JFK", 1000, 1200, 20.0, 0.0, 0.0),
    (4, "2007-06-01", "200", "ATL", "JFK", 900, 1100, 99.0, 0.0, 0.0),
    (5, "2007-06-01", "200", "ATL", "JFK", None, None, None, 1.0, 0.0),
    (6, "2007-06-01", "200", "ATL", "JFK", 1300, 1500, 99.0, 0.0, 1.0),
    (7, "2007-06-01", "100", "ORD", "JFK", 600, 800, 99.0, 0.0, 0.0),
    (8, "2007-06-02", "200", "ATL", "JFK", 1000, 1200, 99.0, 0.0, 0.0),
    (9, "2007-05-31", "100", "ORD", "DEN", 700, 900, 50.0, 0.0, 0.0),
    (10, "2007-05-31", "200", "DEN", "JFK", 1000, 1400, 50.0, 0.0, 0.0),
    (11, "2008-05-31", "100", "ORD", "BOS", 2230, 30, 1.0, 0.0, 0.0),
    (12, "2008-05-31", "100", "BOS", "JFK", 600, 700, 2.0, 0.0, 0.0),
    (13, "2008-06-01", "100", "ORD", "BOS", 700, 900, 7.0, 0.0, 0.0),
    (14, "2008-06-01", "200", "BOS", "JFK", 1000, 1100, 0.0, 0.0, 0.0),
    (15, "2008-12-15", "100", "SFO", "DEN", 800, 1100, 30.0, 0.0, 0.0),
    (16, "2008-12-15", "200", "SFO", "DEN", None, None, None, 1.0, 1.0),
    # odd rows: null flag, null delay on a connecting leg, null time, lower-case code
    (17, "2007-07-04", "300", "ORD", "DTW", 800, 900, 5.0, None, 0.0),
    (18, "2007-07-04", "300", "ORD", "DTW", 800, 900, None, 0.0, 0.0),
    (19, "2007-07-04", "300", "DTW", "JFK", 1000, 1100, 4.0, 0.0, 0.0),
    (20, "2007-07-04", "300", "ORD", "DTW", 800, None, 6.0, 0.0, 0.0),
    (21, "2007-07-04", "300", "ord", "DTW", 700, 800, 6.0, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def flights(spark):
    data = [
        (dt.date.fromisoformat(d), int(d[:4]), int(d[5:7]), a, o, de, dep, arr, delay, c, v)
        for (_, d, a, o, de, dep, arr, delay, c, v) in ROWS
    ]
    schema = ("FlightDate date, Year int, Month int, AirlineID string, Origin string, Dest string, "
              "DepTime int, ArrTime int, ArrDelayMinutes double, Cancelled double, Diverted double")
    return spark.createDataFrame(data, schema)


def test_completed_keeps_only_clean_flags(flights):
    assert fl.completed(flights).count() == 17


def test_two_leg_delay_hand_rows(flights):
    row = it.two_leg_delay(flights).collect()[0]
    # pairs (1,2), (1,3), (11,12); 18 x 19 has a null delay; 20 has a null time
    assert (row.n, row.total_delay, row.avg_delay) == (3, 63.0, 21.0)


def test_pairs_before_and_after_time_test(flights):
    legs = fl.period_legs(flights)
    assert it.pair_legs(legs).count() == 3 + 1 + 2  # ATL: 1 x {2,3,4}; BOS: 11 x 12; DTW: {18,20} x 19
    conns = it.connections(legs).collect()
    assert len(conns) == 4
    assert sorted(c.total_delay for c in conns if c.total_delay is not None) == [3.0, 30.0, 30.0]


def test_delay_by_day_hub_lists_keys_without_pairs(flights):
    rows = {(r.day.isoformat(), r.hub): (r.n, r.total_delay) for r in it.delay_by_day_hub(fl.period_legs(flights)).collect()}
    assert rows == {
        ("2007-06-01", "ATL"): (2, 60.0),
        ("2007-06-02", "ATL"): (0, 0.0),
        ("2008-05-31", "BOS"): (1, 3.0),
        ("2007-07-04", "DTW"): (0, 0.0),
    }


def test_running_delay_ends_at_the_total(flights):
    rows = it.running_delay(it.delay_by_day_hub(fl.period_legs(flights))).orderBy("day", "hub").collect()
    assert [(r.n, r.total_delay) for r in rows] == [(2, 60.0), (2, 60.0), (2, 60.0), (3, 63.0)]
    assert rows[-1].avg_delay == 21.0


def test_loose_range_admits_earlier_springs(flights):
    f = fl.completed(flights).where("(Year = 2007 AND Month >= 6) OR (Year <= 2008 AND Month <= 5)")
    row = it.overall(it.pair_totals(fl.legs(f))).collect()[0]
    assert (row.n, row.total_delay) == (4, 163.0)


def test_months_hubs_and_layovers_of_hand_rows(flights):
    legs = fl.period_legs(flights)
    assert {r.month: (r.n, r.total_delay) for r in it.by_month(legs).collect()} == {200706: (2, 60.0), 200805: (1, 3.0)}
    assert [(r.rank, r.hub, r.n, r.total_delay) for r in it.hub_ranking(legs).orderBy("rank").collect()] == [(1, "ATL", 2, 60.0), (2, "BOS", 1, 3.0)]
    # a connection without a delay has a layover all the same
    assert {(r.hub, r.band_start): r.n for r in it.layover_bands(legs).collect()} == {("ATL", 60): 2, ("BOS", 330): 1, ("DTW", 60): 1}


def test_all_routes_equal_listed_pairs(flights):
    got = {(r.origin, r.dest): (r.n, r.total_delay) for r in it.all_route_totals(flights, None, None).collect()}
    f = fl.completed(flights).where("ArrDelayMinutes IS NOT NULL")
    a = f.selectExpr("FlightDate", "Dest AS hub", "Origin AS origin", "ArrTime", "ArrDelayMinutes AS d1")
    b = f.selectExpr("FlightDate", "Origin AS hub", "Dest AS dest", "DepTime", "ArrDelayMinutes AS d2")
    pairs = a.join(b, ["FlightDate", "hub"]).where("ArrTime < DepTime AND origin <> dest AND hub <> origin AND hub <> dest")
    want = {(r.origin, r.dest): (r.n, r.t) for r in pairs.groupBy("origin", "dest").agg(F.count("*").alias("n"), F.sum(F.expr("d1 + d2")).alias("t")).collect()}
    assert got == want and want


def test_connection_outcomes(spark):
    # made-up timetable of one hub: on time, too late, cancelled, without an actual delay, and landing the next day
    legs = [
        (1, "0800", "1000", "0", None, 0.0), (1, "0800", "1000", "45.00", None, 0.0), (1, "0800", "1000", None, None, 1.0),
        (1, "0800", "1000", "", None, 0.0), (1, "2300", "0100", "0", None, 0.0), (2, "1030", "1200", None, 15.0, 0.0), (2, "1000", "1200", None, 0.0, 0.0),
    ]
    df = spark.createDataFrame(legs, "leg int, CRSDepTime string, CRSArrTime string, ArrDelay string, DepDelay double, Cancelled double")
    df = df.selectExpr("*", "date'2007-07-01' AS FlightDate", "'ATL' AS hub", "0D AS Diverted")
    assert [tuple(r) for r in it.connection_outcomes(df).collect()] == [("ATL", 4, 1, 1, 1, 1, 0.5)]


def test_empty_input_gives_zero_row(flights):
    row = it.two_leg_delay(flights.where(F.lit(False))).collect()[0]
    assert (row.n, row.total_delay, row.avg_delay) == (0, 0.0, None)


def test_histogram_and_mix_sum_to_total(flights):
    legs = fl.period_legs(flights)
    hist = {r.band_start: r.n for r in it.delay_histogram(legs).collect()}
    assert hist == {0: 1, 30: 2}
    mix = {r.kind: (r.n, r.total_delay) for r in it.airline_mix(legs).collect()}
    assert mix == {"mixed": (2, 60.0), "same": (1, 3.0)}


def test_sweep_equals_brute_force_on_random_rows(spark):
    import random

    rnd = random.Random(7)
    hubs = ["ATL", "DEN", "BOS"]
    data = []
    for _ in range(400):
        d = dt.date(2007, 6, 1) + dt.timedelta(days=rnd.randrange(3))
        leg1 = rnd.random() < 0.5
        hub = rnd.choice(hubs)
        t = rnd.choice([None] + list(range(0, 2400, 50)))
        delay = rnd.choice([None, 0.0, 5.0, 17.0, 60.0])
        data.append((d, "ORD" if leg1 else hub, hub if leg1 else "JFK", t, t, delay, rnd.choice(["1", "2"])))
    df = spark.createDataFrame(data, "FlightDate date, Origin string, Dest string, DepTime int, ArrTime int, ArrDelayMinutes double, AirlineID string")
    legs = fl.legs(df)
    fast = {(r.FlightDate, r.hub): (r.n, r.total_delay) for r in it.pair_totals(legs).collect()}
    c = it.connections(legs).where("total_delay IS NOT NULL")
    slow = {(r.FlightDate, r.hub): (r.n, r.t) for r in c.groupBy("FlightDate", "hub").agg(F.count("*").alias("n"), F.sum("total_delay").alias("t")).collect()}
    assert {k: v for k, v in fast.items() if v[0] > 0} == slow


@pytest.mark.parametrize("name", [
    "two_leg_delay", "two_leg_delay_loose_range", "two_leg_delay_join_first", "completed_flights", "flight_legs", "same_day_hub_pairs",
    "connections", "delay_by_day", "delay_by_day_hub", "running_delay", "two_leg_delay_by_month",
    "two_leg_delay_all_routes", "hub_connection_ranking", "connection_airline_mix", "itinerary_delay_histogram",
    "connection_layovers", "missed_connections", "missed_connection_rebooking",
])
def test_queries_match_reference_sql(spark, sf_small, name):
    df = getattr(q, name)(spark, sf_small)
    check_against_sql(df, getattr(q, name.upper() + "_SQL"), sf_small)


def test_join_first_equals_filter_first(flights):
    jf = it.pair_sums(it.filter_pairs(it.join_first_pairs(flights))).collect()[0]
    ff = it.two_leg_delay(flights).collect()[0]
    assert (jf.n, jf.total_delay, jf.avg_delay) == (ff.n, ff.total_delay, ff.avg_delay)


def test_join_first_pushes_tests_to_both_scans(spark, sf_small):
    df = q.two_leg_delay_join_first(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln]
    assert len(scans) == 2
    for s in scans:
        assert "Cancelled" in s.split("PushedFilters")[1] and "FlightDate" in s.split("PushedFilters")[1]


def test_busy_hub_days_are_dealt_over_several_parts(spark, sf_small, monkeypatch):
    legs = fl.period_legs(spark.read.parquet(f"{sf_small}/flight_records.parquet"))
    want = [sorted(map(str, f(legs).collect())) for f in (it.pair_legs, it.connections)]
    monkeypatch.setattr(it, "PAIRS_TOGETHER", 0.4)
    assert it._busy_hub_days(legs).count() > 0
    assert [sorted(map(str, f(legs).collect())) for f in (it.pair_legs, it.connections)] == want


def test_rebooked_and_stranded_passengers(spark):
    # made-up day at ATL: a flight lands at 10:20 instead of 9:00, after the 10:00 left on time; later ones leave at 10:20, 11:00 and 11:30
    rows = [
        ("ORD", "ATL", "0700", "0900", "80.00", 0.0, "120"), ("ATL", "JFK", "1000", "1200", "5.00", 0.0, "120"), ("ATL", "JFK", "1020", "1220", "0.00", 0.0, "120"),
        ("ATL", "JFK", "1100", "1300", "60.00", 0.0, "120"), ("ATL", "JFK", "1130", "1330", "0.00", 0.0, "120"),
        ("ORD", "DEN", "0700", "0900", "500.00", 0.0, "120"), ("DEN", "JFK", "1000", "1200", "0.00", 0.0, "120"),
    ]
    flights = spark.createDataFrame(rows, "Origin string, Dest string, CRSDepTime string, CRSArrTime string, ArrDelay string, DepDelay double, CRSElapsedTime string")
    legs = fl.legs(flights.selectExpr("*", "date'2007-07-04' AS FlightDate", "0D AS Cancelled", "0D AS Diverted"))
    got = {r.hub: tuple(r)[1:] for r in it.rebookings(legs).collect()}
    # both missed flights (10:00 and 10:20) lead to the 11:30, which arrives before the late 11:00
    assert got == {"ATL": (2, 2, 0, 80.0), "DEN": (1, 0, 1, None)}
    outcomes = {r.hub: r.n_missed for r in it.connection_outcomes(legs).collect()}
    assert outcomes == {"ATL": 2, "DEN": 1}
