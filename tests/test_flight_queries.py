import pytest

from contrail.plans import flight_queries as q
from tests.helpers import check_against_sql

NAMES = [
    "monthly_avg", "monthly_avg_whole", "monthly_avg_by_origin", "route_delay_trend", "route_monthly_delay", "airline_year_over_year",
    "delay_share_late15", "cancellation_rate_monthly", "delay_by_departure_block", "delay_cause_breakdown",
    "top_delayed_flights", "tail_rotations", "flight_dedup", "flight_file_quality", "late_delivered_flights",
    "airport_delay_propagation", "monthly_delay_restatements", "unusual_airport_days", "flight_delay_history", "delay_chains",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_small, name):
    df = getattr(q, name)(spark, sf_small)
    check_against_sql(df, getattr(q, name.upper() + "_SQL"), sf_small)


@pytest.mark.parametrize("name", ["flight_dedup", "monthly_delay_restatements", "unusual_airport_days", "flight_delay_history", "delay_chains", "airport_delay_propagation", "flight_file_quality", "top_delayed_flights", "tail_rotations"])
def test_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = getattr(q, name)(spark, odd)
    check_against_sql(df, getattr(q, name.upper() + "_SQL"), odd)


def test_delay_propagation_counts_each_departure_once(spark):
    from contrail.operators.delays import delay_propagation

    # made-up day of aircraft N1: two late arrivals, then a departure delayed by them; N2 has none before
    rows = [("N1", "A", "0600", 20.0, None), ("N1", "B", "0800", 15.0, "5.00"), ("N1", "C", "1000", 0.0, "30.00"), ("N2", "C", "1100", 40.0, "10.00"), (None, "C", "1200", 0.0, "7.00")]
    flights = spark.createDataFrame(rows, "TailNum string, Origin string, CRSDepTime string, ArrDelayMinutes double, LateAircraftDelay string")
    flights = flights.selectExpr("*", "date'2008-07-01' AS FlightDate", "0D AS Cancelled", "0D AS Diverted")
    got = {r.airport: (r.n, r.late_aircraft_minutes, r.n_following, r.following_minutes) for r in delay_propagation(flights).collect()}
    assert got == {"B": (1, 5.0, 1, 5.0), "C": (3, 47.0, 1, 30.0)}
