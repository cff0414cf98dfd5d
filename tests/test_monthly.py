import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.operators import monthly as mo
from contrail.schema import MONTH_COLUMNS

# Made-up flights: repeats of a month, a null flag, a null airline, another year.
ROWS = [
    # date, airline, delay, cancelled, diverted
    ("2008-05-31", "100", 1.0, 0.0, 0.0),
    ("2008-05-31", "100", 2.0, 0.0, 0.0),
    ("2008-06-01", "100", 7.0, 0.0, 0.0),
    ("2008-06-01", "200", 0.0, 0.0, 0.0),
    ("2008-12-15", "100", 30.0, 0.0, 0.0),
    ("2008-12-15", "200", None, 1.0, 1.0),
    ("2008-07-01", "200", 9.9, None, 0.0),
    ("2007-07-01", "200", 9.0, 0.0, 0.0),
    ("2008-03-01", None, 9.0, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def flights(spark):
    data = [(dt.date.fromisoformat(d), int(d[:4]), int(d[5:7]), a, x, c, v) for d, a, x, c, v in ROWS]
    return spark.createDataFrame(data, "FlightDate date, Year int, Month int, AirlineID string, ArrDelayMinutes double, Cancelled double, Diverted double")


def test_monthly_long_form(flights):
    rows = {(r.AirlineID, r.Month): (r.n, r.avg_delay) for r in mo.monthly_delay(flights).collect()}
    assert rows == {("100", 5): (2, 1.5), ("100", 6): (1, 7.0), ("100", 12): (1, 30.0), ("200", 6): (1, 0.0)}


def test_report_rounding(flights):
    ceil = {r.AirlineID: r for r in mo.monthly_report(flights, rounding="ceil").collect()}
    assert ceil["100"].report == "100\t(1,0),(2,0),(3,0),(4,0),(5,2),(6,7),(7,0),(8,0),(9,0),(10,0),(11,0),(12,30),"
    assert (ceil["100"].shard, ceil["200"].shard) == (1, 2)
    trunc = {r.AirlineID: r.report for r in mo.monthly_report(flights, rounding="trunc").collect()}
    assert "(5,1)," in trunc["100"]
    exact = {r.AirlineID: r.report for r in mo.monthly_report(flights, rounding=None).collect()}
    assert exact["100"].startswith("100\t(1,0.0),(2,0.0),(3,0.0),(4,0.0),(5,1.5),(6,7.0),")


def test_dense_and_wide_agree(flights):
    dense = mo.dense_monthly(flights)
    assert dense.count() == 24
    wide = mo.wide_means(flights).collect()
    by_airline = {r.AirlineID: [r[c] for c in MONTH_COLUMNS] for r in wide}
    for r in dense.collect():
        assert by_airline[r.AirlineID][r.Month - 1] == r.avg_delay


def test_series_is_month_ordered(flights):
    s = mo.month_series(mo.monthly_delay(flights)).where(F.col("AirlineID") == "100").collect()[0].series
    assert [x.Month for x in s] == [5, 6, 12]
