import datetime as dt

from pyspark.sql import functions as F

from contrail.functions.flights import hhmm_minutes, safe_ratio, to_number, year_month
from contrail.functions.keys import key_part, make_key
from contrail.functions.text import initial_bucket, token_at


def test_make_key_keeps_part_positions_with_nulls(spark):
    df = spark.createDataFrame([(7, "31017", 2008, True), (8, None, None, False)], "s long, a string, y int, v boolean")
    keys = [r[0] for r in df.select(make_key("s", "a", "y", F.when(F.col("v"), "1").otherwise("0"))).collect()]
    assert keys == ["7,31017,2008,1", "8,,,0"]
    parts = df.select(make_key("s", "a", "y").alias("k")).select(key_part("k", 1).alias("p1"), key_part("k", 5).alias("p5")).collect()
    assert [(r.p1, r.p5) for r in parts] == [("31017", None), ("", None)]


def test_clock_and_month_helpers(spark):
    df = spark.createDataFrame([(705, dt.date(2008, 3, 5)), (2400, dt.date(2007, 12, 31)), (None, None)], "t int, d date")
    rows = df.select(hhmm_minutes("t").alias("m"), year_month("d").alias("ym")).collect()
    assert [(r.m, r.ym) for r in rows] == [(425, 200803), (1440, 200712), (None, None)]


def test_to_number_and_ratio(spark):
    # made-up cell texts as a loader might have written them
    df = spark.createDataFrame([('"15.00"',), (" 7 ",), ("NA",), ("",), (None,), ("-3.5",)], "c string")
    rows = df.select(to_number("c").alias("x"), to_number("c", "int").alias("i")).collect()
    assert [(r.x, r.i) for r in rows] == [(15.0, 15), (7.0, 7), (None, None), (None, None), (None, None), (-3.5, -3)]
    r = spark.createDataFrame([(10.0, 4), (1.0, 0)], "t double, n long").select(safe_ratio("t", "n").alias("a"), safe_ratio("t", "n", 0.0).alias("z")).collect()
    assert [(x.a, x.z) for x in r] == [(2.5, 2.5), (None, 0.0)]


def test_token_at_and_buckets(spark):
    df = spark.createDataFrame([("  Map\tnight ",), ("",), ("only",)], "value string")
    rows = df.select(token_at("value", 0).alias("t0"), token_at("value", 1).alias("t1")).collect()
    assert [(r.t0, r.t1) for r in rows] == [("Map", "night"), (None, None), ("only", None)]
    w = spark.createDataFrame([("Map",), ("night",), ("again",), ("Quiet",)], "w string")
    assert [r[0] for r in w.select(initial_bucket("w")).collect()] == [0, 1, -1, 4]
