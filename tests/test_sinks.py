import glob

import pytest

from contrail.sinks.files import write_delimited, write_key_values


def read_all(path):
    out = []
    for f in sorted(glob.glob(f"{path}/part-*")):
        out += open(f, encoding="utf-8").read().splitlines()
    return out


def test_key_values_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([("map", 2), ("Map", 1)], "word string, n long")
    write_key_values(df.coalesce(1), f"{tmp_dir}/kv", "word", "n")
    assert sorted(read_all(f"{tmp_dir}/kv")) == ["Map\t1", "map\t2"]
    with pytest.raises(Exception):
        write_key_values(df, f"{tmp_dir}/kv", "word", "n")


def test_delimited_has_no_header(spark, tmp_dir):
    df = spark.createDataFrame([(3, 63.0, 21.0)], "n long, total_delay double, avg_delay double")
    write_delimited(df.coalesce(1), f"{tmp_dir}/csv")
    assert read_all(f"{tmp_dir}/csv") == ["3,63.0,21.0"]


def test_a_name_stands_for_the_newest_contents(spark, tmp_dir):
    from contrail.sinks.tables import replace_table

    first = replace_table(spark.createDataFrame([(1, 7)], "x int, y int"), "replaced", f"{tmp_dir}/one", ("y",))
    earlier = first.inputFiles()
    again = replace_table(spark.createDataFrame([(2, 7), (3, None)], "x int, y int"), "replaced", f"{tmp_dir}/two", ("y",))
    other = spark.newSession()
    assert sorted(r.x for r in other.table("replaced").collect()) == sorted(r.x for r in again.collect()) == [2, 3]
    assert again.columns == ["x", "y"] and spark.read.parquet(*earlier).count() == 1
    with pytest.raises(Exception):
        replace_table(again, "replaced", f"{tmp_dir}/one")
    assert spark.table("replaced").count() == 2
    spark.sql("DROP VIEW replaced")
