import pytest
from pyspark.sql import functions as F

from contrail.operators import keyed as kd
from contrail.plans import keyed_queries as q
from tests.helpers import assert_same_rows, check_against_sql, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_load_keeps_every_row_with_unique_keys(spark, data_root, folder):
    sf_small = f"{data_root}/{folder}"
    table = q.flight_table_load(spark, sf_small)
    src = spark.read.parquet(f"{sf_small}/flight_records.parquet")
    assert table.count() == src.count()
    assert table.select("row_key").distinct().count() == src.count()
    assert table.columns == q.TABLE_COLUMNS
    bad = table.where(F.split("row_key", ",").getItem(3) != F.when(F.col("is_valid"), "1").otherwise("0"))
    assert bad.count() == 0


def test_loading_twice_keeps_each_flight_once(spark, sf_small, tmp_dir):
    flights = spark.read.parquet(f"{sf_small}/flight_records.parquet")
    for run in range(2):
        q.load_flight_table(spark, flights, f"{tmp_dir}/{run}", name="loaded_flights")
    assert spark.table("loaded_flights").count() == flights.count()
    with pytest.raises(Exception):
        q.load_flight_table(spark, flights, f"{tmp_dir}/1")  # an existing folder is refused
    empty = q.load_flight_table(spark, flights.limit(0), f"{tmp_dir}/empty", name="loaded_flights")
    assert empty.columns == q.TABLE_COLUMNS and spark.table("loaded_flights").count() == 0
    spark.sql("DROP VIEW loaded_flights")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repair_matches_sql(spark, data_root, folder):
    check_against_sql(q.keyed_table_repair(spark, f"{data_root}/{folder}"), q.KEYED_TABLE_REPAIR_SQL, f"{data_root}/{folder}")


def test_repair_restores_keys_and_cells_once(spark):
    # made-up cells: an old key, one whose sound form is taken, one without an airline, and a broken key
    rows = [
        ("1,100,20081", None, None, "1", "5", None, ""), ("2,100,20080", None, "2007", "1", "5", None, "1.00"),
        ("2,100,2008,0", "100", "2008", "1", "5", "1.00", None), ("3,,2008,1", None, None, None, None, None, None),
        ("x", None, None, None, None, None, None), (None, "100", None, None, None, None, None),
    ]
    cells = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["row_key", *kd.CELL_COLUMNS]))
    want = {
        ("1,100,2008,1", "100", "2008", "1", "5", "0.00", ""), ("2,100,20080", "100", "2007", "1", "5", None, "1.00"),
        ("2,100,2008,0", "100", "2008", "1", "5", "1.00", None), ("3,,2008,1", None, "2008", None, None, "0.00", "0.00"),
        ("x", None, None, None, None, None, None), (None, "100", None, None, None, None, None),
    }
    once = kd.repair_cells(cells)
    assert set(map(tuple, once.collect())) == want
    assert set(map(tuple, kd.repair_cells(once).collect())) == want


def test_upsert_new_changed_untouched(spark):
    cur = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    upd = spark.createDataFrame([("b", 5.0), ("c", 7.0)], "k string, v double")
    assert sorted(map(tuple, kd.upsert(cur, upd, ["k"]).collect())) == [("a", 1.0), ("b", 5.0), ("c", 7.0)]


@pytest.mark.parametrize("name", ["table_scan", "keyed_table_validation"])
def test_scan_and_validation_match_sql(spark, sf_small, name):
    df = getattr(q, name)(spark, sf_small)
    check_against_sql(df, getattr(q, name.upper() + "_SQL"), sf_small)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["monthly_table", "monthly_from_keyed_table"])
def test_result_upserts_match_sql(spark, data_root, folder, name):
    sf_small = f"{data_root}/{folder}"
    df = getattr(q, name)(spark, sf_small)
    assert df.columns == q.RESULT_COLUMNS
    want = duck(sf_small).execute(getattr(q, name.upper() + "_SQL")).fetchall()
    got = [tuple(r) for r in df.collect()]
    rewritten = {r[0] for r in want if r[-1] is None}
    # rewritten rows carry the run's time; compare them without it
    assert_same_rows([g[:-1] for g in got if g[0] in rewritten], [w[:-1] for w in want if w[0] in rewritten], df.columns[:-1])
    assert_same_rows([g for g in got if g[0] not in rewritten], [w for w in want if w[0] not in rewritten], df.columns)
    assert all(g[-1] is not None for g in got)


def test_monthly_table_rerun_is_stable(spark, sf_small):
    a = q.monthly_table(spark, sf_small).drop("written_at")
    b = q.monthly_table(spark, sf_small).drop("written_at")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_audit_tells_what_is_wrong_with_stored_means(spark, data_root):
    from contrail.operators.keyed import audit_means

    # made-up cells: airline 1 flew in January and March, airline 2 is only stored, airline 3 only flew
    cells = [("a", "1", "2008", "1", "10.00", "0.00", "0.00"), ("b", "1", "2008", "3", "4.00", "0.00", "0.00"), ("c", "3", "2008", "1", "2.00", "0.00", "0.00"), ("d", "2", "2008", "1", "", "1.00", "0.00")]
    cells = spark.createDataFrame(cells, "row_key string, AirlineID string, Year string, Month string, ArrDelayMinutes string, Cancelled string, Diverted string")
    months = ", ".join(f"m{m:02d} double" for m in range(1, 13))
    stored = spark.createDataFrame([("1", 10.0, 5.0, None, *[0.0] * 9), ("2", *[1.0] * 12)], f"AirlineID string, {months}")
    got = {(r.AirlineID, r.Month): (r.stored, r.n, r.computed, r.status) for r in audit_means(cells, stored).collect()}
    assert len(got) == 36 and got["1", 1] == (10.0, 1, 10.0, "ok") and got["1", 2] == (5.0, 0, 0.0, "differs") and got["1", 3] == (None, 1, 4.0, "missing")
    assert got["2", 1][3] == "no_flights" and got["3", 1] == (None, 1, 2.0, "missing")
    folder = f"{data_root}/odd"
    rows = audit_means(spark.read.parquet(f"{folder}/flight_cells.parquet"), q.monthly_from_keyed_table(spark, folder))
    assert {r.status for r in rows.select("status").distinct().collect()} <= {"ok", "no_flights"}
