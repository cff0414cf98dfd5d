"""Physical-plan checks: pushed filters, pruned columns, no Python evaluation or pair explosions."""

import inspect

import pytest

from contrail.plans import flight_queries, itinerary_queries, line_queries, text_queries

MODULES = [itinerary_queries, flight_queries, line_queries, text_queries]
QUERIES = [
    (m.__name__.rsplit(".", 1)[1], name, fn)
    for m in MODULES
    for name, fn in inspect.getmembers(m, inspect.isfunction)
    if fn.__module__ == m.__name__ and not name.startswith("_") and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
]


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,fn", QUERIES, ids=[f"{m}.{n}" for m, n, _ in QUERIES])
def test_no_python_and_no_cartesian(spark, sf_small, module, name, fn):
    plan = physical(fn(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def scans(plan):
    return [ln for ln in plan.splitlines() if "FileScan parquet" in ln]


def test_two_leg_delay_prunes_and_pushes(spark, sf_small):
    plan = physical(itinerary_queries.two_leg_delay(spark, sf_small))
    (scan,) = scans(plan)
    pushed = scan.split("PushedFilters: ")[1].split("]")[0]
    for c in ("Cancelled", "Diverted", "FlightDate"):
        assert c in pushed
    schema = scan.split("ReadSchema: ")[1]
    for c in ("TailNum", "OriginCityName", "CarrierDelay"):
        assert c not in schema


def test_two_leg_delay_aggregates_before_the_shuffle(spark, sf_small):
    plan = physical(itinerary_queries.two_leg_delay(spark, sf_small))
    # the per-(day, hub, time) leg aggregate is partial before its exchange
    assert "HashAggregate" in plan and "partial_sum" in plan
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_monthly_avg_reads_only_its_columns(spark, sf_small):
    (scan,) = scans(physical(flight_queries.monthly_avg(spark, sf_small)))
    schema = scan.split("ReadSchema: ")[1]
    assert "Origin" not in schema and "TailNum" not in schema
    assert "Year" in scan.split("PushedFilters: ")[1]


def test_top_delayed_limits_before_shuffle(spark, sf_small):
    plan = physical(flight_queries.top_delayed_flights(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_top_words_limits_before_shuffle(spark, sf_small):
    plan = physical(text_queries.top_words_per_initial(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_line_prefilter_reaches_the_scan(spark, sf_small):
    (scan,) = scans(physical(line_queries.two_leg_delay_from_lines(spark, sf_small)))
    assert "Contains(value,ORD)" in scan.replace(" ", "") or "Contains(value#" in scan
    assert "ReadSchema: struct<value:string>" in scan
