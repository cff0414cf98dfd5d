"""Comparison of Spark results with plain-SQL statements of the same result, run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["flight_records", "flight_csv_lines", "speech_lines", "flight_cells", "airline_month_means", "aircraft_flights", "documents", "embeddings"]


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_rows, sql_rows, columns):
    got, want = normalize(spark_rows), normalize(sql_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert all(close(x, y) for x, y in zip(g, w)), f"{dict(zip(columns, g))} != {dict(zip(columns, w))}"


def check_against_sql(df, sql: str, data_dir: str):
    rows = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == df.columns, f"columns {df.columns} != {names}"
    assert_same_rows(rows, res.fetchall(), df.columns)
    return rows


def shuffled_rows(df) -> int:
    """Rows that the plan of ``df`` shuffles when it is run; steps stored before don't count."""
    df.collect()
    nodes, n = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            nodes.append(node.plan())
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
        if kind == "ShuffleExchangeExec":
            n += node.metrics().apply("shuffleRecordsWritten").value()
    return n
