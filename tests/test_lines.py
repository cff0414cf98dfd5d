import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from contrail.plans import line_queries as q
from contrail.schema import FLIGHT_COLUMNS, FLIGHT_TYPES
from contrail.sources.flight_csv import extract_fields, parse_flight_lines


def py_split(line):
    """Reference splitter: commas outside double quotes split; quotes stay in the fields."""
    fields, cur, inq = [], [], False
    for ch in line:
        if ch == '"':
            inq = not inq
        if ch == "," and not inq:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return fields


def py_parse(line):
    fields = py_split(line)
    if len(fields) < 55:
        return None
    out = []
    for name, f in zip(FLIGHT_COLUMNS, fields):
        if len(f) >= 2 and f[0] == '"' and f[-1] == '"':
            f = f[1:-1]
        if f == "":
            out.append(None)
            continue
        t = type(FLIGHT_TYPES[name]).__name__
        if t == "IntegerType":
            if not re.fullmatch(r"[+-]?[0-9]+", f) or not -2**31 <= int(f) < 2**31:
                return None
            out.append(int(f))
        elif t == "DoubleType":
            if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", f):
                return None
            out.append(float(f))
        elif t == "DateType":
            try:
                if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", f):
                    return None
                out.append(dt.date.fromisoformat(f))
            except ValueError:
                return None
        else:
            out.append(f)
    return out


# Made-up raw lines: a good record, a quoted city with a comma, a header, junk, cut-off and CR lines.
GOOD = ('2008,1,1,30,1,2008-01-30,"WK",38622,"WK","N8589LF",264,"ORD","Gaithgrurt, WF","WF","92","Lainbert",15,'
        '"VSV","Broubroprurt, FC","FC","66","Stainddyswyth",28,"1835","1830",-5.00,0.00,0.00,-1,"1800-1859",10.00,'
        '"1840","2353",16.00,"0005","0009",4.00,4.00,0.00,0,"0001-0559",0.00,,0.00,330.00,339.00,313.00,1.00,'
        '2248.00,9,,,,,,')
LINES = [
    GOOD,
    GOOD.replace('"Gaithgrurt, WF"', '"Gaithgrurt,WF"'),
    GOOD + "\r",
    GOOD.replace(",4.00,4.00,", ",4.00,NA,"),
    GOOD[:120],
    '"Year","Quarter","Month"',
    ",,,,,,",
    "",
    "   ",
    "END OF FILE",
    GOOD.replace("2008-01-30", "2008-02-30"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(LINES)], "src_file string, line_no long, value string")


def test_parse_matches_brute_force(lines):
    good, bad = parse_flight_lines(lines)
    got = {r.line_no: [r[c] for c in FLIGHT_COLUMNS] for r in good.collect()}
    want = {i + 1: p for i, v in enumerate(LINES) if (p := py_parse(v)) is not None}
    assert got == want
    assert {r.line_no for r in bad.collect()} == {i + 1 for i in range(len(LINES))} - set(want)
    assert got[1][FLIGHT_COLUMNS.index("OriginCityName")] == "Gaithgrurt, WF"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parse_matches_brute_force_on_table(spark, data_root, folder):
    sf_small = f"{data_root}/{folder}"
    lines = spark.read.parquet(f"{sf_small}/flight_csv_lines.parquet")
    rows = lines.collect()
    good = q.parse_flight_lines(spark, sf_small).collect()
    got = sorted(([r.src_file, r.line_no] + [r[c] for c in FLIGHT_COLUMNS] for r in good), key=str)
    want = sorted(([r.src_file, r.line_no] + p for r in rows if (p := py_parse(r.value)) is not None), key=str)
    assert got == want


def test_extract_fields_legacy_split(lines):
    rows = {r.line_no: r for r in extract_fields(lines).collect()}
    assert 8 not in rows  # zero-length line skipped
    assert rows[9].Year == "   " and rows[9].Quarter is None
    assert rows[1].Origin == '"ORD"' and rows[1].OriginCityName == '"Gaithgrurt, WF"'
    assert rows[2].OriginCityName == '"Gaithgrurt' and rows[2].OriginState == 'WF"'
    assert rows[7].Year == "" and rows[7].UniqueCarrier == "" and rows[7].AirlineID is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quarantine_report_adds_up(spark, data_root, folder):
    sf_small = f"{data_root}/{folder}"
    rep = q.csv_quarantine_report(spark, sf_small).collect()
    for r in rep:
        assert r.n_accepted + r.n_blank + r.n_header + r.n_other_rejected == r.n_lines
    total_lines = spark.read.parquet(f"{sf_small}/flight_csv_lines.parquet").count()
    assert sum(r.n_lines for r in rep) == total_lines
    assert sum(r.n_accepted for r in rep) == q.parse_flight_lines(spark, sf_small).count()
    assert all(r.n_header >= 1 for r in rep)


def record(**fields):
    """One made-up CSV line; fields that aren't named are empty."""
    own = {"Year": "2007", "Month": "7", "FlightDate": "2007-07-04", "Cancelled": "0.00", "Diverted": "0.00"} | fields
    return ",".join(own.get(c, "") for c in FLIGHT_COLUMNS) + ","


def test_pairs_and_kinds_of_made_up_lines(spark, tmp_dir):
    lines = [
        '"Year","Quarter"', record(Origin='"ORD"', Dest='"ATL"', ArrTime='"0900"', ArrDelayMinutes="10.00"), "", " \t\r", "END OF FILE",
        record(Origin='"ATL"', Dest='"JFK"', DepTime='"0901"', ArrDelayMinutes="5.00"), record(Origin='"ATL"', Dest='"JFK"', DepTime='"0900"', ArrDelayMinutes="7.00"),
        record(Origin='"ATL"', Dest='"JFK"', DepTime='"1000"', ArrDelayMinutes="NA"), ",,,", "Yearly,report",
    ]
    rows = [("f.csv", n, line) for n, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "src_file string, line_no long, value string").write.parquet(f"{tmp_dir}/flight_csv_lines.parquet")
    total = q.two_leg_delay_from_lines(spark, tmp_dir).first()
    assert (total.n, total.total_delay, total.summary) == (1, 15.0, "1.0, 15.0, 15.0")
    assert tuple(q.csv_quarantine_report(spark, tmp_dir).first()) == ("f.csv", 10, 3, 2, 1, 4)


def test_two_leg_summary_format(spark, sf_small):
    r = q.two_leg_delay_from_lines(spark, sf_small).collect()[0]
    assert r.label == "The total count and average delay are:"
    mean = "NaN" if r.n == 0 else repr(r.avg_delay)
    assert r.summary == f"{float(r.n)!r}, {mean}, {r.total_delay!r}"


def test_monthly_reports_from_lines(spark, sf_small):
    exact = q.monthly_report_exact(spark, sf_small)
    assert exact.groupBy("AirlineID").count().where("count != 12").count() == 0
    ceil = {r.AirlineID: r.report for r in q.monthly_report(spark, sf_small).collect()}
    trunc = {r.AirlineID: r.report for r in q.monthly_report_trunc(spark, sf_small).collect()}
    assert set(ceil) == set(trunc) == {r.AirlineID for r in exact.collect()}
    for a, rep in ceil.items():
        assert rep.startswith(a + "\t(1,") and rep.endswith("(12," + rep.split("(12,")[1]) and rep.endswith("),")


def test_prefilter_does_not_change_results(spark, sf_small):
    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=str)

    legs = "Origin = 'ORD' OR Dest = 'JFK'"
    assert rows(q.parsed_flights(spark, sf_small).where(legs)) == rows(q.parsed_flights(spark, sf_small, "ORD", "JFK").where(legs))
    year = "Year = 2008"
    assert rows(q.parsed_flights(spark, sf_small).where(year)) == rows(q.parsed_flights(spark, sf_small, "2008").where(year))


def test_extract_fields_matches_sql(spark, sf_small):
    from tests.helpers import check_against_sql

    check_against_sql(q.extract_fields_query(spark, sf_small), q.EXTRACT_FIELDS_SQL, sf_small)


def test_header_rule_matches_first_field(spark):
    from contrail.sources.flight_csv import split_csv, strip_quotes

    # made-up first fields around the header word
    vals = ['"Year","Quarter"', "Year,Quarter", '"Year"', "Year", '"Year', 'Year"', '"Year ",x', "Years,1", ' "Year"', '"Ye"ar,']
    df = spark.createDataFrame([(v,) for v in vals], "value string")
    rows = df.select(
        F.col("value").rlike('^(?:"Year"|Year)(?:,|$)').alias("fast"),
        (strip_quotes(F.get(split_csv(F.col("value")), 0)) == "Year").alias("slow"),
    ).collect()
    assert [r.fast for r in rows] == [r.slow for r in rows]
