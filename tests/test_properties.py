"""Property tests: generated text against plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.functions.text import initial_bucket, starts_with_any, tokens
from contrail.sources.flight_csv import split_csv, strip_quotes

# Characters mixing the five separators with white space that must not split.
ALPHABET = st.sampled_from(list("mMnNoOpPqQaZ,.\"'ñ") + [" ", "\t", "\n", "\r", "\f", "\v", " ", "　", "ñ"])
TEXT = st.lists(ALPHABET, max_size=30).map("".join)


def py_tokens(s):
    return [t for t in re.split(r"[ \t\n\r\f]+", s) if t]


def py_split(line):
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
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_tokens_match_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string")
    got = {r.i: (r.t, r.q, r.b) for r in df.select(
        "i", tokens("value").alias("t"),
        F.transform(tokens("value"), lambda w: starts_with_any(w)).alias("q"),
        F.transform(tokens("value"), lambda w: initial_bucket(w)).alias("b"),
    ).collect()}
    for i, s in enumerate(lines):
        want = py_tokens(s)
        assert got[i][0] == want
        assert got[i][1] == [w[0] in "mnopqMNOPQ" for w in want]
        assert got[i][2] == ["mnopq".find(w[0].lower()) if w[0].lower() in "mnopq" else -1 for w in want]


CSV = st.lists(st.sampled_from(list('ab1,"') + [", ", '""', '"x, y"']), max_size=25).map("".join)


@SETTINGS
@given(st.lists(CSV, min_size=1, max_size=40))
def test_csv_split_matches_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string")
    got = {r.i: r.f for r in df.select("i", F.transform(split_csv(F.col("value")), strip_quotes).alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == py_split(s)


def py_typed(text, kind):
    """Plain-Python statement of the field rules: NULL when empty, else the parsed value or a failure."""
    import datetime as dt

    if text == "":
        return ("ok", None)
    if kind == "int":
        if re.fullmatch(r"[+-]?[0-9]+", text) and -2**31 <= int(text) < 2**31:
            return ("ok", int(text))
    elif kind == "double":
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text):
            return ("ok", float(text))
    else:
        try:
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
                return ("ok", dt.date.fromisoformat(text))
        except ValueError:
            pass
    return ("bad", None)


FIELD = st.one_of(
    st.from_regex(r"\A[+-]?[0-9]{0,11}(\.[0-9]{0,3})?\Z"),
    st.from_regex(r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\Z"),
    st.sampled_from(["", " 12", "12 ", "1e5", "NA", "0x1F", "+", "-", ".", "2008-02-30", "2147483648", "-2147483648"]),
)


@SETTINGS
@given(st.lists(st.tuples(FIELD, FIELD, FIELD), min_size=1, max_size=30))
def test_typed_fields_match_python(spark, triples):
    from contrail.schema import FLIGHT_COLUMNS
    from contrail.sources.flight_csv import parse_lines

    # made-up records: every field empty except Year (int), DepDelay (double) and FlightDate (date)
    iy, idd, idt = FLIGHT_COLUMNS.index("Year"), FLIGHT_COLUMNS.index("DepDelay"), FLIGHT_COLUMNS.index("FlightDate")
    lines = []
    for y, d, day in triples:
        fields = [""] * 55
        fields[iy], fields[idd], fields[idt] = y, d, day
        lines.append(",".join(fields))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no int, value string")
    got = {r.line_no: r for r in parse_lines(df).collect()}
    for i, (y, d, day) in enumerate(triples):
        checks = [py_typed(y, "int"), py_typed(d, "double"), py_typed(day, "date")]
        ok = all(c[0] == "ok" for c in checks)
        assert got[i].accepted == ok, (y, d, day)
        if ok:
            assert (got[i].Year, got[i].DepDelay, got[i].FlightDate) == tuple(c[1] for c in checks)
