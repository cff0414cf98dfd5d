"""Flight CSV: the file reader and the two line parsers.

* :func:`read_flights` reads CSV files into the typed 55-column schema.
* :func:`parse_lines` turns a table of raw lines into typed rows and rejected lines, deciding
  each line on its own text so that the accept/reject split never depends on which columns a
  later query selects.
* :func:`extract_fields` is the legacy positional cutter: a comma followed by a blank does not
  split, quotes are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.schema import FLIGHT_COLUMNS, FLIGHT_TYPES

# One CSV field: plain characters, or a quoted section (an unclosed quote runs to the line end).
# Each match starts at a comma, so a ',' is put in front of the line before matching.
_FIELD = r',((?:[^,"]++|"[^"]*+(?:"|$))*+)'
_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_UNQUOTE = r'(?s)^"(.*)"$'

N_FIELDS = len(FLIGHT_COLUMNS)


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """The flights of CSV files in the fixed 55-column order, quoted fields honoured, from any URI.

    A line counts as a flight by the rule of :func:`parse_lines`; headers, empty lines and lines with a bad field are left
    out. :func:`read_rejected` returns those."""
    return accepted_rows(parse_lines(spark.read.text(path), keep=[]), [])


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """The lines (src_file, value) that :func:`read_flights` leaves out."""
    lines = spark.read.text(path).select(F.input_file_name().alias("src_file"), "value")
    return rejected_rows(parse_lines(lines), ["src_file"])


def split_csv(value: Column) -> Column:
    """Fields of a CSV line split at commas outside double quotes, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(_FIELD), 1)


def strip_quotes(field: Column) -> Column:
    """Removes one pair of surrounding double quotes."""
    return F.regexp_replace(field, _UNQUOTE, "$1")


def _typed_sql(text: str, dtype: T.DataType) -> str:
    """SQL for one field as its column's type; NULL when empty or when it does not parse."""
    if isinstance(dtype, T.IntegerType):
        value = f"CASE WHEN {text} RLIKE r'{_INT}' THEN try_cast({text} AS INT) END"
    elif isinstance(dtype, T.DoubleType):
        value = f"CASE WHEN {text} RLIKE r'{_DECIMAL}' THEN try_cast({text} AS DOUBLE) END"
    elif isinstance(dtype, T.DateType):
        value = f"CASE WHEN {text} RLIKE r'{_DATE}' THEN try_to_date({text}, 'yyyy-MM-dd') END"
    else:
        value = text
    return f"CASE WHEN {text} <> '' THEN {value} END"


def _quoted(names: list[str]) -> list[str]:
    return [f"`{n}`" for n in names]


def parse_lines(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Every line with ``accepted`` and, when accepted, its 55 typed flight columns.

    A line is accepted when it has at least 55 fields (extra fields are ignored) and every
    non-empty field parses as its column's type; the fields' surrounding quotes are removed.
    ``keep`` names the input columns carried along (default: all but ``value``).

    Each line is split and unquoted once and each field typed once. The per-field expressions
    are generated as SQL text, so building the plan costs one call per stage.
    """
    keep = [c for c in lines.columns if c != value] if keep is None else keep
    k, v = _quoted(keep), f"`{value}`"
    split = f"transform(regexp_extract_all(concat(',', {v}), r'{_FIELD}', 1), x -> regexp_replace(x, r'{_UNQUOTE}', '$1'))"
    # A one-element explode keeps the split in its own plan node: a later filter on
    # ``accepted`` cannot be pushed below it and re-run the split once per field it reads.
    staged = lines.selectExpr(*k, v, f"explode(array({split})) AS _f")
    texts = staged.selectExpr(*k, v, "size(_f) AS _n", *[f"get(_f, {i}) AS _t{i}" for i in range(N_FIELDS)])
    # The typed values and the acceptance test sit behind a second one-element explode for
    # the same reason: a filter on ``accepted`` (or on any typed column) then stays above it as
    # a test of one column, and neither re-runs the field parses nor makes the optimizer reason
    # about 110 parse expressions.
    typed_sql = [_typed_sql(f"_t{i}", FLIGHT_TYPES[name]) for i, name in enumerate(FLIGHT_COLUMNS)]
    checks = [f"_n >= {N_FIELDS}"] + [
        f"({typed_sql[i]} IS NOT NULL OR coalesce(_t{i} = '', true))"
        for i, name in enumerate(FLIGHT_COLUMNS) if FLIGHT_TYPES[name] != T.StringType()
    ]
    fields_sql = [f"{sql} AS `{name}`" for sql, name in zip(typed_sql, FLIGHT_COLUMNS)] + [f"{' AND '.join(checks)} AS accepted"]
    return texts.selectExpr(*k, v, f"explode(array(struct({', '.join(fields_sql)}))) AS _r").selectExpr(
        *k, v, "_r.accepted AS accepted", *[f"_r.`{name}` AS `{name}`" for name in FLIGHT_COLUMNS]
    )


def may_contain(value: str, *texts: str) -> Column:
    """True when the raw line contains at least one of ``texts``.

    A cheap necessary condition to test before parsing: a line whose fields, once unquoted,
    must equal ``ORD`` (or parse to the year 2008) contains that text somewhere, so lines without
    it can be skipped by jobs that would drop them anyway.
    """
    cond = F.lit(False)
    for t in texts:
        cond = cond | F.col(value).contains(t)
    return cond


def accepted_rows(parsed: DataFrame, keep: list[str]) -> DataFrame:
    return parsed.where("accepted").select(*keep, *FLIGHT_COLUMNS)


def rejected_rows(parsed: DataFrame, keep: list[str], value: str = "value") -> DataFrame:
    return parsed.where(~F.col("accepted")).select(*keep, value)


def parse_flight_lines(lines: DataFrame, value: str = "value", keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, rejected raw lines), both from the same parse, so every line lands
    in exactly one of them."""
    keep = [c for c in lines.columns if c != value] if keep is None else keep
    parsed = parse_lines(lines, value, keep)
    return accepted_rows(parsed, keep), rejected_rows(parsed, keep, value)


def extract_fields(lines: DataFrame, names: list[str] = FLIGHT_COLUMNS, value: str = "value",
                   keep: list[str] | None = None) -> DataFrame:
    """Positional text fields: split at every comma not followed by a blank; quotes are kept.

    Zero-length lines are skipped; missing trailing fields are NULL, empty ones stay ''.
    """
    keep = [c for c in lines.columns if c != value] if keep is None else keep
    parts = F.split(F.col(value), ",(?! )", -1)
    return (
        lines.where(F.length(value) > 0)
        .select(*keep, parts.alias("_p"))
        .select(*keep, *[F.get(F.col("_p"), i).alias(n) for i, n in enumerate(names)])
    )
