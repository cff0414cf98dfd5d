"""Text renderings of results: monthly series and labelled summaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def java_double(c: Column) -> Column:
    """A double as Java prints it: shortest round trip, '.0' on whole numbers, E notation from 1E7."""
    return c.cast("double").cast("string")


def format_series(series: Column, key: str = "Month", value: str = "value") -> Column:
    """Renders an ordered array of (key, value) structs as '(k,v),(k,v),' with the trailing comma."""
    return F.array_join(
        F.transform(series, lambda s: F.concat(F.lit("("), s[key].cast("string"), F.lit(","), s[value].cast("string"), F.lit("),"))),
        "",
    )


def format_summary(n: Column, avg: Column, total: Column) -> Column:
    """'n, mean, total' with each number printed as a double; a missing mean prints as NaN."""
    mean = F.coalesce(java_double(avg), F.lit("NaN"))
    return F.concat_ws(", ", java_double(n), mean, java_double(total))
