"""Column expressions over flight rows: status predicates, periods, clock times and number parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_completed(cancelled: str | Column = "Cancelled", diverted: str | Column = "Diverted") -> Column:
    """True when a flight was neither cancelled nor diverted. NULL (so filtered out) on a null flag."""
    return (col(cancelled) == 0) & (col(diverted) == 0)


def is_valid(cancelled: str | Column = "Cancelled", diverted: str | Column = "Diverted") -> Column:
    """Two-valued form of :func:`is_completed`: a null flag makes a flight not valid."""
    return F.coalesce(is_completed(cancelled, diverted), F.lit(False))


def month_bounds(start: str | None, end: str | None) -> tuple[dt.date, dt.date]:
    """First day of ``start`` ('yyyy-MM') and last day of ``end`` ('yyyy-MM'); None is open."""
    sy, sm = (int(p) for p in (start or "0001-01").split("-"))
    ey, em = (int(p) for p in (end or "9998-12").split("-"))
    first = dt.date(sy, sm, 1)
    nxt = dt.date(ey + (em == 12), em % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def in_months(start: str | None, end: str | None, date_col: str = "FlightDate", year_col: str | None = "Year") -> Column:
    """Inclusive month range across year boundaries, as a date range on ``date_col``.

    The year test is redundant with the date range but lets a table partitioned by year prune
    partitions; a date range alone does not.
    """
    first, last = month_bounds(start, end)
    cond = F.col(date_col).between(F.lit(first), F.lit(last))
    if year_col:
        cond = cond & F.col(year_col).between(first.year, last.year)
    return cond


def loose_period(year_col: str = "Year", month_col: str = "Month") -> Column:
    """The historical period test ``(Year = 2007 AND Month >= 6) OR (Year <= 2008 AND Month <= 5)``.

    It also admits January to May of every year before 2008.
    """
    y, m = F.col(year_col), F.col(month_col)
    return ((y == 2007) & (m >= 6)) | ((y <= 2008) & (m <= 5))


def year_month(c: str | Column = "FlightDate") -> Column:
    """A date as the integer yyyyMM."""
    return (F.year(col(c)) * 100 + F.month(col(c))).cast("int")


def hhmm_minutes(c: str | Column) -> Column:
    """A local hhmm clock integer as minutes after midnight (2400 gives 1440)."""
    return (F.floor(col(c) / 100) * 60 + col(c) % 100).cast("int")


def unquote(c: str | Column) -> Column:
    """Removes every double quote from a text field."""
    return F.translate(col(c), '"', "")


def to_number(c: str | Column, dtype: str = "double") -> Column:
    """Parses text such as '15.00' or '"15.00"'; NULL when it is not a number. Ints truncate."""
    text = F.trim(unquote(c))
    number = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.cast("double"))
    if dtype == "double":
        return number
    return number.cast(dtype)


def safe_ratio(total: str | Column, n: str | Column, default=None) -> Column:
    """total / n, or ``default`` when n is 0 or NULL."""
    ratio = F.try_divide(col(total).cast("double"), col(n))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))
