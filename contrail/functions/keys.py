"""Composite row keys of the keyed flight table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def make_key(*cols: str | Column) -> Column:
    """Joins parts with ',' writing a NULL part as empty text, so the part count never shifts."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(",", *parts)


def key_parts(c: str | Column) -> Column:
    return F.split(F.col(c) if isinstance(c, str) else c, ",", -1)


def key_part(c: str | Column, index: int) -> Column:
    """The 0-based ``index``-th part of a composite key, NULL when the key is shorter."""
    return F.get(key_parts(c), index)
