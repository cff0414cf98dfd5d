"""Tokens and initials of text lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: space, tab, line feed, carriage return and form feed.
# Other white space (vertical tab, no-break space, ideographic space) stays inside tokens.
TOKEN_SEPARATORS = "[ \\t\\n\\r\\f]+"

DEFAULT_LETTERS = "mnopq"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: str | Column) -> Column:
    """The maximal runs of non-separator characters, in order, with no empty tokens."""
    return F.array_remove(F.split(_col(c), TOKEN_SEPARATORS), "")


def token_at(c: str | Column, index: int) -> Column:
    """The line's token at 0-based ``index``, or NULL when it has fewer tokens."""
    return F.get(tokens(c), index)


def initial(c: str | Column) -> Column:
    """First character (code point) of a word."""
    return F.substring(_col(c), 1, 1)


def starts_with_any(c: str | Column, letters: str = DEFAULT_LETTERS) -> Column:
    """True when the first character is one of the ASCII ``letters`` in either case."""
    both = sorted(set(letters.lower()) | set(letters.upper()))
    return initial(c).isin(both)


def initial_bucket(c: str | Column, letters: str = DEFAULT_LETTERS) -> Column:
    """0-based position of the lower-cased initial in ``letters``; -1 for any other initial."""
    lowered = F.lower(initial(c))
    bucket = F.lit(-1)
    for i, letter in reversed(list(enumerate(letters.lower()))):
        bucket = F.when(lowered == letter, F.lit(i)).otherwise(bucket)
    return bucket.cast("int")
