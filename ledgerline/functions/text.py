"""White-space and case normalisation as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters the cleaning rules recognise: space, tab, CR, LF, FF, VT.
WHITESPACE_CLASS = "[ \\t\\r\\n\\f\\x0B]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each white-space run with one space, then trim.

    Collapsing first means a tab at either end becomes a space that
    ``trim`` can remove (``trim`` alone only strips spaces).
    """
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_CLASS + "+", " "))


def strip_outer_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind, keep the inside."""
    return F.regexp_replace(_col(c), "^" + WHITESPACE_CLASS + "+|" + WHITESPACE_CLASS + "+$", "")


def norm(c: Column | str) -> Column:
    """Lookup form of a coded value: collapsed, trimmed and lower-cased."""
    return F.lower(collapse_whitespace(c))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | c.rlike("^" + WHITESPACE_CLASS + "*$")
