"""Typed values from dirty text, with NULL (never an error) for bad input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number as the feeds write it: optional minus, a digit, then digits or
# thousands commas; the decimal form also takes a dot and digits.
DECIMAL_PATTERN = r"-?[0-9][0-9,]*(\.[0-9]+)?"
INTEGER_PATTERN = r"-?[0-9][0-9,]*"

# Date formats of the supplier feed, tried in this order.
SUPPLIER_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MMM-yyyy")

# ISO 8601 date-time with seconds, optional fraction and a zone (Z or +hh:mm).
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"

# Last millisecond of year 9999; epochs beyond it are rejected.
MAX_EPOCH_MILLIS = 253402300799999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_match(c: Column | str, pattern: str) -> Column:
    found = F.regexp_extract(_col(c), pattern, 0)
    return F.when(found != "", F.regexp_replace(found, ",", ""))


def extract_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """First number in the text, commas removed, as DECIMAL; NULL if none or too wide."""
    return _first_match(c, DECIMAL_PATTERN).try_cast(f"decimal({precision},{scale})")


def extract_integer(c: Column | str) -> Column:
    """First whole number in the text, commas removed, as BIGINT ('12.7' gives 12)."""
    return _first_match(c, INTEGER_PATTERN).try_cast("bigint")


def parse_date(c: Column | str, formats: Sequence[str] = SUPPLIER_DATE_FORMATS) -> Column:
    """The first format that yields a real date, else NULL."""
    c = _col(c)
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])


def parse_event_time(c: Column | str) -> Column:
    """Event time from text: digits are epoch milliseconds, else ISO 8601 with a zone.

    Both branches produce an instant independent of the session time zone.
    """
    c = _col(c)
    millis = c.try_cast("bigint")
    epoch = F.when(millis <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(millis))
    iso = F.when(c.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(c))
    return F.when(c.rlike("^[0-9]+$"), epoch).otherwise(iso)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_year_month(ts: Column | str) -> Column:
    """'yyyy-MM' of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")
