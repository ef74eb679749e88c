"""Cleaning operators over whole DataFrames, built from the column expressions.

Each returns the frame with the named columns replaced; Catalyst collapses a
chain of them into one projection, so composing several costs one pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.parse import (
    SUPPLIER_DATE_FORMATS,
    extract_decimal,
    extract_integer,
    parse_date,
    parse_event_time as event_time,
    utc_date,
)
from ledgerline.functions.text import collapse_whitespace, is_blank, strip_outer_whitespace
from ledgerline.functions.vocab import QA_EMAIL_SUFFIX, conform


def normalize_text(df: DataFrame, columns: Sequence[str], lower: bool = False, collapse: bool = True) -> DataFrame:
    """Trim outer white space; optionally collapse inner runs to one space and lower-case."""
    def clean(c: str):
        value = collapse_whitespace(c) if collapse else strip_outer_whitespace(c)
        return F.lower(value) if lower else value
    return df.withColumns({c: clean(c) for c in columns})


def conform_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Canonical spelling of a coded column; unmapped values become NULL."""
    return df.withColumn(column, conform(column, mapping))


def extract_numbers(df: DataFrame, columns: Sequence[str], dtype: str = "decimal(12,2)") -> DataFrame:
    """The first number in each text column, commas removed; ``bigint`` keeps the whole part."""
    if dtype == "bigint":
        return df.withColumns({c: extract_integer(c) for c in columns})
    precision, scale = (int(x) for x in dtype[dtype.index("(") + 1:-1].split(","))
    return df.withColumns({c: extract_decimal(c, precision, scale) for c in columns})


def parse_dates(df: DataFrame, column: str, formats: Sequence[str] = SUPPLIER_DATE_FORMATS) -> DataFrame:
    """The first format that yields a real date, else NULL."""
    return df.withColumn(column, parse_date(column, formats))


def parse_event_time(df: DataFrame, column: str) -> DataFrame:
    """Epoch milliseconds or ISO 8601 text as a timestamp; anything else NULL, the row kept."""
    return df.withColumn(column, event_time(column))


def repair_placeholder_date(df: DataFrame, column: str, fallback: str,
                            placeholder: dt.date = dt.date(1900, 1, 1)) -> DataFrame:
    """Replace the placeholder date with the UTC date of ``fallback``; NULL stays NULL."""
    c = F.col(column)
    return df.withColumn(column, F.when(c == F.lit(placeholder), utc_date(fallback)).otherwise(c))


def flag_test_accounts(df: DataFrame, column: str = "email", suffix: str = QA_EMAIL_SUFFIX,
                       flag: str = "is_test") -> DataFrame:
    """Add ``flag``: the cleaned e-mail ends with the QA suffix (NULL e-mail gives NULL); nothing is deleted."""
    return df.withColumn(flag, F.col(column).endswith(suffix))


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed projection onto ``schema``: values that do not fit become NULL instead of failing."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def require_values(df: DataFrame, columns: Sequence[str], non_blank: bool = False) -> DataFrame:
    """Rows where every column is set (and, with ``non_blank``, holds more than white space)."""
    for c in columns:
        df = df.where(~is_blank(c)) if non_blank else df.where(F.col(c).isNotNull())
    return df

