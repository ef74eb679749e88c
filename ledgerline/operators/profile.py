"""Profiles of raw tables before cleaning: sizes, spellings, defects and duplicate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import utc_date
from ledgerline.operators.quality import union_all


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count", F.lit(len(df.columns)).cast("int").alias("column_count")
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of every table."""
    return union_all([profile_table(df, name) for name, df in tables.items()])


def value_frequencies(df: DataFrame, column: str, table_name: str, limit: int | None = None) -> DataFrame:
    """Row count per value exactly as stored; with ``limit`` the most frequent values only."""
    counted = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    if limit is not None:
        counted = counted.orderBy(F.col("rows").desc(), F.col("value").asc_nulls_last()).limit(limit)
    return counted.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")


def distinct_values(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Distinct values of a column, NULL included."""
    values = df.select(F.col(column).alias("value")).distinct()
    return values.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value")


def count_defects(defects: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named defect; each frame holds a single ``rows`` count."""
    return union_all([df.select(F.lit(name).alias("defect"), F.col("rows").cast("bigint")) for name, df in defects.items()])


def count_where(df: DataFrame, predicate: Column) -> DataFrame:
    return df.agg(F.count_if(predicate).alias("rows"))


def profile_duplicates(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Total rows, distinct keys (NULL counts as a value) and keys held by more than one row."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
    )
    return totals.select(F.lit(table_name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
                         "total_rows", "distinct_keys", "repeated_keys")


def batch_row_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Rows landed per night, repeats and bad lines included."""
    counted = df.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(F.lit(table_name).alias("table_name"), "ingest_date", "rows")


def late_event_profile(parsed: DataFrame) -> DataFrame:
    """Events per number of days between their UTC event date and the night they landed."""
    timed = parsed.where(F.col("event_id").isNotNull() & F.col("event_ts").isNotNull())
    lag = F.datediff(F.col("ingest_date"), utc_date("event_ts")).cast("int")
    return timed.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("events"))


def text_formats(df: DataFrame, table: str, parsed: dict[str, Column]) -> DataFrame:
    """Rows per text format of each column, and those that ``parsed``, its typed value, cannot read.

    A format is the text with every digit shown as 9. All columns share one scan.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.translate(name, "0123456789", "9" * 10).alias("format"),
                 value.isNull().alias("unread"))
        for name, value in parsed.items()
    ]))
    return df.select(cells.alias("_cell")).select(F.lit(table).alias("table_name"), "_cell.*").groupBy(
        "table_name", "column_name", "format"
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_if("unread").alias("unread_rows"))
