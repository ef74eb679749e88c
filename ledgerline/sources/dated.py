"""Date-partitioned raw tables: ``<table>/ingest_date=YYYY-MM-DD/`` folders of Parquet."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

PARTITION_COLUMN = "ingest_date"


def _day(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def partition_path(table_root: str, day) -> str:
    return f"{table_root.rstrip('/')}/{PARTITION_COLUMN}={_day(day).isoformat()}"


def write_dated_partition(df: DataFrame, table_root: str, day) -> None:
    """Replace one day's folder with ``df`` (its ``ingest_date`` column, if any, is dropped).

    Writing straight into the day's folder touches no other day, and an empty
    ``df`` leaves that day empty rather than keeping stale rows.
    """
    rows = df.drop(PARTITION_COLUMN) if PARTITION_COLUMN in df.columns else df
    rows.write.mode("overwrite").parquet(partition_path(table_root, day))


def write_dated_partitions(df: DataFrame, table_root: str, then: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Replace exactly the days present in ``df`` (a multi-day backfill), leaving other days alone.

    Rows are gathered by day, and adaptive execution splits a large day over several tasks.
    ``then`` may widen the rows afterwards, so that only the narrow ones are shuffled.
    """
    (
        then(df.hint("rebalance", PARTITION_COLUMN))
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(table_root)
    )


def with_partition_column(schema: T.StructType | None) -> T.StructType | None:
    if schema is None or PARTITION_COLUMN in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])


def read_history(spark: SparkSession, table_root: str, schema: T.StructType | None = None) -> DataFrame:
    """Every dated folder as one table, ``ingest_date`` taken from the folder name."""
    reader = spark.read.option("basePath", table_root)
    full = with_partition_column(schema)
    if full is not None:
        reader = reader.schema(full)
    df = reader.parquet(table_root)
    return df.withColumn(PARTITION_COLUMN, F.col(PARTITION_COLUMN).cast("date"))


def _is_missing_path(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def read_batch(spark: SparkSession, table_root: str, from_date, to_date=None,
               schema: T.StructType | None = None) -> DataFrame:
    """The rows of every day from ``from_date`` to ``to_date`` inclusive.

    A day without a folder, or a folder without data files, adds nothing; a
    table that does not exist yet is an empty batch. Any other failure to read
    (a corrupt file, a permission error) propagates and fails the run.
    """
    first, last = _day(from_date), _day(to_date if to_date is not None else from_date)
    full = with_partition_column(schema)
    try:
        history = read_history(spark, table_root, schema)
    except AnalysisException as error:
        if not _is_missing_path(error) or full is None:
            raise
        return spark.createDataFrame([], full)
    return history.where(F.col(PARTITION_COLUMN).between(F.lit(first), F.lit(last)))
