"""The extraction control table and the nightly copy of the relational sources it drives.

One row per source says how to load it (``full`` or ``incremental`` on a
change-time column) and when it was last loaded. The table has one row per
source, so the job reads it to the driver to loop over the sources.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.sources.dated import partition_path, write_dated_partition
from ledgerline.sources.extract import Source, as_utc, extract_full, extract_incremental
from ledgerline.sources.storage import read_if_exists

INITIAL_WATERMARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)

CONTROL_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("source_schema", T.StringType()),
    T.StructField("load_type", T.StringType()),
    T.StructField("watermark_column", T.StringType()),
    T.StructField("last_loaded_at", T.TimestampType()),
])
REPORT_SCHEMA = T.StructType(CONTROL_SCHEMA.fields + [T.StructField("rows_copied", T.LongType())])


def reset_watermarks(control: DataFrame, tables: Sequence[str] = ("payments", "orders")) -> DataFrame:
    """Set the chosen tables' watermarks back to the initial value; names match exactly."""
    chosen = F.col("table_name").isin(list(tables))
    return control.withColumn(
        "last_loaded_at", F.when(chosen, F.lit(INITIAL_WATERMARK)).otherwise(F.col("last_loaded_at"))
    ).select(*CONTROL_SCHEMA.fieldNames())


def store_control(control: DataFrame, path: str) -> None:
    """Write the control table; it is computed in full before the old one is replaced."""
    spark = control.sparkSession
    rows = control.select(*CONTROL_SCHEMA.fieldNames()).collect()
    spark.createDataFrame(rows, CONTROL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def starting_watermarks(spark: SparkSession, control: DataFrame, state_root: str, run_date: dt.date) -> list:
    """The control rows as they were when ``run_date``'s ingestion first started.

    The first attempt saves them; a retry of the same night reads them back,
    so it extracts from the same points and lands the same folders. A table
    whose watermark was set back since starts from the earlier point.
    """
    saved = partition_path(f"{state_root.rstrip('/')}/control_at_start", run_date)
    stored = read_if_exists(spark, saved, CONTROL_SCHEMA)
    columns = CONTROL_SCHEMA.fieldNames()
    if stored is not None:
        then = stored.select("table_name", F.col("last_loaded_at").alias("then"))
        start = F.least("last_loaded_at", "then").alias("last_loaded_at")
        return control.join(F.broadcast(then), "table_name", "left").select(*[start if c == "last_loaded_at" else c for c in columns]).collect()
    rows = control.select(*columns).collect()
    spark.createDataFrame(rows, CONTROL_SCHEMA).coalesce(1).write.mode("overwrite").parquet(saved)
    return rows


def ingest_tables(
    spark: SparkSession,
    control: DataFrame,
    sources: Mapping[str, Source],
    bronze_root: str,
    state_root: str,
    run_start_at: dt.datetime,
    look_back: dt.timedelta = dt.timedelta(0),
    table_prefix: str = "raw_",
    control_path: str | None = None,
) -> DataFrame:
    """Copy every source into its raw table's ``run_date`` folder and advance its watermark.

    A watermark moves to the shared run start only after that table's write
    succeeded; if a copy fails, the remaining watermarks stay and the error
    propagates. Returns the new control rows with the rows copied per table;
    with ``control_path`` the new control table is stored there as well.
    """
    run_start_at = as_utc(run_start_at)
    run_date = run_start_at.astimezone(dt.timezone.utc).date()
    report = []
    for row in starting_watermarks(spark, control, state_root, run_date):
        name = row["table_name"]
        copied = None
        try:
            copied = _copy_source(spark, row, sources[name], f"{bronze_root}/{table_prefix}{name}", run_date, look_back)
        finally:
            advanced = run_start_at if copied is not None else row["last_loaded_at"]
            report.append((name, row["source_schema"], row["load_type"], row["watermark_column"], advanced, copied or 0))
            if copied is None and control_path is not None:
                _store_partial(spark, report, control, control_path)
    result = spark.createDataFrame(report, REPORT_SCHEMA)
    if control_path is not None:
        store_control(result, control_path)
    return result


def _copy_source(spark, row, source: Source, table_root: str, run_date: dt.date, look_back: dt.timedelta) -> int:
    if row["load_type"] == "full":
        batch = extract_full(spark, source)
    elif row["load_type"] == "incremental":
        batch = extract_incremental(spark, source, row["watermark_column"], row["last_loaded_at"], look_back)
    else:
        raise ValueError(f"unknown load type {row['load_type']!r} for {row['table_name']}")
    seen = Observation(f"copied_{row['table_name']}")
    write_dated_partition(batch.observe(seen, F.count(F.lit(1)).alias("rows")), table_root, run_date)
    return int(seen.get.get("rows") or 0)


def _store_partial(spark: SparkSession, report: list, control: DataFrame, control_path: str) -> None:
    """After a failed copy: advance only the tables copied so far, keep every other watermark."""
    done = {r[0]: r[4] for r in report[:-1]}
    rows = [
        (r["table_name"], r["source_schema"], r["load_type"], r["watermark_column"],
         done.get(r["table_name"], r["last_loaded_at"]))
        for r in control.select(*CONTROL_SCHEMA.fieldNames()).collect()
    ]
    store_control(spark.createDataFrame(rows, CONTROL_SCHEMA), control_path)
