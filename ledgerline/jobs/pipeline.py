"""Jobs that write: the Silver rule log, rebuild comparisons, watermark resets and the nightly run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.jobs.lakehouse import Lakehouse
from ledgerline.jobs.quality import gold_test_results, require_passing
from ledgerline.plans import gold, silver
from ledgerline.plans.audit import Cleaned
from ledgerline.sources.control import CONTROL_SCHEMA, ingest_tables, reset_watermarks as reset_control, store_control
from ledgerline.sources.dated import (
    PARTITION_COLUMN,
    read_batch,
    read_history,
    write_dated_partition,
    write_dated_partitions,
)
from ledgerline.sources.extract import Source, as_utc
from ledgerline.sources.landing import MARKETING_CSV_COLUMNS, SUPPLIER_CSV_COLUMNS, ingest_csv, ingest_json_lines
from ledgerline.sources.raw import CONTROL_TABLE, read_raw
from ledgerline.sources.current import KEY_RANGE, CurrentTable, merge_into
from ledgerline.sources.storage import materialize, read_if_exists, work_dir

LOG_SCHEMA = T.StructType([
    T.StructField("run_date", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("rows_affected", T.LongType()),
])
DEFAULT_LOG_DATE = dt.date(2026, 7, 1)
PARSED_LINES = "parsed_clickstream"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_observed(cleaned: Cleaned, path: str) -> list[tuple[str, str, int]]:
    """Write a cleaned table; its rule counts come from the same job."""
    seen = Observation()
    cleaned.observed(seen).write.mode("overwrite").parquet(path)
    return cleaned.counts(seen)


def log_rule_counts(spark: SparkSession, counts: list[tuple[str, str, int]], log_root: str, run_date: dt.date) -> DataFrame:
    """Replace ``run_date``'s partition of the rule log with these counts."""
    day = run_date.isoformat()
    rows = [(day, table, rule, n) for table, rule, n in counts]
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{log_root}/run_date={day}")
    return read_rule_log(spark, log_root).where(F.col("run_date") == day)


def read_rule_log(spark: SparkSession, log_root: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).option("basePath", log_root).parquet(log_root).select(*LOG_SCHEMA.fieldNames())


def build_silver_snapshots(lh: Lakehouse, silver_root: str, lines: DataFrame) -> list[tuple[str, str, int]]:
    """Write the snapshot and feed Silver tables of ``lh.run_date`` and return every rule count.

    ``lines`` is a stored table of parsed clickstream lines, which the quarantine
    and the events both read.
    """
    counts = write_observed(lh.customers_cleaned, f"{silver_root}/silver_customers")
    products = write_table(lh.silver_products, f"{silver_root}/silver_products")
    raw = lh.raw
    counts += write_observed(silver.clean_supplier_prices(raw("raw_supplier_prices"), products, lh.run_date),
                             f"{silver_root}/silver_supplier_prices")
    counts += write_observed(lh.marketing_cleaned, f"{silver_root}/silver_marketing_spend")
    counts += write_observed(silver.clean_quarantine(lines, lh.run_date), f"{silver_root}/web_events_quarantine")
    found = work_dir(lh.spark, "found_events")
    events = silver.clean_web_events(lines, products, lh.run_date, store=lambda df, name: write_table(df, f"{found}/{name}"))
    counts += write_observed(events, f"{silver_root}/silver_web_events")
    return counts


def store_parsed_lines(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_LOG_DATE) -> DataFrame:
    """The clickstream lines landed by ``run_date``, parsed and stored once for all that read them."""
    parsed = silver.parse_lines(silver.up_to(Lakehouse(spark, root, run_date).clickstream, run_date))
    path = f"{work_dir(spark, 'lines')}/{PARSED_LINES}"
    parsed.write.option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def dq_rule_log(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_LOG_DATE,
                lake_root: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """Run the Silver cleaning for ``run_date`` and log how many rows each rule flagged or removed.

    For several nights, give the ``store_parsed_lines`` of the last one as ``lines``:
    each night reads those landed by its date, and no line is parsed and stored again.
    """
    lake_root = lake_root or work_dir(spark, "silver")
    if lines is None:
        lines = store_parsed_lines(spark, root, run_date)
    counts = build_silver_snapshots(Lakehouse(spark, root, run_date), f"{lake_root}/silver", lines)
    return log_rule_counts(spark, counts, f"{lake_root}/dq_log", run_date)


def compare_runs(spark: SparkSession, root: str) -> DataFrame:
    """Build the sales fact twice from the same inputs and compare row counts and revenue."""
    folder = work_dir(spark, "compare_runs")
    builds = [write_table(Lakehouse(spark, root).fact_sales, f"{folder}/build_{i}/fact_sales") for i in (1, 2)]
    figures = [
        b.agg(F.count(F.lit(1)).alias(f"rows_{n}"),
              F.coalesce(F.sum("gross_revenue"), F.lit(0)).cast("decimal(33,2)").alias(f"revenue_{n}"))
        for b, n in zip(builds, ("first", "second"))
    ]
    both = figures[0].crossJoin(figures[1])
    same = (F.col("rows_first") == F.col("rows_second")) & (F.col("revenue_first") == F.col("revenue_second"))
    return both.select("rows_first", "rows_second", "revenue_first", "revenue_second", same.alias("identical"))


def reset_watermarks(spark: SparkSession, root: str, tables=("payments", "orders"),
                     control_path: str | None = None) -> DataFrame:
    """Reset the chosen watermarks and store the control table once the reset is complete."""
    control_path = control_path or f"{work_dir(spark, 'control')}/{CONTROL_TABLE}"
    store_control(reset_control(read_raw(spark, root, CONTROL_TABLE), tables), control_path)
    return spark.read.schema(CONTROL_SCHEMA).parquet(control_path)


# --- the nightly run ------------------------------------------------------------------------


@dataclass(frozen=True)
class LakeLayout:
    """Folders of one lakehouse: raw (Bronze) tables, Silver, Gold, the control table and run state."""

    root: str
    supplier_landing: str | None = None
    marketing_landing: str | None = None
    clickstream_landing: str | None = None

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def control(self) -> str:
        return f"{self.root}/state/{CONTROL_TABLE}"


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in pairs])


MONEY_10, MONEY_12 = T.DecimalType(10, 2), T.DecimalType(12, 2)
ORDER_SCHEMA = _fields(("order_id", T.LongType()), ("customer_id", T.LongType()), ("order_date", T.DateType()),
                       ("status", T.StringType()), ("order_amount", MONEY_12), ("created_at", T.TimestampType()),
                       ("updated_at", T.TimestampType()))
PAYMENT_SCHEMA = _fields(("payment_id", T.LongType()), ("order_id", T.LongType()), ("amount", MONEY_12),
                         ("method", T.StringType()), ("paid_at", T.TimestampType()), ("updated_at", T.TimestampType()))
ITEM_SCHEMA = _fields(("order_item_id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
                      ("quantity", T.IntegerType()), ("item_price", MONEY_10), ("created_at", T.TimestampType()))
PROGRESS_SCHEMA = "table_name string, merged_through date"
MERGED_TABLES = {
    "silver_orders": ("raw_orders", ORDER_SCHEMA, "order_id", silver.apply_order_batch),
    "silver_payments": ("raw_payments", PAYMENT_SCHEMA, "payment_id", silver.apply_payment_batch),
    "silver_order_items": ("raw_order_items", ITEM_SCHEMA, "order_item_id", silver.apply_order_item_batch),
}


def _progress(spark: SparkSession, layout: LakeLayout) -> dict[str, dt.date]:
    """The last night each table has taken in."""
    stored = read_if_exists(spark, f"{layout.state}/silver_progress")
    return {} if stored is None else {r["table_name"]: r["merged_through"] for r in stored.collect()}


def _next_night(done: dict[str, dt.date], name: str, run_date: dt.date) -> dt.date:
    """Where to go on: the last night taken in, or an older one that is run again."""
    return min(done.get(name, dt.date(1900, 1, 1)), run_date)


def parse_new_lines(spark: SparkSession, layout: LakeLayout, run_date: dt.date) -> DataFrame:
    """All clickstream lines landed so far, parsed; only nights since the last run are parsed now.

    Parsed lines are stored by landing night, next to the raw ones. The night of
    ``run_date`` is always parsed again, so landing it twice leaves one copy.
    """
    raw, stored = f"{layout.bronze}/raw_clickstream", f"{layout.state}/{PARSED_LINES}"
    start = _next_night(_progress(spark, layout), PARSED_LINES, run_date)
    lines = read_batch(spark, raw, start, run_date)
    tonight = F.col(PARTITION_COLUMN) == F.lit(run_date)
    write_dated_partitions(lines.where(~tonight), stored, then=silver.parse_lines)
    write_dated_partition(silver.parse_lines(lines.where(tonight)), stored, run_date)
    return read_history(spark, stored)


def merge_change_batches(spark: SparkSession, layout: LakeLayout, run_date: dt.date) -> None:
    """Apply the raw change batches landed since the last merge, up to ``run_date``, to Silver.

    Each table remembers the last night it merged. The batches from that
    night (re-applying it is harmless) to ``run_date`` are merged as one run,
    which gives the same table as merging them night by night; a missing or
    empty batch changes nothing. Only the key ranges a batch touches are read
    and rewritten. The parsed clickstream's progress is stored with theirs.
    """
    done = _progress(spark, layout)
    for name, (raw_name, schema, key, apply) in MERGED_TABLES.items():
        batch = read_batch(spark, f"{layout.bronze}/{raw_name}", _next_night(done, name, run_date), run_date, schema)
        merge_into(spark, CurrentTable(f"{layout.silver}/{name}", key), batch, apply)
    done |= {name: max(done.get(name, run_date), run_date) for name in (*MERGED_TABLES, PARSED_LINES)}
    progress = spark.createDataFrame(sorted(done.items()), PROGRESS_SCHEMA).coalesce(1)
    progress.write.mode("overwrite").parquet(f"{layout.state}/silver_progress")


def read_silver(spark: SparkSession, layout: LakeLayout, name: str) -> DataFrame:
    """A published Silver table, without the storage column of the merged ones."""
    return spark.read.parquet(f"{layout.silver}/{name}").drop(KEY_RANGE)


def land_feeds(spark: SparkSession, layout: LakeLayout, run_date: dt.date) -> None:
    """Copy the night's CSV and clickstream landing folders into their raw tables."""
    if layout.supplier_landing:
        ingest_csv(spark, layout.supplier_landing, f"{layout.bronze}/raw_supplier_prices", SUPPLIER_CSV_COLUMNS, run_date)
    if layout.marketing_landing:
        ingest_csv(spark, layout.marketing_landing, f"{layout.bronze}/raw_marketing_spend", MARKETING_CSV_COLUMNS, run_date)
    if layout.clickstream_landing:
        ingest_json_lines(spark, layout.clickstream_landing, f"{layout.bronze}/raw_clickstream", run_date)


class _BronzeLakehouse(Lakehouse):
    """The layers read from a lake's dated raw folders and its merged Silver tables."""

    def __init__(self, spark: SparkSession, layout: LakeLayout, run_date: dt.date):
        super().__init__(spark, layout.bronze, run_date)
        self.layout = layout

    def raw(self, name: str) -> DataFrame:
        return read_history(self.spark, f"{self.layout.bronze}/{name}")

    def silver_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.layout.silver}/{name}")


GOLD_TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales", "fact_web_sessions")
WRITTEN_TABLES = (
    "silver_customers", "silver_products", "silver_supplier_prices", "silver_marketing_spend",
    "silver_orders", "silver_payments", "silver_order_items", "silver_web_events", "web_events_quarantine",
    "dq_rule_log", *GOLD_TABLES,
)


def build_gold(spark: SparkSession, layout: LakeLayout, run_date: dt.date) -> dict[str, DataFrame]:
    """Rebuild the star schema in full from the published Silver tables."""
    def s(name: str) -> DataFrame:
        return read_silver(spark, layout, name)

    orders = gold.stg_orders(s("silver_orders"), s("silver_customers"))
    items = gold.stg_order_items(s("silver_order_items"))
    prices = gold.stg_supplier_prices(s("silver_supplier_prices"))
    plans = {
        "dim_customer": gold.dim_customer(s("silver_customers"), orders),
        "dim_product": gold.dim_product(s("silver_products"), prices),
        "dim_date": gold.dim_date(spark, run_date=run_date),
        "fact_sales": gold.fact_sales(items, orders),
        "fact_web_sessions": gold.fact_web_sessions(s("silver_web_events")),
    }
    return {name: write_table(df, f"{layout.gold}/{name}") for name, df in plans.items()}


def run_nightly(spark: SparkSession, layout: LakeLayout, sources: dict[str, Source], run_start_at: dt.datetime,
                strict: bool = True) -> DataFrame:
    """Ingest, clean and merge into Silver, rebuild Gold, then run the data tests.

    Stages run in a fixed order and every table is replaced in full or merged
    idempotently, so re-running a night changes nothing. With ``strict`` a
    failing data test raises ``GoldTestFailure`` after the run report is
    written; otherwise the report's ``run_ok`` is false.
    """
    run_start_at = as_utc(run_start_at)
    run_date = run_start_at.astimezone(dt.timezone.utc).date()
    control = spark.read.schema(CONTROL_SCHEMA).parquet(layout.control)
    ingest_tables(spark, control, sources, layout.bronze, layout.state, run_start_at,
                  control_path=layout.control)
    land_feeds(spark, layout, run_date)
    lh = _BronzeLakehouse(spark, layout, run_date)
    counts = build_silver_snapshots(lh, layout.silver, parse_new_lines(spark, layout, run_date))
    merge_change_batches(spark, layout, run_date)
    log_rule_counts(spark, counts, f"{layout.state}/dq_log", run_date)
    tables = build_gold(spark, layout, run_date)
    results = materialize(gold_test_results(tables["fact_sales"], tables["fact_web_sessions"], tables["dim_customer"],
                                            tables["dim_product"], tables["dim_date"]))
    run_ok = results.where(~F.col("passed")).isEmpty()
    sizes = []
    for name in WRITTEN_TABLES:
        if name == "dq_rule_log":
            n = read_rule_log(spark, f"{layout.state}/dq_log").where(F.col("run_date") == run_date.isoformat()).count()
        elif name in GOLD_TABLES:
            n = tables[name].count()
        else:
            n = read_silver(spark, layout, name).count()
        sizes.append((name, n, run_ok))
    report = spark.createDataFrame(sizes, "table_name string, rows bigint, run_ok boolean")
    report = write_table(report.coalesce(1), f"{layout.state}/runs/run_date={run_date.isoformat()}")
    if strict:
        require_passing(results)
    return report
