"""Change batches applied to a current table as their files land.

Each micro-batch is merged with the same idempotent rules as the nightly job
(latest version, replace only when strictly newer, or insert if absent), so
a batch replayed after a restart changes nothing: the sink is exactly-once in
effect although ``foreachBatch`` itself is at-least-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.plans import gold, silver
from ledgerline.sources.dated import with_partition_column
from ledgerline.sources.current import BatchMerge, CurrentTable, merge_into

def read_landing_stream(spark: SparkSession, landing_root: str, schema: T.StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """New files of a landing root of ``ingest_date=`` folders, oldest first."""
    reader = spark.readStream.schema(with_partition_column(schema)).option("basePath", landing_root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_root)


def start_upserts(spark: SparkSession, landing_root: str, schema: T.StructType, target: CurrentTable,
                  checkpoint: str, merge: BatchMerge, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Merge every arriving micro-batch into the key ranges of ``target`` that it touches."""

    def apply(batch: DataFrame, _epoch: int) -> None:
        merge_into(spark, target, batch, merge)

    writer = read_landing_stream(spark, landing_root, schema, max_files_per_trigger).writeStream
    writer = writer.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_order_upserts(spark: SparkSession, landing_root: str, schema: T.StructType, target_path: str,
                        checkpoint: str, **options) -> StreamingQuery:
    target = CurrentTable(target_path, "order_id")
    return start_upserts(spark, landing_root, schema, target, checkpoint, silver.apply_order_batch, **options)


def start_payment_upserts(spark: SparkSession, landing_root: str, schema: T.StructType, target_path: str,
                          checkpoint: str, **options) -> StreamingQuery:
    target = CurrentTable(target_path, "payment_id")
    return start_upserts(spark, landing_root, schema, target, checkpoint, silver.apply_payment_batch, **options)


def start_order_item_inserts(spark: SparkSession, landing_root: str, schema: T.StructType, target_path: str,
                             checkpoint: str, **options) -> StreamingQuery:
    """Insert unseen line ids; a stored line never changes."""
    target = CurrentTable(target_path, "order_item_id")
    return start_upserts(spark, landing_root, schema, target, checkpoint, silver.apply_order_item_batch, **options)


def current_fact_sales(orders: DataFrame, order_items: DataFrame, customers: DataFrame) -> DataFrame:
    """The sales fact over the tables that the order and order-line streams keep current.

    It is derived on reading, so it always holds each order's newest version,
    a line whose order landed after it, and only the lowest id of double
    submits, whichever stream is ahead.
    """
    return gold.fact_sales(gold.stg_order_items(order_items), gold.stg_orders(orders, customers))
