"""The raw (Bronze) layer: one Parquet dataset per source, stamped with ``ingest_date``.

A raw table is stored at ``<root>/<name>.parquet``, either as one file holding
an ``ingest_date`` column or as a folder of ``ingest_date=YYYY-MM-DD``
partitions; Spark reads both the same way, and filters on ``ingest_date``
prune partitions in the second layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "raw_customers",
    "raw_products",
    "raw_orders",
    "raw_order_items",
    "raw_payments",
    "raw_supplier_prices",
    "raw_marketing_spend",
    "raw_clickstream",
)
CONTROL_TABLE = "etl_control"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
