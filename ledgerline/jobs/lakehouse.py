"""The lakehouse's layers built lazily from one raw root.

Each property is a DataFrame plan, built once per ``Lakehouse`` and shared by
the jobs, so a report composes Silver and Gold without materialising them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import gold, silver
from ledgerline.sources.raw import CONTROL_TABLE, read_raw


class Lakehouse:
    def __init__(self, spark: SparkSession, root: str, run_date: dt.date | None = None):
        self.spark = spark
        self.root = root
        self.run_date = run_date

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name)

    @cached_property
    def clickstream(self) -> DataFrame:
        """Raw clickstream lines."""
        return self.raw("raw_clickstream")

    @cached_property
    def control(self) -> DataFrame:
        return self.raw(CONTROL_TABLE)

    # Silver
    @cached_property
    def customers_cleaned(self):
        return silver.clean_customers(self.raw("raw_customers"), self.run_date)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return self.customers_cleaned.table

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.raw("raw_products"), self.run_date)

    @cached_property
    def supplier_prices_cleaned(self):
        return silver.clean_supplier_prices(self.raw("raw_supplier_prices"), self.silver_products, self.run_date)

    @cached_property
    def silver_supplier_prices(self) -> DataFrame:
        return self.supplier_prices_cleaned.table

    @cached_property
    def marketing_cleaned(self):
        return silver.clean_marketing_spend(self.raw("raw_marketing_spend"), self.run_date)

    @cached_property
    def silver_marketing_spend(self) -> DataFrame:
        return self.marketing_cleaned.table

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.silver_orders(self.raw("raw_orders"), self.run_date)

    @cached_property
    def silver_payments(self) -> DataFrame:
        return silver.silver_payments(self.raw("raw_payments"), self.run_date)

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return silver.silver_order_items(self.raw("raw_order_items"), self.run_date)

    @cached_property
    def web_events_cleaned(self):
        return silver.clean_web_events(self.clickstream, self.silver_products, self.run_date)

    @cached_property
    def silver_web_events(self) -> DataFrame:
        return silver.silver_web_events(self.clickstream, self.silver_products, self.run_date)

    @cached_property
    def quarantine_cleaned(self):
        return silver.clean_quarantine(self.clickstream, self.run_date)

    @cached_property
    def web_events_quarantine(self) -> DataFrame:
        return self.quarantine_cleaned.table

    # Staging
    @cached_property
    def stg_orders(self) -> DataFrame:
        return gold.stg_orders(self.silver_orders, self.silver_customers)

    @cached_property
    def stg_payments(self) -> DataFrame:
        return gold.stg_payments(self.silver_payments)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return gold.stg_order_items(self.silver_order_items)

    @cached_property
    def stg_supplier_prices(self) -> DataFrame:
        return gold.stg_supplier_prices(self.silver_supplier_prices)

    # Gold
    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.silver_customers, self.stg_orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.silver_products, self.stg_supplier_prices)

    @cached_property
    def dim_date(self) -> DataFrame:
        """The calendar for the run date; without one, for the newest order batch."""
        run_date = self.run_date or self.raw("raw_orders").agg(F.max("ingest_date")).first()[0]
        return gold.dim_date(self.spark, run_date=run_date or gold.CALENDAR_START)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.stg_order_items, self.stg_orders)

    @cached_property
    def session_rollup(self) -> DataFrame:
        return gold.session_rollup(self.silver_web_events)

    @cached_property
    def fact_web_sessions(self) -> DataFrame:
        return self.session_rollup.select(*gold.SESSION_COLUMNS)
