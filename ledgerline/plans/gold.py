"""Gold: staging views, the three dimensions and the two facts of the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import utc_date
from ledgerline.operators.dedup import asc, desc, pick_one
from ledgerline.operators.joins import keep_known

CALENDAR_START = dt.date(2024, 1, 1)


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_name", "email", "city", "signup_date", "is_test")


def stg_products(products: DataFrame) -> DataFrame:
    return products.select("product_id", "product_name", "category", "unit_price")


def stg_marketing_spend(spend: DataFrame) -> DataFrame:
    return spend.select("spend_date", "campaign", "channel", "clicks", "spend_amount")


def staging_views(customers: DataFrame, products: DataFrame, orders: DataFrame, order_items: DataFrame,
                  payments: DataFrame, prices: DataFrame, spend: DataFrame) -> dict[str, DataFrame]:
    """The staging layer over the Silver tables, by name; all lazy, nothing is written."""
    return {
        "stg_customers": stg_customers(customers),
        "stg_products": stg_products(products),
        "stg_orders": stg_orders(orders, customers),
        "stg_order_items": stg_order_items(order_items),
        "stg_payments": stg_payments(payments),
        "stg_supplier_prices": stg_supplier_prices(prices),
        "stg_marketing_spend": stg_marketing_spend(spend),
    }


def stg_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of known customers that are not test accounts; every status stays."""
    real = customers.where(F.col("is_test") == F.lit(False)).select("customer_id")
    kept = keep_known(orders, real, "customer_id")
    return kept.select("order_id", "customer_id", "order_date", "status", "order_amount")


def stg_payments(payments: DataFrame) -> DataFrame:
    """First payment per order (gateway retries removed): earliest paid_at, then lowest id."""
    first = pick_one(payments, ["order_id"], [asc("paid_at"), asc("payment_id")])
    return first.select("payment_id", "order_id", "amount", "method", "paid_at")


DOUBLE_SUBMIT_KEY = ["order_id", "product_id", "quantity", "item_price", "created_at"]


def stg_order_items(order_items: DataFrame) -> DataFrame:
    """Order lines without double submits: the lowest line id per identical line.

    The five compared columns are all the line has besides its id, so the
    winner is just the group with its minimum id, a hash aggregation.
    """
    lines = order_items.groupBy(*DOUBLE_SUBMIT_KEY).agg(F.min("order_item_id").alias("order_item_id"))
    return lines.select("order_item_id", *DOUBLE_SUBMIT_KEY)


def stg_supplier_prices(prices: DataFrame) -> DataFrame:
    """Current supplier cost: the row with the latest effective date, NULL dates after real ones."""
    current = pick_one(
        prices,
        ["product_id"],
        [desc("effective_date"), asc("supplier_name"), asc("supplier_cost"), asc("ingest_date")],
    )
    return current.select("product_id", "supplier_name", "supplier_cost", "effective_date")


def first_order_dates(orders: DataFrame) -> DataFrame:
    """Earliest order date per customer over every status, aggregated before any join."""
    return orders.groupBy("customer_id").agg(F.min("order_date").alias("first_order_date"))


def dim_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Real customers with their signup cohort month and first order date."""
    real = customers.where(F.col("is_test") == F.lit(False))
    joined = real.join(first_order_dates(orders), "customer_id", "left")
    return joined.select(
        "customer_id",
        "customer_name",
        "city",
        "signup_date",
        F.trunc("signup_date", "month").alias("signup_cohort"),
        "first_order_date",
    )


def dim_product(products: DataFrame, current_prices: DataFrame) -> DataFrame:
    """Products with their current supplier cost and unit margin (NULL without a cost)."""
    joined = products.join(current_prices.select("product_id", "supplier_cost"), "product_id", "left")
    return joined.select(
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "supplier_cost",
        (F.col("unit_price") - F.col("supplier_cost")).alias("unit_margin"),
    )


def calendar_end(run_date: dt.date) -> dt.date:
    """Default last calendar day: 31 December of the year after the run."""
    return dt.date(run_date.year + 1, 12, 31)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date | None = None,
             run_date: dt.date | None = None) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; Sunday is day 1 of the week."""
    if end is None:
        if run_date is None:
            raise ValueError("dim_date needs an end date or a run date")
        end = calendar_end(run_date)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
    d = F.col("date_day")
    return days.select(
        d,
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEE").alias("weekday_name"),
    )


def fact_sales(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per deduplicated line of a real order, with exact gross revenue; all statuses kept."""
    joined = order_items.join(orders.select("order_id", "customer_id", "order_date", "status"), "order_id")
    return joined.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "quantity",
        "item_price",
        (F.col("quantity") * F.col("item_price")).alias("gross_revenue"),
        "status",
    )


FUNNEL_FLAGS = ["reached_product_view", "reached_add_to_cart", "reached_checkout", "reached_purchase"]
SESSION_COLUMNS = ["session_id", "session_start", "session_date", "customer_id", "device", "events", *FUNNEL_FLAGS]


def _reached(stage: str):
    return F.max(F.when(F.col("event_type") == stage, 1).otherwise(0)).alias(f"reached_{stage}")


def session_rollup(events: DataFrame) -> DataFrame:
    """Per session: start, customer, device, traffic source, event count and stage flags.

    One aggregation with map-side combining; flags do not depend on event order.
    """
    rolled = events.groupBy("session_id").agg(
        F.min("event_ts").alias("session_start"),
        F.max("customer_id").alias("customer_id"),
        F.max("device").alias("device"),
        F.max("utm_source").alias("utm_source"),
        F.count(F.lit(1)).alias("events"),
        *[_reached(stage) for stage in ("product_view", "add_to_cart", "checkout", "purchase")],
    )
    return rolled.withColumn("session_date", utc_date("session_start"))


def fact_web_sessions(events: DataFrame) -> DataFrame:
    """One row per session; a late event counts by its event time, a session by its first day."""
    return session_rollup(events).select(*SESSION_COLUMNS)
