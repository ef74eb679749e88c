"""Approximate aggregates for very large histories: sketches instead of exact distinct sets.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
the Greenwald-Khanna summary (``percentile_approx``); both merge partial
sketches map-side, so no task ever holds a whole group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import utc_date
from ledgerline.plans.reports import is_sale

# Relative standard deviation of the distinct-count sketches: 5% error is 2.5 deviations.
DISTINCT_RSD = 0.02
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    monthly = sales.where(is_sale()).groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
    return monthly.agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))


def approx_order_amount_quantiles(orders: DataFrame, quantiles=QUANTILES,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and upper percentiles of order amount per status; each value is an actual amount."""
    amounts = orders.where(F.col("order_amount").isNotNull())
    sketch = amounts.groupBy("status").agg(
        F.percentile_approx("order_amount", list(quantiles), accuracy).alias("_values")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    pairs = sketch.select("status", F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("v"))).alias("p"))
    return pairs.select("status", F.col("p.q").cast("double").alias("q"),
                        F.col("p.v").cast("decimal(12,2)").alias("order_amount"))


def approx_top_viewed_products(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all product views.

    The per-product counts are exact: a product key space is small, so the
    aggregation combines map-side to one row per product and partition, which
    is already cheaper than maintaining a frequency sketch.
    """
    views = events.where((F.col("event_type") == "product_view") & F.col("product_id").isNotNull())
    counts = views.groupBy("product_id").agg(F.count(F.lit(1)).alias("views"))
    total = views.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("views") >= F.lit(min_share) * total)


def approx_daily_sessions(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    timed = events.where(F.col("event_ts").isNotNull())
    return timed.groupBy(utc_date("event_ts").alias("event_date")).agg(
        F.approx_count_distinct("session_id", rsd).alias("sessions"),
        F.approx_count_distinct("customer_id", rsd).alias("customers"),
    )
