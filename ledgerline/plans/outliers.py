"""Days whose revenue is far from what the weeks before let expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.plans.reports import MONEY, is_sale

HISTORY_DAYS, FACTOR = 28, 5


def _median(values: Column, count: int) -> Column:
    """Exact median of an array of ``count`` decimals; NULL for a shorter one."""
    ordered = F.array_sort(values)
    return (F.get(ordered, F.lit((count - 1) // 2)) + F.get(ordered, F.lit(count // 2))) * F.lit("0.5").cast("decimal(2,1)")


def revenue_outliers(sales: DataFrame, factor: float = FACTOR, days: int = HISTORY_DAYS) -> DataFrame:
    """``order_date, gross_revenue, median_revenue, spread`` of each day beyond ``factor`` times the usual spread.

    A day is compared with the ``days`` calendar days before it, days without a
    sale included: their median, and the median distance from it, which a few
    odd days can't move.
    """
    sold = sales.where(is_sale() & F.col("order_date").isNotNull())
    daily = sold.groupBy("order_date").agg(F.sum("gross_revenue").cast(MONEY).alias("gross_revenue"))
    calendar = daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first IS NOT NULL")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    # one row per calendar day from here on, so a single task has little to do
    recent = Window.orderBy("order_date").rowsBetween(-days, -1)
    filled = calendar.join(daily, "order_date", "left").select(
        "order_date", F.coalesce("gross_revenue", F.lit(0).cast(MONEY)).alias("gross_revenue"))
    known = filled.withColumn("_recent", F.collect_list("gross_revenue").over(recent)).where(F.size("_recent") == days)
    usual = known.withColumn("median_revenue", _median(F.col("_recent"), days).cast("decimal(34,3)"))
    distances = F.transform("_recent", lambda v: F.abs(v - F.col("median_revenue")).cast("decimal(34,3)"))
    spread = usual.withColumn("spread", _median(distances, days).cast("decimal(35,4)"))
    far = F.abs(F.col("gross_revenue") - F.col("median_revenue")) > F.col("spread") * F.lit(str(factor)).cast("decimal(12,4)")
    return spread.where(far).select("order_date", "gross_revenue", "median_revenue", "spread")
