"""Approximate queries against exact computations over the same rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.functions.parse import utc_date
from ledgerline.jobs import reporting
from ledgerline.jobs.lakehouse import Lakehouse
from ledgerline.plans.reports import is_sale


def within(estimate, exact, tolerance):
    return abs(estimate - exact) <= tolerance * max(exact, 1)


def test_distinct_counts_within_error(spark, sf001):
    lh = Lakehouse(spark, sf001)
    exact = {
        r.event_date: (r.sessions, r.customers)
        for r in lh.silver_web_events.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(F.count_distinct("session_id").alias("sessions"), F.count_distinct("customer_id").alias("customers"))
        .collect()
    }
    approx = {r.event_date: (r.sessions, r.customers) for r in reporting.approx_daily_sessions(spark, sf001).collect()}
    assert set(approx) == set(exact)
    misses = sum(not (within(a[0], e[0], 0.05) and within(a[1], e[1], 0.05)) for d, e in exact.items() for a in [approx[d]])
    assert misses <= len(exact) / 20
    assert all(within(approx[d][0], e[0], 0.10) and within(approx[d][1], e[1], 0.10) for d, e in exact.items())

    months = {r.year_month: r.customers for r in lh.fact_sales.where(is_sale())
              .groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"))
              .agg(F.count_distinct("customer_id").alias("customers")).collect()}
    approx_months = {r.year_month: r.customers for r in reporting.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert set(approx_months) == set(months)
    assert all(within(approx_months[m], n, 0.10) for m, n in months.items())


def test_quantiles_are_actual_values_within_rank_bound(spark, sf001):
    orders = Lakehouse(spark, sf001).silver_orders.where(F.col("order_amount").isNotNull())
    ranked = orders.select(
        "status", "order_amount",
        F.rank().over(Window.partitionBy("status").orderBy("order_amount")).alias("lo"),
        F.count(F.lit(1)).over(Window.partitionBy("status").orderBy("order_amount")).alias("hi"),
        F.count(F.lit(1)).over(Window.partitionBy("status")).alias("n"),
    ).distinct().collect()
    by_value = {(r.status, r.order_amount): (r.lo, r.hi, r.n) for r in ranked}
    for r in reporting.approx_order_amount_quantiles(spark, sf001).collect():
        lo, hi, n = by_value[(r.status, r.order_amount)]
        target = r.q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_are_exact_above_threshold(spark, sf001):
    views = Lakehouse(spark, sf001).silver_web_events.where(
        (F.col("event_type") == "product_view") & F.col("product_id").isNotNull())
    total = views.count()
    exact = {r.product_id: r["count"] for r in views.groupBy("product_id").count().collect()}
    got = {r.product_id: r.views for r in reporting.approx_top_viewed_products(spark, sf001).collect()}
    assert {p for p, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.005 * total and abs(v - exact[p]) <= 0.001 * total for p, v in got.items())
