"""Jobs for the Silver and Gold tables and the reports, each ``(spark, root) -> DataFrame``.

Reports take the dashboard's slicers as further arguments: an inclusive date
range (or ``through``, its end) and product categories; all rows by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import norm
from ledgerline.jobs.lakehouse import Lakehouse
from ledgerline.operators.linked import linked_groups
from ledgerline.plans import approx, history, journeys, outliers, reports


def silver_customers(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return Lakehouse(spark, root, run_date).silver_customers


def silver_products(spark: SparkSession, root: str, run_date=None) -> DataFrame:
    return Lakehouse(spark, root, run_date).silver_products


def silver_supplier_prices(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).silver_supplier_prices


def silver_marketing_spend(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).silver_marketing_spend


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders after every change batch, as merging them night by night would leave them."""
    return Lakehouse(spark, root).silver_orders


def silver_payments(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).silver_payments


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).silver_order_items


def silver_web_events(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).silver_web_events


def web_events_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).web_events_quarantine


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).stg_orders


def stg_payments(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).stg_payments


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).stg_order_items


def stg_supplier_prices(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).stg_supplier_prices


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).dim_customer


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).dim_product


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).fact_sales


def fact_web_sessions(spark: SparkSession, root: str) -> DataFrame:
    return Lakehouse(spark, root).fact_web_sessions


def revenue_summary(spark: SparkSession, root: str, through=None) -> DataFrame:
    return reports.revenue_summary(Lakehouse(spark, root).fact_sales, through)


def revenue_by_month(spark: SparkSession, root: str, from_date=None, to_date=None, categories=None) -> DataFrame:
    lh = Lakehouse(spark, root)
    return reports.revenue_by_month(lh.fact_sales, lh.dim_product, from_date, to_date, categories)


def revenue_by_category(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    lh = Lakehouse(spark, root)
    return reports.revenue_by_category(lh.fact_sales, lh.dim_product, from_date, to_date)


def top_products(spark: SparkSession, root: str, n: int = 10, from_date=None, to_date=None, categories=None) -> DataFrame:
    lh = Lakehouse(spark, root)
    return reports.top_products(lh.fact_sales, lh.dim_product, n, from_date, to_date, categories)


def revenue_by_city(spark: SparkSession, root: str, from_date=None, to_date=None, categories=None) -> DataFrame:
    lh = Lakehouse(spark, root)
    return reports.revenue_by_city(lh.fact_sales, lh.dim_customer, lh.dim_product, from_date, to_date, categories)


def new_vs_returning(spark: SparkSession, root: str, from_date=None, to_date=None, categories=None) -> DataFrame:
    lh = Lakehouse(spark, root)
    return reports.new_vs_returning(lh.fact_sales, lh.dim_customer, lh.dim_product, from_date, to_date, categories)


def cohort_revenue(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return reports.cohort_revenue(lh.fact_sales, lh.dim_customer)


def category_margin(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return reports.category_margin(lh.fact_sales, lh.dim_product)


def orders_by_status(spark: SparkSession, root: str, through=None) -> DataFrame:
    return reports.orders_by_status(Lakehouse(spark, root).stg_orders, through)


def customers_by_city(spark: SparkSession, root: str) -> DataFrame:
    return reports.customers_by_city(Lakehouse(spark, root).silver_customers)


def marketing_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.marketing_summary(Lakehouse(spark, root).silver_marketing_spend)


def events_by_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.events_by_type(Lakehouse(spark, root).silver_web_events)


def conversion_funnel(spark: SparkSession, root: str, from_date=None, to_date=None) -> DataFrame:
    return reports.conversion_funnel(Lakehouse(spark, root).fact_web_sessions, from_date, to_date)


def funnel_by_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.funnel_by_day(Lakehouse(spark, root).fact_web_sessions)


def funnel_by_device(spark: SparkSession, root: str) -> DataFrame:
    return reports.funnel_by_device(Lakehouse(spark, root).fact_web_sessions)


def funnel_by_source(spark: SparkSession, root: str) -> DataFrame:
    return reports.funnel_by_source(Lakehouse(spark, root).session_rollup)


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_method_mix(Lakehouse(spark, root).stg_payments)


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_by_month(Lakehouse(spark, root).fact_sales)


def approx_order_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_amount_quantiles(Lakehouse(spark, root).silver_orders)


def approx_top_viewed_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_viewed_products(Lakehouse(spark, root).silver_web_events)


def approx_daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_sessions(Lakehouse(spark, root).silver_web_events)


def revenue_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Revenue credited to the traffic source of the session that placed each order."""
    lh = Lakehouse(spark, root)
    return reports.revenue_by_source(lh.fact_sales, lh.silver_web_events, lh.session_rollup)


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime value of every real customer."""
    lh = Lakehouse(spark, root)
    return reports.customer_value(lh.fact_sales, lh.dim_customer)


def order_value_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Average order value and its parts per month."""
    return reports.order_value_by_month(Lakehouse(spark, root).fact_sales)


def fulfilment_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Days to ship and to deliver real orders, from their change history."""
    lh = Lakehouse(spark, root)
    return reports.fulfilment_lead_times(lh.raw("raw_orders"), lh.stg_orders)


def repeat_purchase_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each signup cohort buy again."""
    lh = Lakehouse(spark, root)
    return reports.repeat_purchase_by_cohort(reports.customer_value(lh.fact_sales, lh.dim_customer))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer versions with the dates between which each was valid."""
    return history.customer_history(Lakehouse(spark, root).raw("raw_customers"))


def fact_sales_margin(spark: SparkSession, root: str) -> DataFrame:
    """Margin of every sold line at the supplier cost of its order date."""
    lh = Lakehouse(spark, root)
    return history.fact_sales_margin(lh.fact_sales, lh.silver_supplier_prices)


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each month's revenue changed after it was first reported."""
    lh = Lakehouse(spark, root)
    return history.revenue_restatements(lh.raw("raw_orders"), lh.raw("raw_order_items"), lh.silver_customers)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Product pairs sharing orders, for bundles and recommendations."""
    return reports.products_bought_together(Lakehouse(spark, root).fact_sales)


def marketing_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """What each marketing channel cost and brought in, per month."""
    lh = Lakehouse(spark, root)
    return reports.marketing_efficiency(lh.silver_marketing_spend, lh.raw("channel_sources"), lh.fact_sales,
                                        lh.silver_web_events, lh.session_rollup)


def shared_credit(spark: SparkSession, root: str) -> DataFrame:
    """Every order's revenue shared among the customer's web sessions of the 30 days before it."""
    lh = Lakehouse(spark, root)
    return journeys.shared_credit(lh.fact_sales, lh.silver_orders, lh.fact_web_sessions)


def funnel_in_order(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that pass the buying stages in order, and how long each step takes."""
    return journeys.funnel_in_order(Lakehouse(spark, root).silver_web_events)


def revenue_outliers(spark: SparkSession, root: str, factor: float = outliers.FACTOR) -> DataFrame:
    """Days whose revenue is far from that of the four weeks before."""
    return outliers.revenue_outliers(Lakehouse(spark, root).fact_sales, factor)


def duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that probably belong to one person: the same e-mail, or the same name in the same city."""
    real = Lakehouse(spark, root).silver_customers.where(~F.col("is_test"))
    named = real.select("customer_id", "email", norm("customer_name").alias("name"), "city")
    email = F.when(F.col("email") != "", F.struct(F.col("email").alias("text"), F.lit("").alias("city")))
    name = F.when((F.col("name") != "") & (F.col("city") != ""), F.struct(F.col("name").alias("text"), "city"))
    values = named.select("customer_id", F.posexplode(F.array(email, name)).alias("kind", "text")).select(
        "customer_id", F.when(F.col("text").isNotNull(), F.struct("kind", "text")).alias("value"))
    groups = linked_groups(values, "customer_id", "value")
    sizes = groups.groupBy("group").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "group").select("customer_id", F.col("group").alias("person_id"), "accounts")
