"""The Spark plans against independent DuckDB statements over the same raw tables."""

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from ledgerline.jobs import quality, reporting
from ledgerline.plans import duckdb_sql
from ledgerline.sources.raw import RAW_TABLES

CASES = {
    "revenue_summary": (reporting.revenue_summary, duckdb_sql.REVENUE_SUMMARY_SQL),
    "revenue_by_month": (reporting.revenue_by_month, duckdb_sql.REVENUE_BY_MONTH_SQL),
    "revenue_by_city": (reporting.revenue_by_city, duckdb_sql.REVENUE_BY_CITY_SQL),
    "new_vs_returning": (reporting.new_vs_returning, duckdb_sql.NEW_VS_RETURNING_SQL),
    "cohort_revenue": (reporting.cohort_revenue, duckdb_sql.COHORT_REVENUE_SQL),
    "orders_by_status": (reporting.orders_by_status, duckdb_sql.ORDERS_BY_STATUS_SQL),
    "customers_by_city": (reporting.customers_by_city, duckdb_sql.CUSTOMERS_BY_CITY_SQL),
    "marketing_summary": (reporting.marketing_summary, duckdb_sql.MARKETING_SUMMARY_SQL),
    "payment_method_mix": (reporting.payment_method_mix, duckdb_sql.PAYMENT_METHOD_MIX_SQL),
    "reconcile_payments": (quality.reconcile_payments, duckdb_sql.RECONCILE_PAYMENTS_SQL),
    "silver_customers": (reporting.silver_customers, duckdb_sql.SILVER_CUSTOMERS_SQL),
    "silver_products": (reporting.silver_products, duckdb_sql.SILVER_PRODUCTS_SQL),
    "silver_orders": (reporting.silver_orders, duckdb_sql.SILVER_ORDERS_SQL),
    "silver_payments": (reporting.silver_payments, duckdb_sql.SILVER_PAYMENTS_SQL),
    "silver_order_items": (reporting.silver_order_items, duckdb_sql.SILVER_ORDER_ITEMS_SQL),
    "silver_marketing_spend": (reporting.silver_marketing_spend, duckdb_sql.SILVER_MARKETING_SPEND_SQL),
    "stg_orders": (reporting.stg_orders, duckdb_sql.STG_ORDERS_SQL),
    "stg_payments": (reporting.stg_payments, duckdb_sql.STG_PAYMENTS_SQL),
    "stg_order_items": (reporting.stg_order_items, duckdb_sql.STG_ORDER_ITEMS_SQL),
    "dim_customer": (reporting.dim_customer, duckdb_sql.DIM_CUSTOMER_SQL),
    "fact_sales": (reporting.fact_sales, duckdb_sql.FACT_SALES_SQL),
    "customer_value": (reporting.customer_value, duckdb_sql.CUSTOMER_VALUE_SQL),
    "silver_supplier_prices": (reporting.silver_supplier_prices, duckdb_sql.SILVER_SUPPLIER_PRICES_SQL),
    "stg_supplier_prices": (reporting.stg_supplier_prices, duckdb_sql.STG_SUPPLIER_PRICES_SQL),
    "dim_product": (reporting.dim_product, duckdb_sql.DIM_PRODUCT_SQL),
    "revenue_by_category": (reporting.revenue_by_category, duckdb_sql.REVENUE_BY_CATEGORY_SQL),
    "top_products": (reporting.top_products, duckdb_sql.TOP_PRODUCTS_SQL),
    "category_margin": (reporting.category_margin, duckdb_sql.CATEGORY_MARGIN_SQL),
    "unreconciled_orders": (quality.unreconciled_orders, duckdb_sql.UNRECONCILED_ORDERS_SQL),
    "layer_counts": (quality.layer_counts, duckdb_sql.LAYER_COUNTS_SQL),
    "check_accepted_values": (quality.check_accepted_values, duckdb_sql.CHECK_ACCEPTED_VALUES_SQL),
    "check_condition": (quality.check_condition, duckdb_sql.CHECK_CONDITION_SQL),
    "check_unique": (quality.check_unique, duckdb_sql.CHECK_UNIQUE_SQL),
    "count_defects": (quality.count_defects, duckdb_sql.COUNT_DEFECTS_SQL),
    "profile_duplicates": (quality.profile_duplicates, duckdb_sql.PROFILE_DUPLICATES_SQL),
    "value_frequencies": (quality.value_frequencies, duckdb_sql.VALUE_FREQUENCIES_SQL),
    "batch_row_counts": (quality.batch_row_counts, duckdb_sql.BATCH_ROW_COUNTS_SQL),
    "distinct_values": (quality.distinct_values, duckdb_sql.DISTINCT_VALUES_SQL),
    "silver_web_events": (reporting.silver_web_events, duckdb_sql.SILVER_WEB_EVENTS_SQL),
    "web_events_quarantine": (reporting.web_events_quarantine, duckdb_sql.WEB_EVENTS_QUARANTINE_SQL),
    "fact_web_sessions": (reporting.fact_web_sessions, duckdb_sql.FACT_WEB_SESSIONS_SQL),
    "events_by_type": (reporting.events_by_type, duckdb_sql.EVENTS_BY_TYPE_SQL),
    "funnel_by_day": (reporting.funnel_by_day, duckdb_sql.FUNNEL_BY_DAY_SQL),
    "funnel_by_device": (reporting.funnel_by_device, duckdb_sql.FUNNEL_BY_DEVICE_SQL),
    "funnel_by_source": (reporting.funnel_by_source, duckdb_sql.FUNNEL_BY_SOURCE_SQL),
    "conversion_funnel": (reporting.conversion_funnel, duckdb_sql.CONVERSION_FUNNEL_SQL),
    "late_event_profile": (quality.late_event_profile, duckdb_sql.LATE_EVENT_PROFILE_SQL),
    "order_value_by_month": (reporting.order_value_by_month, duckdb_sql.ORDER_VALUE_BY_MONTH_SQL),
    "fulfilment_lead_times": (reporting.fulfilment_lead_times, duckdb_sql.FULFILMENT_LEAD_TIMES_SQL),
    "repeat_purchase_by_cohort": (reporting.repeat_purchase_by_cohort, duckdb_sql.REPEAT_PURCHASE_BY_COHORT_SQL),
}


def _value(v):
    if isinstance(v, dt.datetime):
        return (v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).quantize(Decimal("0.01"))
    return v


def _rows(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(sf001, name + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, duck, sf001, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    expected = duck.execute(sql).fetchall()
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert _rows(got) == _rows(expected)
