"""Data-quality, audit and profiling jobs, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.parse import extract_decimal, extract_integer, parse_date
from ledgerline.functions.text import strip_outer_whitespace
from ledgerline.functions.vocab import (
    CATEGORIES, CATEGORY_MAP, CHANNEL_MAP, CHANNELS, CITIES, CITY_MAP, METHOD_MAP, METHODS, QA_EMAIL_SUFFIX, STATUS_MAP, STATUSES,
)
from ledgerline.jobs.lakehouse import Lakehouse
from ledgerline.operators import profile, quality
from ledgerline.operators.differences import table_differences
from ledgerline.operators.keys import identifying_columns as smallest_keys
from ledgerline.operators.spelling import suggest_spellings as suggest
from ledgerline.plans import gold, silver
from ledgerline.plans.silver import latest_snapshot, parse_clickstream
from ledgerline.sources.raw import CONTROL_TABLE, RAW_TABLES
from ledgerline.sources.storage import work_dir


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    newest_customers = latest_snapshot(lh.raw("raw_customers"))
    return quality.union_all([
        quality.check_unique(lh.raw("raw_orders"), "order_id", "raw_orders", "order_id"),
        quality.check_unique(lh.raw("raw_payments"), "payment_id", "raw_payments", "payment_id"),
        quality.check_unique(lh.raw("raw_order_items"), "order_item_id", "raw_order_items", "order_item_id"),
        quality.check_unique(newest_customers, "customer_id", "raw_customers", "customer_id"),
        quality.check_unique(newest_customers, F.lower(strip_outer_whitespace("email")), "raw_customers", "email"),
    ])


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return quality.union_all([
        quality.check_not_null(lh.silver_web_events, "silver_web_events", ["session_id", "event_ts", "event_type"]),
        quality.check_not_null(lh.silver_supplier_prices, "silver_supplier_prices", ["supplier_cost", "effective_date"]),
        quality.check_not_null(lh.silver_marketing_spend, "silver_marketing_spend", ["clicks", "channel", "spend_date"]),
    ])


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return quality.union_all([
        quality.check_relationship(lh.silver_orders, "customer_id", lh.silver_customers, "customer_id",
                                   "silver_orders.customer_id", "silver_customers.customer_id"),
        quality.check_relationship(lh.silver_order_items, "order_id", lh.silver_orders, "order_id",
                                   "silver_order_items.order_id", "silver_orders.order_id"),
        quality.check_relationship(lh.silver_order_items, "product_id", lh.silver_products, "product_id",
                                   "silver_order_items.product_id", "silver_products.product_id"),
        quality.check_relationship(lh.silver_payments, "order_id", lh.silver_orders, "order_id",
                                   "silver_payments.order_id", "silver_orders.order_id"),
    ])


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return quality.union_all([
        quality.check_accepted_values(lh.raw("raw_orders"), "status", STATUSES, "raw_orders"),
        quality.check_accepted_values(lh.raw("raw_payments"), "method", METHODS, "raw_payments"),
        quality.check_accepted_values(lh.raw("raw_customers"), "city", CITIES, "raw_customers"),
        quality.check_accepted_values(lh.raw("raw_products"), "category", CATEGORIES, "raw_products"),
        quality.check_accepted_values(lh.raw("raw_marketing_spend"), "channel", CHANNELS, "raw_marketing_spend"),
    ])


def check_condition(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    c = F.col
    return quality.union_all([
        quality.check_condition(lh.raw("raw_products"), "raw_products", {"unit_price >= 0": c("unit_price") >= 0}),
        quality.check_condition(lh.raw("raw_order_items"), "raw_order_items",
                                {"quantity > 0": c("quantity") > 0, "item_price >= 0": c("item_price") >= 0}),
        quality.check_condition(lh.raw("raw_payments"), "raw_payments", {"amount >= 0": c("amount") >= 0}),
        quality.check_condition(lh.raw("raw_orders"), "raw_orders",
                                {"updated_at >= created_at": c("updated_at") >= c("created_at")}),
    ])


def gold_test_results(sales: DataFrame, sessions: DataFrame, customers: DataFrame, products: DataFrame,
                      dates: DataFrame) -> DataFrame:
    """The star schema's declared tests, one row each with its failure count.

    The row-level and relationship tests of the sales fact share one pass: the
    fact is left-joined to each dimension (unique keys, so no row repeats) and
    every failure kind is a conditional count of the same aggregation.
    """
    def key(df: DataFrame, column: str, flag: str) -> DataFrame:
        return df.select(F.col(column).alias(f"_{flag}"), F.lit(True).alias(flag)).distinct()

    looked_up = (
        sales.join(key(customers, "customer_id", "_c"), F.col("customer_id") == F.col("__c"), "left")
        .join(key(products, "product_id", "_p"), F.col("product_id") == F.col("__p"), "left")
        .join(key(dates, "date_day", "_d"), F.col("order_date") == F.col("__d"), "left")
    )
    row_tests = {
        "fact_sales_order_item_id_not_null": F.col("order_item_id").isNull(),
        "fact_sales_customer_id_in_dim_customer": F.col("customer_id").isNotNull() & F.col("_c").isNull(),
        "fact_sales_product_id_in_dim_product": F.col("product_id").isNotNull() & F.col("_p").isNull(),
        "fact_sales_order_date_in_dim_date": F.col("order_date").isNotNull() & F.col("_d").isNull(),
        "fact_sales_status_accepted": F.col("status").isNotNull() & ~F.col("status").isin(list(STATUSES)),
        "fact_sales_status_not_null": F.col("status").isNull(),
    }
    counted = looked_up.agg(*[F.count_if(test).alias(name) for name, test in row_tests.items()])
    stack = ", ".join(f"'{name}', `{name}`" for name in row_tests)
    sales_rows = counted.selectExpr(f"stack({len(row_tests)}, {stack}) AS (test_name, failures)")
    return quality.test_results([
        quality.count_duplicate_keys(sales, "order_item_id", "fact_sales_order_item_id_unique"),
        sales_rows,
        quality.count_duplicate_keys(sessions, "session_id", "fact_web_sessions_session_id_unique"),
        quality.count_rows(sessions, F.col("session_id").isNull(), "fact_web_sessions_session_id_not_null"),
    ])


class GoldTestFailure(RuntimeError):
    """Raised when a data test of the star schema finds rows."""


def require_passing(results: DataFrame) -> DataFrame:
    """The results, after failing the build if any test found rows."""
    failed = [r["test_name"] for r in results.where(~F.col("passed")).select("test_name").collect()]
    if failed:
        raise GoldTestFailure("data tests failed: " + ", ".join(sorted(failed)))
    return results


def gold_tests(spark: SparkSession, root: str, fail_on_failure: bool = False) -> DataFrame:
    """The nine data tests with their failure counts.

    A build calls it with ``fail_on_failure=True`` (as the nightly run does), so
    any failing test raises ``GoldTestFailure`` and fails the build.
    """
    lh = Lakehouse(spark, root)
    results = gold_test_results(lh.fact_sales, lh.fact_web_sessions, lh.dim_customer, lh.dim_product, lh.dim_date)
    return require_passing(results) if fail_on_failure else results


def checkpoint_actuals(lh: Lakehouse, through=None) -> DataFrame:
    orders = lh.stg_orders
    if through is not None:
        orders = orders.where(F.col("order_date") <= F.lit(through).cast("date"))
    real = lh.silver_customers.where(F.col("is_test") == F.lit(False))
    return quality.union_all([
        quality.measures(real, {"customers": F.count(F.lit(1)), "cities": F.count_distinct("city")}),
        quality.measures(lh.silver_products, {"products": F.count(F.lit(1)), "categories": F.count_distinct("category")}),
        quality.measures(orders, {"orders": F.count(F.lit(1))}),
        quality.measures(lh.silver_marketing_spend, {
            "marketing_rows": F.count(F.lit(1)),
            "marketing_spend": F.coalesce(F.sum("spend_amount"), F.lit(0)),
            "marketing_clicks": F.coalesce(F.sum("clicks"), F.lit(0)),
        }),
        quality.measures(lh.stg_supplier_prices, {
            "current_costs": F.count(F.lit(1)),
            "current_cost_total": F.coalesce(F.sum("supplier_cost"), F.lit(0)),
        }),
        quality.measures(lh.web_events_quarantine, {"quarantined": F.count(F.lit(1))}),
        quality.measures(lh.silver_web_events, {"events": F.count(F.lit(1)), "sessions": F.count_distinct("session_id")}),
        quality.measures(lh.stg_payments, {
            "payments": F.count(F.lit(1)),
            "payments_total": F.coalesce(F.sum("amount"), F.lit(0)),
        }),
    ])


def checkpoint_totals(spark: SparkSession, root: str, through=None, expected=None) -> DataFrame:
    """A build's control totals beside the expected ones.

    Events and quarantine read the same stored lines, so each line is parsed once.
    """
    lh, lines = Lakehouse(spark, root), f"{work_dir(spark, 'lines')}/parsed"
    silver.parse_lines(lh.clickstream).write.parquet(lines)
    lh.clickstream = spark.read.parquet(lines)
    return quality.checkpoint_totals(checkpoint_actuals(lh, through), expected)


def reconcile_payments(spark: SparkSession, root: str, through=None) -> DataFrame:
    lh = Lakehouse(spark, root)
    return quality.reconcile_payments(lh.stg_orders, lh.stg_payments, lh.fact_sales, through)


def unreconciled_orders(spark: SparkSession, root: str, through=None) -> DataFrame:
    lh = Lakehouse(spark, root)
    return quality.unreconciled_orders(lh.stg_orders, lh.stg_payments, lh.fact_sales, through)


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    pairs = {
        "customers": (lh.silver_customers, lh.dim_customer),
        "orders": (lh.silver_orders, lh.stg_orders),
        "order_items": (lh.silver_order_items, lh.fact_sales),
        "payments": (lh.silver_payments, lh.stg_payments),
    }
    rows = [
        s.agg(F.count(F.lit(1)).alias("silver_rows")).crossJoin(g.agg(F.count(F.lit(1)).alias("gold_rows")))
        .select(F.lit(entity).alias("entity"), "silver_rows", "gold_rows")
        for entity, (s, g) in pairs.items()
    ]
    return quality.union_all(rows).withColumn("gap", F.col("silver_rows") - F.col("gold_rows"))


# --- profiling ------------------------------------------------------------------------------

CODED_COLUMNS = (
    ("raw_customers", "city"),
    ("raw_products", "category"),
    ("raw_orders", "status"),
    ("raw_payments", "method"),
    ("raw_marketing_spend", "channel"),
)


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return profile.profile_tables({name: lh.raw(name) for name in (*RAW_TABLES, CONTROL_TABLE)})


def value_frequencies(spark: SparkSession, root: str, limit: int | None = None) -> DataFrame:
    lh = Lakehouse(spark, root)
    return quality.union_all(
        [profile.value_frequencies(lh.raw(table), column, table, limit) for table, column in CODED_COLUMNS]
    )


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return quality.union_all([
        profile.distinct_values(lh.silver_customers, "city", "silver_customers"),
        profile.distinct_values(lh.silver_products, "category", "silver_products"),
        profile.distinct_values(lh.silver_orders, "status", "silver_orders"),
        profile.distinct_values(lh.silver_payments, "method", "silver_payments"),
        profile.distinct_values(lh.silver_marketing_spend, "channel", "silver_marketing_spend"),
    ])


def count_defects(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    items = lh.raw("raw_order_items")
    line = ["order_id", "product_id", "quantity", "item_price", "created_at"]
    double_submits = items.agg(F.count(F.lit(1)).alias("_n")).crossJoin(
        items.select(*line).distinct().agg(F.count(F.lit(1)).alias("_d"))
    ).select((F.col("_n") - F.col("_d")).alias("rows"))
    retried = (
        lh.raw("raw_payments").groupBy("order_id").agg(F.count_distinct("payment_id").alias("_p"))
        .agg(F.count_if(F.col("_p") > 1).alias("rows"))
    )
    qa = F.lower(strip_outer_whitespace("email")).endswith(QA_EMAIL_SUFFIX)
    return profile.count_defects({
        "qa_accounts": profile.count_where(lh.raw("raw_customers"), qa),
        "placeholder_order_dates": profile.count_where(lh.raw("raw_orders"), F.col("order_date") == F.lit("1900-01-01").cast("date")),
        "double_submit_lines": double_submits,
        "retried_orders": retried,
    })


def profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    keys = [
        ("raw_orders", ["order_id"]),
        ("raw_order_items", ["order_item_id"]),
        ("raw_order_items", ["order_id", "product_id", "quantity", "item_price", "created_at"]),
        ("raw_payments", ["payment_id"]),
        ("raw_payments", ["order_id"]),
        ("raw_customers", ["customer_id", "ingest_date"]),
    ]
    return quality.union_all([profile.profile_duplicates(lh.raw(t), k, t) for t, k in keys])


def batch_row_counts(spark: SparkSession, root: str) -> DataFrame:
    lh = Lakehouse(spark, root)
    return quality.union_all([profile.batch_row_counts(lh.raw(name), name) for name in RAW_TABLES])


def late_event_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile.late_event_profile(parse_clickstream(Lakehouse(spark, root).clickstream))


def feed_text_formats(spark: SparkSession, root: str) -> DataFrame:
    """How the CSV feeds write costs, dates and counts, and what cleaning cannot read."""
    lh = Lakehouse(spark, root)
    prices = {"supplier_cost": extract_decimal("supplier_cost"), "effective_date": parse_date("effective_date")}
    spend = {"spend_date": parse_date("spend_date", ["yyyy-MM-dd"]), "clicks": extract_integer("clicks"),
             "spend_amount": extract_decimal("spend_amount")}
    return quality.union_all([
        profile.text_formats(lh.raw("raw_supplier_prices"), "raw_supplier_prices", prices),
        profile.text_formats(lh.raw("raw_marketing_spend"), "raw_marketing_spend", spend),
    ])


def suggest_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spellings that cleaning turns into NULL, each with the known value it probably means."""
    lh = Lakehouse(spark, root)
    known = {"city": CITY_MAP, "category": CATEGORY_MAP, "status": STATUS_MAP, "method": METHOD_MAP, "channel": CHANNEL_MAP}
    return quality.union_all([suggest(lh.raw(table), column, table, known[column]) for table, column in CODED_COLUMNS])


def identifying_columns(spark: SparkSession, root: str) -> DataFrame:
    """The smallest sets of columns that identify a row of each raw table, as candidates for merge keys."""
    lh = Lakehouse(spark, root)
    rows = [(name, ",".join(sorted(found)), len(found)) for name in RAW_TABLES for found in smallest_keys(lh.raw(name))]
    return spark.createDataFrame(rows, "table_name string, column_set string, size int")


def build_differences(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    """Rows and values of the sales fact that differ between the builds of two nights.

    By default the two newest nights that brought orders or order lines; before
    the first night the fact is empty.
    """
    lh, folder = Lakehouse(spark, root), work_dir(spark, "builds")
    orders, items = lh.raw("raw_orders"), lh.raw("raw_order_items")
    if old_date is None or new_date is None:
        nights = orders.select("ingest_date").union(items.select("ingest_date")).where("ingest_date IS NOT NULL").distinct()
        newest = [row[0] for row in nights.orderBy(F.desc("ingest_date")).limit(2).collect()] + [dt.date.min] * 2
        old_date, new_date = old_date or newest[1], new_date or newest[0]

    def build(name: str, night) -> DataFrame:
        current = gold.stg_orders(silver.silver_orders(orders, night), lh.silver_customers)
        lines = gold.stg_order_items(silver.silver_order_items(items, night))
        gold.fact_sales(lines, current).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return table_differences(build("old", old_date), build("new", new_date), "order_item_id")
