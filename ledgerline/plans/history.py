"""Figures as of their time: customer versions, costs in force and revenue as first reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.dedup import asc, pick_one
from ledgerline.operators.joins import keep_known
from ledgerline.operators.clean import require_values
from ledgerline.plans import gold, reports, silver

CUSTOMER_VALUES = ["customer_name", "email", "city", "signup_date", "is_test"]


def customer_history(raw: DataFrame) -> DataFrame:
    """One row per customer version: unchanged values over consecutive nightly snapshots.

    ``valid_to`` is the first snapshot without the version, NULL while it is
    current, so a customer missing from a snapshot has no version valid then.
    """
    # one row per night, so numbering them in one task is no burden
    in_order = Window.orderBy("ingest_date")
    snapshots = raw.select("ingest_date").distinct().select(
        "ingest_date", F.row_number().over(in_order).alias("_night"), F.lead("ingest_date").over(in_order).alias("_next"))
    rows = silver.clean_customer_rows(raw, ["ingest_date", "customer_id"]).join(snapshots, "ingest_date")

    of_customer = Window.partitionBy("customer_id").orderBy("_night")
    same = F.lag("_night").over(of_customer) == F.col("_night") - 1
    for value in CUSTOMER_VALUES:
        same = same & F.lag(value).over(of_customer).eqNullSafe(F.col(value))
    changed = rows.withColumn("_new", F.when(same, 0).otherwise(1))
    versions = changed.withColumn("_version", F.sum("_new").over(of_customer))
    return versions.groupBy("customer_id", "_version", *CUSTOMER_VALUES).agg(
        F.min("ingest_date").alias("valid_from"), F.max_by("_next", "_night").alias("valid_to"),
    ).select("customer_id", "valid_from", "valid_to", *CUSTOMER_VALUES)


def fact_sales_margin(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Margin of every sold line at the supplier cost in force on its order date; NULL before the first cost.

    The price history becomes one period per product and effective date, so
    each line meets at most one of them.
    """
    dated = prices.where(F.col("supplier_cost").isNotNull() & F.col("effective_date").isNotNull())
    one = pick_one(dated.select("product_id", "effective_date", "supplier_name", "supplier_cost"),
                   ["product_id", "effective_date"], [asc("supplier_name"), asc("supplier_cost")])
    following = F.lead("effective_date").over(Window.partitionBy("product_id").orderBy("effective_date"))
    periods = one.select(F.col("product_id").alias("_product"), "supplier_cost",
                         F.col("effective_date").alias("cost_date"), following.alias("_until"))
    in_force = (
        (F.col("product_id") == F.col("_product"))
        & (F.col("order_date") >= F.col("cost_date"))
        & (F.col("_until").isNull() | (F.col("order_date") < F.col("_until")))
    )
    return sales.where(reports.is_sale()).join(periods, in_force, "left").select(
        "order_item_id", "product_id", "order_date", "quantity", "gross_revenue", "supplier_cost", "cost_date",
        (F.col("gross_revenue") - F.col("quantity") * F.col("supplier_cost")).cast("decimal(24,2)").alias("margin"),
    )


def revenue_restatements(raw_orders: DataFrame, raw_items: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue per month as it was known at each month end, and its change since the month end before.

    An order version counts from the month end after it landed until the one
    that knows a better version; a line from the month end after it landed. Each
    line thus adds its amount at one month end and takes it back at another, and
    only these changes, summed per month, are carried forward: the work does not
    multiply with the number of month ends.
    """
    landed = raw_orders.select("ingest_date").unionByName(raw_items.select("ingest_date"))
    newest = landed.select(F.max("ingest_date")).scalar()

    def known_at(date):
        return F.least(F.last_day(date), newest)

    # the best version landed for each month end, then those better than all before them
    real = customers.where(F.col("is_test") == F.lit(False)).select("customer_id")
    orders = require_values(raw_orders, ["order_id"]).withColumn("_from", known_at(F.col("ingest_date")))
    best = pick_one(orders, ["order_id", "_from"], silver.ORDER_PRIORITY)
    by_priority = Window.partitionBy("order_id").orderBy(*[o.expr() for o in silver.ORDER_PRIORITY])
    by_time = Window.partitionBy("order_id").orderBy("_from")
    ranked = best.withColumn("_rank", F.row_number().over(by_priority))
    before = F.min("_rank").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    better = ranked.withColumn("_best", before).where(F.col("_best").isNull() | (F.col("_rank") < F.col("_best")))
    versions = better.withColumn("_until", F.lead("_from").over(by_time))
    versions = keep_known(silver.clean_order_values(versions), real, "customer_id").select(
        "order_id", "order_date", "status", "_from", "_until")

    first_rows = silver.order_item_batch_rows(raw_items)
    landing = raw_items.groupBy("order_item_id").agg(F.min("ingest_date").alias("_landed"))
    lines = first_rows.join(landing, "order_item_id").groupBy(*gold.DOUBLE_SUBMIT_KEY).agg(
        known_at(F.min("_landed")).alias("_line_from"))
    amounts = lines.groupBy("order_id", "_line_from").agg(
        F.sum(F.col("quantity") * F.col("item_price")).alias("_amount"), F.count(F.lit(1)).alias("_lines"))

    facts = versions.join(amounts, "order_id").withColumn("_start", F.greatest("_from", "_line_from"))
    facts = facts.where(F.col("_until").isNull() | (F.col("_start") < F.col("_until")))
    change = F.explode(F.array(
        F.struct(F.col("_start").alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("_until").alias("at"), F.lit(-1).alias("sign")),
    ))
    amount = F.coalesce(F.col("_amount"), F.lit(0)) * F.col("_change.sign")
    changes = facts.withColumn("_change", change).where(F.col("_change.at").isNotNull()).groupBy(
        F.col("_change.at").alias("_at"), F.date_format("order_date", "yyyy-MM").alias("year_month")
    ).agg(
        F.sum(F.col("_lines") * F.col("_change.sign")).alias("_lines"),
        F.sum(F.when(reports.is_sale(), amount).otherwise(0)).alias("gross_revenue"),
        F.sum(F.when(F.col("status") == "Returned", amount).otherwise(0)).alias("returned_revenue"),
    )

    # from here on there is one row per pair of months
    months = F.sequence(F.trunc("_at", "month"), F.trunc(newest, "month"), F.expr("INTERVAL 1 MONTH"))
    known = changes.withColumn("_month", F.explode(months)).groupBy("_month", "year_month").agg(
        F.sum("_lines").alias("_lines"),
        F.sum("gross_revenue").cast(reports.MONEY).alias("gross_revenue"),
        F.sum("returned_revenue").cast(reports.MONEY).alias("returned_revenue"),
    ).where(F.col("_lines") > 0)
    known = known.withColumn("net_revenue", (F.col("gross_revenue") - F.col("returned_revenue")).cast(reports.MONEY))
    earlier = Window.partitionBy("year_month").orderBy("_month")
    follows = F.lag("_month").over(earlier) == F.add_months("_month", -1)
    net_change = F.when(follows, F.col("net_revenue") - F.lag("net_revenue").over(earlier))
    return known.select(known_at(F.col("_month")).alias("as_of"), "year_month", "gross_revenue", "returned_revenue",
                        "net_revenue", net_change.cast("decimal(34,2)").alias("net_change"))
