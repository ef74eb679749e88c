"""Reports over the star schema: revenue, customers, marketing and the web funnel.

Revenue follows one definition everywhere: gross counts every line whose
status is known and not Cancelled (Returned included), returned counts
Returned lines, net is their difference. Sums stay exact decimals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.parse import utc_year_month
from ledgerline.functions.vocab import STATUS_MAP, conform

MONEY = "decimal(33,2)"
STAGES = ("product_view", "add_to_cart", "checkout", "purchase")


def is_sale(status: Column | None = None) -> Column:
    status = F.col("status") if status is None else status
    return status.isNotNull() & (status != F.lit("Cancelled"))


def _zero(dtype: str = MONEY) -> Column:
    return F.lit(0).cast(dtype)


def _exact_sum(value: Column, dtype: str = MONEY) -> Column:
    return F.coalesce(F.sum(value), _zero(dtype)).cast(dtype)


def revenue_measures() -> list[Column]:
    gross = _exact_sum(F.when(is_sale(), F.col("gross_revenue")).otherwise(_zero("decimal(23,2)")))
    returned = _exact_sum(
        F.when(F.col("status") == F.lit("Returned"), F.col("gross_revenue")).otherwise(_zero("decimal(23,2)"))
    )
    return [gross.alias("gross_revenue"), returned.alias("returned_revenue")]


def _with_net(df: DataFrame) -> DataFrame:
    return df.withColumn("net_revenue", (F.col("gross_revenue") - F.col("returned_revenue")).cast(MONEY))


def filter_sales(
    sales: DataFrame,
    products: DataFrame | None = None,
    from_date=None,
    to_date=None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """The dashboard's slicers: an inclusive order-date range and a set of product categories."""
    if from_date is not None:
        sales = sales.where(F.col("order_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        sales = sales.where(F.col("order_date") <= F.lit(to_date).cast("date"))
    if categories is not None:
        if products is None:
            raise ValueError("a category filter needs the product dimension")
        chosen = products.where(F.col("category").isin(list(categories))).select("product_id")
        sales = sales.join(chosen, "product_id", "left_semi")
    return sales


def revenue_summary(sales: DataFrame, through=None) -> DataFrame:
    """Headline gross, returned and net revenue up to ``through``; always one row."""
    scoped = filter_sales(sales, to_date=through)
    return _with_net(scoped.agg(*revenue_measures()))


def revenue_by_month(sales: DataFrame, products: DataFrame | None = None, from_date=None, to_date=None,
                     categories=None) -> DataFrame:
    scoped = filter_sales(sales, products, from_date, to_date, categories)
    monthly = scoped.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(*revenue_measures())
    return _with_net(monthly)


def revenue_by_category(sales: DataFrame, products: DataFrame, from_date=None, to_date=None) -> DataFrame:
    scoped = filter_sales(sales, from_date=from_date, to_date=to_date)
    joined = scoped.join(products.select("product_id", "category"), "product_id", "left")
    return _with_net(joined.groupBy("category").agg(*revenue_measures()))


def top_products(sales: DataFrame, products: DataFrame, n: int = 10, from_date=None, to_date=None,
                 categories=None) -> DataFrame:
    """The ``n`` best products by gross revenue, ties by product id; ranked 1..n."""
    scoped = filter_sales(sales, products, from_date, to_date, categories).where(is_sale())
    totals = scoped.groupBy("product_id").agg(_exact_sum(F.col("gross_revenue")).alias("gross_revenue"))
    best = totals.orderBy(F.col("gross_revenue").desc(), F.col("product_id").asc()).limit(n)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("gross_revenue").desc(), F.col("product_id").asc()))
    )
    named = ranked.join(products.select("product_id", "product_name", "category"), "product_id", "left")
    return named.select("rank", "product_id", "product_name", "category", "gross_revenue").orderBy("rank")


def revenue_by_city(sales: DataFrame, customers: DataFrame, products: DataFrame | None = None,
                    from_date=None, to_date=None, categories=None) -> DataFrame:
    """Gross revenue, distinct orders and distinct customers per customer city.

    An order belongs to one customer, so the distinct counts come from three
    stacked aggregations (per order, per customer, per city), each combining
    map-side, instead of one aggregation that copies every row once per
    distinct column before the shuffle.
    """
    scoped = filter_sales(sales, products, from_date, to_date, categories).where(is_sale())
    joined = scoped.join(customers.select("customer_id", "city"), "customer_id")
    per_order = joined.groupBy("city", "customer_id", "order_id").agg(F.sum("gross_revenue").alias("_gross"))
    per_customer = per_order.groupBy("city", "customer_id").agg(
        F.sum("_gross").alias("_gross"), F.count(F.lit(1)).alias("_orders")
    )
    return per_customer.groupBy("city").agg(
        _exact_sum(F.col("_gross")).alias("gross_revenue"),
        F.sum("_orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
    )


def new_vs_returning(sales: DataFrame, customers: DataFrame, products: DataFrame | None = None,
                     from_date=None, to_date=None, categories=None) -> DataFrame:
    """Per month, customers and revenue of first-time buyers that month against returning ones."""
    scoped = filter_sales(sales, products, from_date, to_date, categories).where(is_sale())
    joined = scoped.join(customers.select("customer_id", "first_order_date"), "customer_id")
    same_month = F.trunc("order_date", "month") == F.trunc("first_order_date", "month")
    segment = F.when(same_month, F.lit("new")).otherwise(F.lit("returning"))
    return joined.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month"), segment.alias("segment")).agg(
        F.count_distinct("customer_id").alias("customers"),
        _exact_sum(F.col("gross_revenue")).alias("gross_revenue"),
    )


def cohort_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    joined = sales.where(is_sale()).join(customers.select("customer_id", "signup_cohort"), "customer_id")
    return joined.groupBy("signup_cohort", F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.count_distinct("customer_id").alias("customers"),
        _exact_sum(F.col("gross_revenue")).alias("gross_revenue"),
    )


def category_margin(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per category and their supplier margin at the current unit margin."""
    joined = sales.where(is_sale()).join(
        products.select("product_id", "category", "unit_margin"), "product_id", "left"
    )
    has_cost = F.col("unit_margin").isNotNull()
    return joined.groupBy("category").agg(
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0).cast("bigint")).alias("units"),
        F.coalesce(F.sum(F.when(has_cost, F.col("quantity").cast("bigint")).otherwise(0)), F.lit(0).cast("bigint"))
        .alias("units_with_cost"),
        _exact_sum(F.when(has_cost, F.col("quantity") * F.col("unit_margin")), "decimal(38,2)").alias("margin"),
    )


def orders_by_status(orders: DataFrame, through=None) -> DataFrame:
    """Real orders per status up to ``through``, largest first."""
    scoped = orders if through is None else orders.where(F.col("order_date") <= F.lit(through).cast("date"))
    counted = scoped.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    return counted.orderBy(F.col("orders").desc(), F.col("status").asc_nulls_last())


def customers_by_city(customers: DataFrame) -> DataFrame:
    real = customers.where(F.col("is_test") == F.lit(False))
    return real.groupBy("city").agg(F.count(F.lit(1)).alias("customers"))


def marketing_summary(spend: DataFrame) -> DataFrame:
    """Rows, spend and clicks per channel plus the overall total, in one rollup."""
    rolled = spend.rollup("channel").agg(
        F.grouping("channel").alias("_g"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("spend_amount"), _zero("decimal(22,2)")).cast("decimal(22,2)").alias("spend_amount"),
        F.coalesce(F.sum("clicks"), F.lit(0).cast("bigint")).alias("clicks"),
    )
    return rolled.select("channel", (F.col("_g") == 1).alias("is_total"), "rows", "spend_amount", "clicks")


def events_by_type(events: DataFrame) -> DataFrame:
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"))


def _stage_sums() -> list[Column]:
    return [F.coalesce(F.sum(f"reached_{s}"), F.lit(0)).cast("bigint").alias(s) for s in STAGES]


def conversion_funnel(sessions: DataFrame, from_date=None, to_date=None) -> DataFrame:
    """Sessions in total and reaching each stage, with their share of all sessions."""
    if from_date is not None:
        sessions = sessions.where(F.col("session_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        sessions = sessions.where(F.col("session_date") <= F.lit(to_date).cast("date"))
    totals = sessions.agg(F.count(F.lit(1)).alias("sessions_total"), *_stage_sums())
    stack = ", ".join([f"'sessions', 0, sessions_total"] + [f"'{s}', {i}, {s}" for i, s in enumerate(STAGES, 1)])
    rows = totals.selectExpr(f"stack(5, {stack}) as (stage, step, sessions)", "sessions_total")
    return rows.select(
        "stage",
        F.col("step").cast("int").alias("step"),
        F.col("sessions").cast("bigint").alias("sessions"),
        F.try_divide(F.col("sessions").cast("double"), F.col("sessions_total").cast("double"))
        .alias("share_of_sessions"),
    )


def funnel_by(sessions: DataFrame, column: str, with_rate: bool = True) -> DataFrame:
    """Sessions and sessions reaching each stage per value of ``column``."""
    grouped = sessions.groupBy(column).agg(F.count(F.lit(1)).alias("sessions"), *_stage_sums())
    if with_rate:
        grouped = grouped.withColumn("purchase_rate", F.col("purchase") / F.col("sessions"))
    return grouped


def funnel_by_day(sessions: DataFrame) -> DataFrame:
    return funnel_by(sessions, "session_date", with_rate=False)


def funnel_by_device(sessions: DataFrame) -> DataFrame:
    return funnel_by(sessions, "device")


def funnel_by_source(sessions_with_source: DataFrame) -> DataFrame:
    """Funnel per traffic source: the greatest non-NULL utm_source of each session."""
    return funnel_by(sessions_with_source, "utm_source")


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """First payments and their value per UTC month of payment and method."""
    return payments.groupBy(utc_year_month("paid_at").alias("year_month"), "method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("amount"), _zero("decimal(22,2)")).cast("decimal(22,2)").alias("amount"),
    )


def purchase_attribution(events: DataFrame, sessions_with_source: DataFrame) -> DataFrame:
    """The traffic source credited with each order: that of the session whose purchase event names it.

    When several purchase events name one order, the earliest wins (then the
    smallest event id), so every order is credited once.
    """
    purchases = events.where((F.col("event_type") == "purchase") & F.col("order_id").isNotNull())
    first = Window.partitionBy("order_id").orderBy(F.col("event_ts").asc_nulls_last(), F.col("event_id").asc())
    credited = purchases.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1)
    return credited.select("order_id", "session_id").join(
        sessions_with_source.select("session_id", "utm_source"), "session_id"
    ).select("order_id", "utm_source")


def revenue_by_source(sales: DataFrame, events: DataFrame, sessions_with_source: DataFrame) -> DataFrame:
    """Gross revenue and orders per traffic source; orders no purchase event names are unattributed."""
    per_order = sales.where(is_sale()).groupBy("order_id").agg(_exact_sum(F.col("gross_revenue")).alias("_gross"))
    credited = per_order.join(purchase_attribution(events, sessions_with_source).withColumn("_seen", F.lit(True)),
                              "order_id", "left")
    return credited.groupBy(F.col("_seen").isNotNull().alias("attributed"), "utm_source").agg(
        F.count(F.lit(1)).alias("orders"),
        _exact_sum(F.col("_gross")).alias("gross_revenue"),
    ).select("utm_source", "attributed", "orders", "gross_revenue")


def customer_value(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per real customer: sold orders, gross, returned and net revenue, first and last sale date."""
    sold = sales.where(is_sale()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        *revenue_measures(),
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
    )
    joined = customers.select("customer_id", "city", "signup_cohort").join(sold, "customer_id", "left")
    return _with_net(joined.select(
        "customer_id", "city", "signup_cohort",
        F.coalesce(F.col("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.col("gross_revenue"), _zero()).alias("gross_revenue"),
        F.coalesce(F.col("returned_revenue"), _zero()).alias("returned_revenue"),
        "first_sale_date", "last_sale_date",
    )).select("customer_id", "city", "signup_cohort", "orders", "gross_revenue", "returned_revenue", "net_revenue",
              "first_sale_date", "last_sale_date")


def order_value_by_month(sales: DataFrame) -> DataFrame:
    """Sold orders, buying customers, gross revenue and average order value per month of order date.

    An order belongs to one customer, so both distinct counts come from stacked
    aggregations (order, customer, month) that combine map-side.
    """
    month = F.date_format("order_date", "yyyy-MM").alias("year_month")
    per_order = sales.where(is_sale()).groupBy(month, "customer_id", "order_id").agg(
        F.sum("gross_revenue").alias("_gross"))
    per_customer = per_order.groupBy("year_month", "customer_id").agg(
        F.sum("_gross").alias("_gross"), F.count(F.lit(1)).alias("_orders"))
    monthly = per_customer.groupBy("year_month").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        _exact_sum(F.col("_gross")).alias("gross_revenue"),
    )
    return monthly.withColumn("average_order_value", F.col("gross_revenue").cast("double") / F.col("orders"))


SECONDS_PER_DAY = 86_400.0


def fulfilment_lead_times(order_versions: DataFrame, orders: DataFrame) -> DataFrame:
    """Days from order creation to its first Shipped and first Delivered version, per month of order date.

    Reads the change history (every extracted version), so it measures the
    operational clock, not just the current state. Real orders only.
    """
    versions = order_versions.where(F.col("order_id").isNotNull()).select(
        "order_id", "created_at", "updated_at", conform("status", STATUS_MAP).alias("status"))
    firsts = versions.groupBy("order_id").agg(
        F.min("created_at").alias("created_at"),
        F.min(F.when(F.col("status") == "Shipped", F.col("updated_at"))).alias("shipped_at"),
        F.min(F.when(F.col("status") == "Delivered", F.col("updated_at"))).alias("delivered_at"),
    )
    scoped = firsts.join(orders.select("order_id", "order_date"), "order_id")

    def days(until: str):
        return (F.unix_micros(F.col(until)) - F.unix_micros(F.col("created_at"))) / F.lit(1e6 * SECONDS_PER_DAY)

    return scoped.groupBy(F.date_format("order_date", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("shipped_at").alias("shipped"),
        F.count("delivered_at").alias("delivered"),
        F.avg(days("shipped_at")).alias("avg_days_to_ship"),
        F.avg(days("delivered_at")).alias("avg_days_to_deliver"),
    )


def repeat_purchase_by_cohort(values: DataFrame) -> DataFrame:
    """Per signup cohort: real customers, those with a sold order, those with two or more, and the repeat rate."""
    per_cohort = values.groupBy("signup_cohort").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") >= 1).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
    )
    return per_cohort.withColumn(
        "repeat_rate", F.try_divide(F.col("repeat_buyers").cast("double"), F.col("buyers").cast("double")))


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products sharing an order, and how much more often than by chance (``lift``).

    Each order's distinct products are gathered once; an order holds a basket,
    not a share of the table, so its pairs are few.
    """
    sold = sales.where(is_sale() & F.col("product_id").isNotNull())
    baskets = sold.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("_basket"))
    total = baskets.select(F.count(F.lit(1))).scalar()
    per_product = baskets.select(F.explode("_basket").alias("product_id")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_orders"))
    first = baskets.select("_basket", F.posexplode("_basket").alias("_place", "product_a"))
    later = F.slice(F.col("_basket"), F.col("_place") + 2, F.size("_basket"))
    pairs = first.select("product_a", F.explode(later).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders"))
    counted = pairs.join(per_product.select(F.col("product_id").alias("product_a"), F.col("_orders").alias("orders_a")),
                         "product_a")
    counted = counted.join(per_product.select(F.col("product_id").alias("product_b"), F.col("_orders").alias("orders_b")),
                           "product_b")
    lift = F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def marketing_efficiency(spend: DataFrame, channel_sources: DataFrame, sales: DataFrame, events: DataFrame,
                         sessions_with_source: DataFrame) -> DataFrame:
    """Spend and clicks per channel and month beside the sessions and revenue of the channel's traffic sources.

    Sessions and orders without a channel keep NULL, so every measure adds up to its total.
    """
    channels = channel_sources.select(F.col("utm_source").alias("_source"), "channel")

    def with_channel(df: DataFrame) -> DataFrame:
        return df.join(channels, F.substring_index("utm_source", "|", 1) == F.col("_source"), "left")

    def month(column: str) -> Column:
        return F.date_format(column, "yyyy-MM").alias("year_month")

    spent = spend.groupBy("channel", month("spend_date")).agg(
        F.sum("spend_amount").alias("spend_amount"), F.sum("clicks").alias("clicks"))
    visits = with_channel(sessions_with_source).groupBy("channel", month("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"))
    per_order = sales.where(is_sale()).groupBy("order_id", "order_date").agg(F.sum("gross_revenue").alias("gross_revenue"))
    credited = with_channel(per_order.join(purchase_attribution(events, sessions_with_source), "order_id", "left"))
    revenue = credited.groupBy("channel", month("order_date")).agg(F.sum("gross_revenue").alias("gross_revenue"))
    measures = spent.unionByName(visits, allowMissingColumns=True).unionByName(revenue, allowMissingColumns=True)
    return measures.groupBy("channel", "year_month").agg(
        _exact_sum(F.col("spend_amount"), "decimal(22,2)").alias("spend_amount"),
        _exact_sum(F.col("clicks"), "bigint").alias("clicks"),
        _exact_sum(F.col("sessions"), "bigint").alias("sessions"),
        _exact_sum(F.col("gross_revenue")).alias("gross_revenue"),
    )
