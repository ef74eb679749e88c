"""Customer versions, margins at past costs, restated revenue, baskets, channels and feed formats on built rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.parse import extract_decimal
from ledgerline.jobs import reporting
from ledgerline.jobs.lakehouse import Lakehouse
from ledgerline.operators import profile
from ledgerline.plans import gold, history, reports, silver

T = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
N1, N2, N3, N4 = (dt.date(2026, m, 1) for m in (1, 2, 3, 4))
SALES = ("order_item_id long, order_id long, customer_id long, product_id long, order_date date, quantity int, "
         "item_price decimal(12,2), gross_revenue decimal(23,2), status string")


def sale(item, order, product, date=N1, status="Delivered", quantity=1, price="10.00"):
    return item, order, 1, product, date, quantity, Decimal(price), quantity * Decimal(price), status


def test_customer_versions_follow_changes_and_gaps(spark):
    def seen(customer, city, night, updated=T):
        return customer, "A", "a@example.com", city, N1, updated, night

    later = T + dt.timedelta(days=1)
    raw = spark.createDataFrame(
        [seen(1, "Mumbai", N1), seen(1, " MUMBAI", N2, later), seen(1, "Delhi", N3), seen(1, "Delhi", N4),
         seen(2, "Delhi", N1), seen(2, "Delhi", N3), seen(3, None, N3), seen(3, None, N4), seen(None, "Delhi", N4)],
        "customer_id long, customer_name string, email string, city string, signup_date date, updated_at timestamp, "
        "ingest_date date")
    got = sorted((r.customer_id, r.valid_from, r.valid_to, r.city) for r in history.customer_history(raw).collect())
    assert got == [(1, N1, N3, "Mumbai"), (1, N3, None, "Delhi"), (2, N1, N2, "Delhi"), (2, N3, N4, "Delhi"),
                   (3, N3, None, None)]


def test_margin_uses_the_cost_in_force(spark):
    sales = spark.createDataFrame(
        [sale(1, 1, 7, N1), sale(2, 1, 7, N2, quantity=3), sale(3, 2, 7, N4), sale(4, 2, 8, N4), sale(5, 2, None, N4),
         sale(6, 3, 7, N4, status="Cancelled"), sale(7, 3, 7, N4, status=None)], SALES)
    prices = spark.createDataFrame(
        [(7, "b", Decimal("1.00"), N2, N2), (7, "a", Decimal("4.00"), N2, N2), (7, None, Decimal("2.00"), N2, N2),
         (7, "a", Decimal("12.00"), N3, N3), (7, "a", None, N4, N4), (7, "a", Decimal("9.00"), None, N4)],
        "product_id long, supplier_name string, supplier_cost decimal(12,2), effective_date date, ingest_date date")
    got = {r.order_item_id: (r.supplier_cost, r.cost_date, r.margin)
           for r in history.fact_sales_margin(sales, prices).collect()}
    assert got == {1: (None, None, None), 2: (Decimal("4.00"), N2, Decimal("18.00")),
                   3: (Decimal("12.00"), N3, Decimal("-2.00")), 4: (None, None, None), 5: (None, None, None)}


def test_pairs_count_orders_not_lines(spark):
    sales = spark.createDataFrame(
        [sale(1, 1, 1), sale(2, 1, 2), sale(3, 1, 2), sale(4, 2, 2), sale(5, 2, 1), sale(6, 2, 3), sale(7, 3, 3),
         sale(8, 4, None), sale(9, 5, 4, status="Cancelled"), sale(10, 5, 1, status="Cancelled")], SALES)
    got = sorted(tuple(r) for r in reports.products_bought_together(sales).collect())
    assert got == [(1, 2, 2, 2, 2, 1.5), (1, 3, 1, 2, 2, 0.75), (2, 3, 1, 2, 2, 0.75)]


def test_formats_count_every_row_once(spark):
    feed = spark.createDataFrame([("Rs. 1,202.45",), ("Rs. 3,111.00",), ("n/a",), ("",), (None,)], "cost string")
    got = {r.format: (r.rows, r.unread_rows)
           for r in profile.text_formats(feed, "feed", {"cost": extract_decimal("cost")}).collect()}
    assert got == {"Rs. 9,999.99": (2, 0), "n/a": (1, 1), "": (1, 1), None: (1, 1)}


@pytest.fixture(scope="module")
def small(spark, data_dir):
    return Lakehouse(spark, f"{data_dir}/sf0.001")


def test_restated_revenue_equals_rebuilds_as_of_each_date(spark, small):
    raw_orders, raw_items = small.raw("raw_orders"), small.raw("raw_order_items")
    restated = history.revenue_restatements(raw_orders, raw_items, small.silver_customers).collect()
    as_ofs = sorted({r.as_of for r in restated})
    for as_of in (as_ofs[1], as_ofs[9], as_ofs[-1]):
        orders, items = silver.silver_orders(raw_orders, as_of), silver.silver_order_items(raw_items, as_of)
        sales = gold.fact_sales(gold.stg_order_items(items), gold.stg_orders(orders, small.silver_customers))
        expected = sorted(tuple(r) for r in reports.revenue_by_month(sales).collect())
        assert sorted(tuple(r)[1:5] for r in restated if r.as_of == as_of) == expected
    net = {(r.as_of, r.year_month): r.net_revenue for r in restated}
    for r in restated:
        place = as_ofs.index(r.as_of)
        before = net.get((as_ofs[place - 1], r.year_month)) if place else None
        assert r.net_change == (None if before is None else r.net_revenue - before)


def test_channel_measures_add_up(spark, small):
    table = reporting.marketing_efficiency(spark, small.root)
    got = table.agg(*[F.sum(c) for c in ("spend_amount", "clicks", "sessions", "gross_revenue")]).first()
    spend = small.silver_marketing_spend.agg(F.sum("spend_amount"), F.sum("clicks")).first()
    assert tuple(got) == (*spend, small.fact_web_sessions.count(),
                          reports.revenue_summary(small.fact_sales).first().gross_revenue)


def test_report_jobs_take_their_slicers(spark, small):
    root, day = small.root, dt.date(2025, 6, 30)
    through = reporting.revenue_summary(spark, root, through=day).first()
    months = reporting.revenue_by_month(spark, root, to_date=day).agg(F.sum("gross_revenue")).first()
    assert through.gross_revenue == months[0] < reporting.revenue_summary(spark, root).first().gross_revenue
    best = reporting.top_products(spark, root, n=3, categories=["Electronics"]).collect()
    assert len(best) <= 3 and {r.category for r in best} <= {"Electronics"}
