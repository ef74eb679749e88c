"""Every check finds planted violations and stays quiet on clean rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs.lakehouse import Lakehouse
from ledgerline.jobs.quality import GoldTestFailure, gold_test_results, require_passing
from ledgerline.operators import quality

D = dt.date(2026, 1, 5)


def test_unique_not_null_relationship_accepted_condition(spark):
    df = spark.createDataFrame([(1, "Placed", 5), (1, "Shipped", 0), (2, None, 3), (None, "On Hold", -1)],
                               "id long, status string, qty int")
    dupes = quality.check_unique(df, "id", "t", "id").collect()
    assert [(r.value, r.occurrences) for r in dupes] == [("1", 2)]
    nulls = {r.column_name: (r.null_rows, r.rows) for r in quality.check_not_null(df, "t", ["id", "status"]).collect()}
    assert nulls == {"id": (1, 4), "status": (1, 4)}
    parent = spark.createDataFrame([(1,)], "id long")
    orphans = quality.check_relationship(df, "id", parent, "id", "t.id", "p.id").collect()
    assert [(r.value, r.child_rows) for r in orphans] == [(2, 1)]
    outside = quality.check_accepted_values(df, "status", ["Placed", "Shipped"], "t").collect()
    assert [(r.value, r.rows) for r in outside] == [("On Hold", 1)]
    cond = quality.check_condition(df, "t", {"qty > 0": F.col("qty") > 0}).first()
    assert (cond.violations, cond.unknown) == (2, 0)


def test_data_tests_count_failures(spark):
    sales = spark.createDataFrame(
        [(1, 10, 100, D, "Placed"), (1, 10, 100, D, "Placed"), (None, 11, 999, dt.date(1990, 1, 1), "On Hold"),
         (3, 12, 100, D, None)],
        "order_item_id long, customer_id long, product_id long, order_date date, status string")
    sessions = spark.createDataFrame([("s1",), ("s1",), (None,)], "session_id string")
    customers = spark.createDataFrame([(10,), (12,)], "customer_id long")
    products = spark.createDataFrame([(100,)], "product_id long")
    dates = spark.createDataFrame([(D,)], "date_day date")
    got = {r.test_name: (r.failures, r.passed) for r in gold_test_results(sales, sessions, customers, products, dates).collect()}
    assert got == {
        "fact_sales_order_item_id_unique": (1, False),
        "fact_sales_order_item_id_not_null": (1, False),
        "fact_sales_customer_id_in_dim_customer": (1, False),
        "fact_sales_product_id_in_dim_product": (1, False),
        "fact_sales_order_date_in_dim_date": (1, False),
        "fact_sales_status_accepted": (1, False),
        "fact_sales_status_not_null": (1, False),
        "fact_web_sessions_session_id_unique": (1, False),
        "fact_web_sessions_session_id_not_null": (1, False),
    }


def test_a_failing_data_test_fails_the_build(spark):
    def results(*failures):
        return spark.createDataFrame([(f"test_{i}", n, n == 0) for i, n in enumerate(failures)],
                                     "test_name string, failures long, passed boolean")

    assert require_passing(results(0, 0)).count() == 2
    with pytest.raises(GoldTestFailure, match="test_1, test_2"):
        require_passing(results(0, 3, 1))


def test_calendar_reaches_the_newest_order_batch(spark, tmp_path):
    night = dt.date(2031, 3, 1)
    for rows in ([(1, night)], []):
        root = str(tmp_path / str(len(rows)))
        spark.createDataFrame(rows, "order_id long, ingest_date date").write.parquet(f"{root}/raw_orders.parquet")
        last = Lakehouse(spark, root).dim_date.agg(F.max("date_day")).first()[0]
        assert last >= (night if rows else dt.date(2025, 1, 1))


def test_reconciliation_finds_the_gap(spark):
    orders = spark.createDataFrame([(1, 7, D, "Delivered"), (2, 7, D, "Cancelled"), (3, 7, D, "Shipped")],
                                   "order_id long, customer_id long, order_date date, status string")
    payments = spark.createDataFrame([(1, Decimal("10.00")), (2, Decimal("5.00"))], "order_id long, amount decimal(12,2)")
    sales = spark.createDataFrame([(1, Decimal("10.00")), (3, Decimal("4.00"))], "order_id long, gross_revenue decimal(23,2)")
    r = quality.reconcile_payments(orders, payments, sales).first()
    assert (r.payments_total, r.gross_revenue, r.difference, r.balanced) == (
        Decimal("10.00"), Decimal("14.00"), Decimal("-4.00"), False)
    gaps = {x.order_id: (x.payment, x.difference) for x in quality.unreconciled_orders(orders, payments, sales).collect()}
    assert gaps == {3: (None, None)}


def test_rule_anomalies_flag_jumps_only_after_a_first_run(spark):
    log = spark.createDataFrame(
        [("2026-06-01", "t", "r", 0), ("2026-06-02", "t", "r", 3), ("2026-06-03", "t", "r", 5), ("2026-06-04", "t", "r", 11)],
        "run_date string, table_name string, rule string, rows_affected long")
    got = [(r.run_date, r.previous_rows, r.rows_affected) for r in quality.dq_rule_anomalies(log).orderBy("run_date").collect()]
    assert got == [("2026-06-02", 0, 3), ("2026-06-04", 5, 11)]


def test_checkpoint_totals_compare_with_expected(spark):
    actuals = spark.createDataFrame([("orders", Decimal("3")), ("payments_total", Decimal("10.50"))],
                                    "measure string, actual decimal(38,2)")
    got = {r.measure: (r.expected, r.matches) for r in quality.checkpoint_totals(actuals, {"orders": 3}).collect()}
    assert got == {"orders": (Decimal("3.00"), True), "payments_total": (None, None)}
