import datetime as dt

from ledgerline.plans import gold
from ledgerline.sources import control, dated

D1, D2 = dt.date(2026, 6, 29), dt.date(2026, 6, 30)


def test_day_writes_touch_only_their_day(spark, tmp_path):
    root = str(tmp_path / "raw_payments")
    rows = spark.createDataFrame([(1, D1), (2, D1), (3, D2), (4, D2)], "payment_id long, ingest_date date")
    dated.write_dated_partitions(rows, root)
    even = rows.where("ingest_date = '2026-06-30' AND payment_id % 2 = 0")
    dated.write_dated_partition(even, root, D2)
    dated.write_dated_partition(rows.limit(0), root, D1)
    dated.write_dated_partition(even, root, D2)
    assert sorted(tuple(r) for r in dated.read_history(spark, root).collect()) == [(4, D2)]
    assert dated.read_batch(spark, root, D1, D1, rows.drop("ingest_date").schema).count() == 0


def test_reset_is_exact_and_idempotent(spark):
    rows = [("orders", "dbo", "incremental", "updated_at", dt.datetime(2026, 6, 15, 1)),
            ("customers", "dbo", "full", None, dt.datetime(2026, 7, 1, 1)),
            ("Orders", "dbo", "incremental", "updated_at", dt.datetime(2026, 6, 15, 1))]
    ctl = spark.createDataFrame(rows, control.CONTROL_SCHEMA)
    once = control.reset_watermarks(ctl, ["orders"])
    twice = control.reset_watermarks(once, ["orders"])
    got = {r.table_name: r.last_loaded_at for r in twice.collect()}
    assert got == {"orders": dt.datetime(1900, 1, 1), "customers": dt.datetime(2026, 7, 1, 1),
                   "Orders": dt.datetime(2026, 6, 15, 1)}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_calendar_days(spark):
    days = {r.date_day: r for r in gold.dim_date(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()}
    assert len(days) == 366
    sunday = days[dt.date(2024, 3, 3)]
    assert (sunday.date_key, sunday.day_of_week, sunday.weekday_name, sunday.month_name, sunday.quarter,
            sunday.year_month) == (20240303, 1, "Sun", "Mar", 1, "2024-03")
    assert gold.calendar_end(dt.date(2026, 7, 2)) == dt.date(2027, 12, 31)


def test_rows_are_widened_after_they_are_gathered_by_day(spark, tmp_path):
    days = spark.range(20).selectExpr("id", "date_add(date'2026-01-01', cast(id % 3 AS int)) AS ingest_date")
    plans = []

    def widen(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows.selectExpr("id", "id * 2 AS twice", "ingest_date")

    dated.write_dated_partitions(days, f"{tmp_path}/days", then=widen)
    assert "Rebalance" in plans[0] and "twice" not in plans[0]
    stored = dated.read_history(spark, f"{tmp_path}/days")
    assert sorted(stored.select("id", "twice", "ingest_date").collect()) == sorted(
        days.selectExpr("id", "id * 2", "ingest_date").collect())
