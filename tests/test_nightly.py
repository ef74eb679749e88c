"""The nightly run parses only new clickstream nights, and an older night can be run again."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.jobs import pipeline
from ledgerline.jobs.quality import GoldTestFailure
from ledgerline.plans import silver
from ledgerline.sources.control import CONTROL_SCHEMA, store_control
from ledgerline.sources.dated import write_dated_partition
from ledgerline.sources.raw import RAW_TABLES, read_raw
from ledgerline.sources.storage import work_dir

N1, N2, N3 = (dt.date(2026, 1, d) for d in (1, 2, 3))


def land(spark, layout, night, *lines):
    write_dated_partition(spark.createDataFrame([(x,) for x in lines], "value string"), f"{layout.bronze}/raw_clickstream", night)


def finish(spark, layout, night):
    pipeline.merge_change_batches(spark, layout, night)


def parsed(spark, layout, night):
    found = pipeline.parse_new_lines(spark, layout, night)
    return sorted((r.ingest_date, r.event_id, r.reason) for r in found.collect())


def test_each_night_is_parsed_once(spark):
    layout = pipeline.LakeLayout(work_dir(spark, "nights"))
    land(spark, layout, N1, '{"event_id":"a"}', '{"event_id":"a"}')
    land(spark, layout, N2, '{"event_id":"b"}')
    assert parsed(spark, layout, N2) == [(N1, "a", None), (N1, "a", None), (N2, "b", None)]
    finish(spark, layout, N2)

    land(spark, layout, N1, '{"event_id":"changed"}')  # shows whether the first night is parsed again
    land(spark, layout, N3, '{"event_id":"c"}')
    expected = [(N1, "a", None), (N1, "a", None), (N2, "b", None), (N3, "c", None)]
    assert parsed(spark, layout, N3) == expected
    assert parsed(spark, layout, N3) == expected
    finish(spark, layout, N3)

    assert parsed(spark, layout, N1) == [(N1, "changed", None), *expected[2:]]


def test_parsed_lines_give_the_same_events(spark):
    lines = spark.createDataFrame(
        [('{"event_id":"a","session_id":"s","event_ts":"2026-01-01T10:00:00Z"}', N1), ("{", N1), ("", N1)],
        "value string, ingest_date date")
    stored = silver.parse_lines(lines)
    products = spark.createDataFrame([], "product_id long")
    for build in (silver.web_events_quarantine, lambda x: silver.silver_web_events(x, products)):
        assert sorted(map(str, build(stored).collect())) == sorted(map(str, build(lines).collect()))
    assert silver.clean_quarantine(stored, N1).table.where(F.col("reason").isNull()).isEmpty()


def test_an_older_night_can_be_merged_again(spark):
    layout = pipeline.LakeLayout(work_dir(spark, "older"))

    def order(night, *rows):
        schema = "order_id long, customer_id long, order_date date, status string, order_amount decimal(12,2), created_at timestamp, updated_at timestamp"
        at = dt.datetime(2026, 1, night.day, tzinfo=dt.timezone.utc)
        write_dated_partition(spark.createDataFrame([(i, 1, night, "Placed", None, at, at) for i in rows], schema),
                              f"{layout.bronze}/raw_orders", night)

    order(N1, 1)
    order(N2, 2)
    finish(spark, layout, N2)
    order(N1, 1, 3)
    finish(spark, layout, N1)
    assert sorted(r.order_id for r in pipeline.read_silver(spark, layout, "silver_orders").collect()) == [1, 2, 3]


def test_a_failing_data_test_fails_the_night(spark, data_dir):
    night = dt.date(2026, 7, 1)
    layout = pipeline.LakeLayout(work_dir(spark, "failing"))
    for name in RAW_TABLES:
        rows = read_raw(spark, f"{data_dir}/sf0.001", name).where(F.col("ingest_date") == night)
        if name == "raw_order_items":  # made up: a line of a product that no catalogue has
            orders = read_raw(spark, f"{data_dir}/sf0.001", "raw_orders").where(F.col("ingest_date") == night)
            known = silver.silver_customers(read_raw(spark, f"{data_dir}/sf0.001", "raw_customers")).where("NOT is_test")
            order = orders.join(known, "customer_id", "left_semi").first()
            rows = rows.unionByName(spark.createDataFrame([(-1, order.order_id, -7, 1, 5, order.created_at, night)], rows.schema.names)
                                    .select(*[F.col(f.name).cast(f.dataType) for f in rows.schema]))
        write_dated_partition(rows.drop("ingest_date"), f"{layout.bronze}/{name}", night)
    store_control(spark.createDataFrame([], CONTROL_SCHEMA), layout.control)
    start = dt.datetime(2026, 7, 1, 22, tzinfo=dt.timezone.utc)
    with pytest.raises(GoldTestFailure, match="product"):
        pipeline.run_nightly(spark, layout, {}, start)
    report = pipeline.run_nightly(spark, layout, {}, start, strict=False)
    assert {r.run_ok for r in report.collect()} == {False}


def test_logged_nights_share_parsed_lines(spark, tmp_path, monkeypatch):
    tables = {
        "raw_customers": "customer_id long, customer_name string, email string, city string, signup_date date, updated_at timestamp",
        "raw_products": "product_id long, product_name string, category string, unit_price decimal(10,2), updated_at timestamp",
        "raw_supplier_prices": "product_id string, supplier_name string, supplier_cost string, effective_date string",
        "raw_marketing_spend": "spend_date string, campaign string, channel string, clicks string, spend_amount string",
    }
    for name, columns in tables.items():
        spark.createDataFrame([], f"{columns}, ingest_date date").write.parquet(f"{tmp_path}/{name}.parquet")
    event = '{"event_id":"%s","session_id":"s"}'
    landed = [(event % "a", N1), (event % "a", N1), ("", N1), (event % "b", N2), (event % "b", N2), (event % "a", N2), ("{", N2)]
    spark.createDataFrame(landed, "value string, ingest_date date").write.parquet(f"{tmp_path}/raw_clickstream.parquet")

    lines = pipeline.store_parsed_lines(spark, str(tmp_path), N2)
    monkeypatch.setattr(pipeline, "store_parsed_lines", None)  # no night may parse them again
    for night, quarantined, repeated in ((N1, 1, 1), (N2, 2, 3)):
        log = pipeline.dq_rule_log(spark, str(tmp_path), night, lines=lines)
        counts = {r.rule: r.rows_affected for r in log.where("table_name = 'web_events'").collect()}
        assert (counts["lines quarantined"], counts["duplicate event ids removed"]) == (quarantined, repeated)
