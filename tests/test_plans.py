"""Physical plans: filters reach the scan, partitions are pruned, nothing runs in Python."""

import datetime as dt

from ledgerline.jobs import quality, reporting
from ledgerline.plans.silver import parse_clickstream, quarantined_lines
from ledgerline.sources import dated


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_read_prunes_partitions(spark, sf001, tmp_path):
    root = str(tmp_path / "raw_order_items")
    items = spark.read.parquet(f"{sf001}/raw_order_items.parquet")
    dated.write_dated_partitions(items.where("ingest_date >= '2026-06-25'"), root)
    batch = dated.read_batch(spark, root, "2026-06-30", "2026-06-30", items.drop("ingest_date").schema)
    assert "PartitionFilters: [isnotnull(ingest_date" in plan(batch)
    assert batch.count() == items.where("ingest_date = '2026-06-30'").count()
    missing = dated.read_batch(spark, str(tmp_path / "nothing_here"), "2030-01-01", None, items.drop("ingest_date").schema)
    assert missing.count() == 0


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(quality.check_condition(spark, sf001))
    assert "ReadSchema: struct<unit_price:decimal(10,2)>" in text
    assert "ReadSchema: struct<amount:decimal(12,2)>" in text
    assert "ReadSchema: struct<created_at:timestamp,updated_at:timestamp>" in text


def test_no_python_evaluation(spark, sf001):
    jobs = [reporting.fact_sales, reporting.fact_web_sessions, reporting.revenue_by_city, reporting.funnel_by_source,
            reporting.approx_daily_sessions, quality.checkpoint_totals, quality.gold_tests, quality.count_defects]
    for job in jobs:
        text = plan(job(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_clickstream_lines_are_parsed_once(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/raw_clickstream.parquet")
    assert plan(parse_clickstream(lines)).count("from_json") == 1
    assert plan(quarantined_lines(lines)).count("from_json") == 1
