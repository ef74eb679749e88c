"""The clickstream stream over two landed days with a restart between them."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import gold, silver
from ledgerline.streaming import clickstream

D1, D2 = dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def line(eid, sid, ts, event_type="page_view", agent="Mozilla/5.0", product=None):
    return json.dumps({"event_id": eid, "session_id": sid, "customer_id": None, "event_type": event_type,
                       "event_ts": ts, "product_id": product, "order_id": None, "device": "mobile",
                       "user_agent": agent, "utm_source": "google"})


# made-up clickstream lines for the test, including a broken one and a crawler agent
DAY1 = [line("e1", "s1", "2026-01-01T10:00:00Z"), line("e2", "s1", "2026-01-01T10:05:00Z", "product_view", product=1),
        line("e3", "s2", "2026-01-01T11:00:00Z")]
DAY2 = [line("e1", "s1", "2026-01-01T10:30:00Z"), line("e4", "s2", "2026-01-01T11:01:00Z", agent="ExampleBot/1.0"),
        line("e5", "s1", "2026-01-01T09:00:00Z", "purchase"), '{"event_id":"e6","sess']


def land(spark, root, day, values):
    spark.createDataFrame([(v, day) for v in values], "value string, ingest_date date") \
        .write.mode("append").partitionBy("ingest_date").parquet(root)


def test_stream_with_restart_equals_batch(spark, tmp_path):
    landing, tables = str(tmp_path / "landing"), clickstream.ClickstreamTables(str(tmp_path / "tables"))
    products = spark.createDataFrame([(1,)], "product_id long")

    def run():
        clickstream.start_clickstream(spark, landing, tables, products,
                                      max_files_per_trigger=1).awaitTermination()

    land(spark, landing, D1, DAY1)
    run()
    land(spark, landing, D2, DAY2)
    run()
    run()

    lines = spark.createDataFrame([(v, D1) for v in DAY1] + [(v, D2) for v in DAY2], "value string, ingest_date date")
    batch_events = silver.silver_web_events(lines, products)
    streamed = tables.events(spark)
    assert sorted(streamed.collect()) == sorted(batch_events.collect())
    events = {r.event_id: r.event_ts for r in streamed.collect()}
    assert events == {"e1": dt.datetime(2026, 1, 1, 10, 0), "e2": dt.datetime(2026, 1, 1, 10, 5),
                      "e5": dt.datetime(2026, 1, 1, 9, 0)}

    sessions = tables.sessions(spark)
    assert sorted(sessions.collect()) == sorted(gold.fact_web_sessions(batch_events).collect())
    s1 = sessions.where(F.col("session_id") == "s1").first()
    assert (s1.session_start, s1.events, s1.reached_product_view, s1.reached_purchase) == (
        dt.datetime(2026, 1, 1, 9, 0), 3, 1, 1)
    quarantined = tables.quarantine(spark).collect()
    assert [(r.value, r.reason) for r in quarantined] == [('{"event_id":"e6","sess', "malformed")]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("writes_done", [0, 1, 2, 3])
def test_a_batch_stopped_between_writes_changes_nothing_until_its_rerun(spark, tmp_path, monkeypatch, writes_done):
    tables = clickstream.ClickstreamTables(str(tmp_path / "tables"))
    products = spark.createDataFrame([(1,)], "product_id long")
    # e7 is first delivered without a session and then again in s1; e2 moves to another session too late to count
    day1 = DAY1 + [line("e7", None, "2026-01-01T12:00:00Z")]
    day2 = DAY2 + [line("e7", "s1", "2026-01-01T12:00:00Z"), line("e2", "s3", "2026-01-01T10:05:00Z")]
    first, second = (spark.createDataFrame([(v, d) for v in values], "value string, ingest_date date")
                     for d, values in ((D1, day1), (D2, day2)))
    clickstream.process_batch(spark, tables, products, first, 0)
    before = sorted(tables.events(spark).collect())
    assert before == sorted(silver.silver_web_events(first, products).collect())

    store, done = clickstream.store_batch, []

    def stop_later(rows, path):
        if len(done) == writes_done:
            # the write itself stops halfway: some rows are there, but no sign of success
            spark.range(1).write.parquet(path)
            (tmp_path / path / "_SUCCESS").unlink()
            raise Stopped
        done.append(path)
        store(rows, path)

    monkeypatch.setattr(clickstream, "store_batch", stop_later)
    with pytest.raises(Stopped):
        clickstream.process_batch(spark, tables, products, second, 1)
    assert sorted(tables.events(spark).collect()) == before

    monkeypatch.setattr(clickstream, "store_batch", store)
    clickstream.process_batch(spark, tables, products, second, 1)
    expected = silver.silver_web_events(first.unionByName(second), products)
    assert sorted(tables.events(spark).collect()) == sorted(expected.collect())
    assert sorted(tables.sessions(spark).collect()) == sorted(gold.fact_web_sessions(expected).collect())


def test_batches_do_not_shuffle_the_history_to_look_up_keys(spark, tmp_path, monkeypatch):
    plans, write = {}, clickstream.store_batch

    def noted(rows, path):
        plans[path.split("/")[-2]] = rows._jdf.queryExecution().executedPlan().toString()
        write(rows, path)

    monkeypatch.setattr(clickstream, "store_batch", noted)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every list is too long for Spark's own limit
    try:
        lines = spark.createDataFrame([(v, D1) for v in DAY1 + DAY2], "value string, ingest_date date")
        tables = clickstream.ClickstreamTables(str(tmp_path / "tables"))
        clickstream.process_batch(spark, tables, spark.createDataFrame([(1,)], "product_id long"), lines, 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" not in plans["session_events"]
    assert {r.event_id for r in tables.events(spark).collect()} == {"e1", "e2", "e5"}
