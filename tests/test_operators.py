import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators.dedup import asc, desc, pick_one
from ledgerline.operators.joins import drop_bot_sessions, keep_known, keep_known_or_null
from ledgerline.operators.merge import insert_if_absent, upsert_if_newer

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_pick_one_orders_with_nulls_last_and_keeps_null_keys(spark):
    df = spark.createDataFrame(
        [(1, None, "b"), (1, 5, "z"), (1, 5, "a"), (None, 1, "x"), (None, 2, "y")], "k long, v long, s string"
    )
    got = rows(pick_one(df, ["k"], [desc("v"), asc("s")]), "k")
    assert got == [(None, 2, "y"), (1, 5, "a")]


def test_pick_one_is_independent_of_partitioning(spark):
    df = spark.range(2000).select((F.col("id") % 7).alias("k"), (F.col("id") * 31 % 101).alias("v"))
    one = rows(pick_one(df.repartition(1), ["k"], [desc("v")]), "k")
    many = rows(pick_one(df.repartition(13), ["k"], [desc("v")]), "k")
    assert one == many


def test_upsert_replaces_only_strictly_newer(spark):
    schema = "id long, v string, ts timestamp"
    target = spark.createDataFrame([(1, "old", T0), (2, "old", T0), (3, "old", T0)], schema)
    batch = spark.createDataFrame(
        [(1, "newer", T0 + dt.timedelta(seconds=1)), (2, "equal", T0), (3, "older", T0 - dt.timedelta(1)),
         (4, "new", T0)], schema)
    merged = upsert_if_newer(target, batch, ["id"], "ts")
    assert [(r.id, r.v) for r in merged.orderBy("id").collect()] == [(1, "newer"), (2, "old"), (3, "old"), (4, "new")]
    again = upsert_if_newer(merged, batch, ["id"], "ts")
    assert rows(again, "id") == rows(merged, "id")


def test_insert_if_absent_never_updates(spark):
    target = spark.createDataFrame([(1, "kept")], "id long, v string")
    batch = spark.createDataFrame([(1, "changed"), (2, "new")], "id long, v string")
    assert rows(insert_if_absent(target, batch, ["id"]), "id") == [(1, "kept"), (2, "new")]


def test_known_and_known_or_null(spark):
    parent = spark.createDataFrame([(1,)], "product_id long")
    child = spark.createDataFrame([(1,), (2,), (None,)], "product_id long")
    assert rows(keep_known(child, parent, "product_id"), "product_id") == [(1,)]
    assert rows(keep_known_or_null(child, parent, "product_id"), "product_id") == [(None,), (1,)]


def test_one_bot_event_removes_its_whole_session(spark):
    # made-up user agents for the test
    events = spark.createDataFrame(
        [("s1", "Mozilla"), ("s1", "Googlebot/2.1"), ("s1", None), ("s2", None), ("s3", "python-requests/2.31")],
        "session_id string, user_agent string")
    assert rows(drop_bot_sessions(events), "session_id") == [("s2", None)]
