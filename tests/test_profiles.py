import datetime as dt

from ledgerline.operators import profile


def test_value_frequencies_limit_orders_by_count_then_value_nulls_last(spark):
    df = spark.createDataFrame([("b",), ("a",), ("a",), ("c",), ("c",), (None,), (None,), (" a",)], "city string")
    top = [(r.value, r.rows) for r in profile.value_frequencies(df, "city", "raw_customers", limit=3).collect()]
    assert sorted(top, key=lambda x: (-x[1], x[0] is None, x[0] or "")) == [("a", 2), ("c", 2), (None, 2)]
    everything = {r.value: r.rows for r in profile.value_frequencies(df, "city", "raw_customers").collect()}
    assert everything == {"a": 2, "b": 1, "c": 2, None: 2, " a": 1}


def test_duplicate_profile_counts_null_as_one_key(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "order_id long")
    r = profile.profile_duplicates(df, ["order_id"], "raw_payments").first()
    assert (r.total_rows, r.distinct_keys, r.repeated_keys, r.key_columns) == (5, 3, 2, "order_id")


def test_late_event_lag_in_days(spark):
    events = spark.createDataFrame(
        [("e1", dt.datetime(2026, 1, 1, 23, 59, tzinfo=dt.timezone.utc), dt.date(2026, 1, 2)),
         ("e2", dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc), dt.date(2026, 1, 4)),
         ("e3", None, dt.date(2026, 1, 4))],
        "event_id string, event_ts timestamp, ingest_date date")
    assert sorted(tuple(r) for r in profile.late_event_profile(events).collect()) == [(-1, 1), (1, 1)]
