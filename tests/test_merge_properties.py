"""Merging change batches night by night, in any grouping, equals one rebuild from all of them."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.plans import silver

UTC = dt.timezone.utc
SCHEMA = ("order_id long, customer_id long, order_date date, status string, order_amount decimal(12,2), "
          "created_at timestamp, updated_at timestamp, ingest_date date")
BASE = dt.datetime(2026, 1, 1, tzinfo=UTC)

rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),            # order id, sometimes missing
        st.integers(1, 3),                                  # customer
        st.sampled_from([dt.date(2026, 1, 1), dt.date(1900, 1, 1)]),
        st.sampled_from(["Placed", " shipped", "CANCELED", "delivred"]),
        st.sampled_from([Decimal("1.00"), Decimal("2.50")]),
        st.integers(0, 2),                                  # change time, with ties
        st.integers(0, 3),                                  # night it landed
    ),
    min_size=1, max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows, cut=st.integers(0, 3))
def test_any_grouping_of_nights_gives_the_rebuild(spark, rows, cut):
    data = [
        (oid, cust, od, status, amount, BASE, BASE + dt.timedelta(hours=ver), dt.date(2026, 1, 2) + dt.timedelta(days=night))
        for oid, cust, od, status, amount, ver, night in rows
    ]
    raw = spark.createDataFrame(data, SCHEMA)
    rebuilt = sorted(silver.silver_orders(raw).collect())

    nightly = None
    for night in range(4):
        batch = raw.where(F.col("ingest_date") == F.lit(dt.date(2026, 1, 2) + dt.timedelta(days=night)))
        nightly = silver.apply_order_batch(nightly, batch)
    assert sorted(nightly.collect()) == rebuilt

    first_nights = F.col("ingest_date") <= F.lit(dt.date(2026, 1, 2) + dt.timedelta(days=cut))
    two_runs = silver.apply_order_batch(silver.apply_order_batch(None, raw.where(first_nights)), raw.where(~first_nights))
    assert sorted(two_runs.collect()) == rebuilt
    assert sorted(silver.apply_order_batch(two_runs, raw).collect()) == rebuilt


ITEMS = ("order_item_id long, order_id long, product_id long, quantity int, item_price decimal(10,2), "
         "created_at timestamp, ingest_date date")
item_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),            # line id, sometimes missing
        st.integers(1, 2), st.integers(1, 2), st.integers(1, 2),
        st.sampled_from([Decimal("1.00"), Decimal("9.99")]),
        st.integers(0, 1),                                  # creation second, with ties
        st.integers(0, 3),                                  # night it landed
    ),
    min_size=1, max_size=20,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=item_rows, cut=st.integers(0, 3))
def test_line_inserts_in_any_grouping_give_the_rebuild(spark, rows, cut):
    data = [(lid, oid, pid, qty, price, BASE + dt.timedelta(seconds=sec), dt.date(2026, 1, 2) + dt.timedelta(days=night))
            for lid, oid, pid, qty, price, sec, night in rows]
    raw = spark.createDataFrame(data, ITEMS)
    rebuilt = sorted(silver.silver_order_items(raw).collect())
    nightly = None
    for night in range(4):
        nightly = silver.apply_order_item_batch(
            nightly, raw.where(F.col("ingest_date") == F.lit(dt.date(2026, 1, 2) + dt.timedelta(days=night))))
    assert sorted(nightly.collect()) == rebuilt
    first = F.col("ingest_date") <= F.lit(dt.date(2026, 1, 2) + dt.timedelta(days=cut))
    two = silver.apply_order_item_batch(silver.apply_order_item_batch(None, raw.where(first)), raw.where(~first))
    assert sorted(two.collect()) == rebuilt
    assert sorted(silver.apply_order_item_batch(two, raw).collect()) == rebuilt
