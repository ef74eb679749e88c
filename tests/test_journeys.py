"""Credit for visits, stages in order, medians and unusual days against plain Python versions on built rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

import pytest

from ledgerline.operators.ordered import exact_medians, running_totals
from ledgerline.plans import journeys, outliers
from pyspark.sql import functions as F

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
SALES = "order_id long, customer_id long, order_date date, gross_revenue decimal(23,2), status string"


def at(hours):
    return START + dt.timedelta(hours=hours)


def plain_credit(sales, orders, sessions):
    cents, customer, created = defaultdict(int), {}, dict(orders)
    for order, who, _, revenue, status in sales:
        if status not in (None, "Cancelled"):
            cents[order] += int(revenue * 100)
            customer[order] = who
    credit = defaultdict(lambda: [0, 0])
    for order, total in cents.items():
        end = created[order]
        recent = sorted((start, s) for s, who, start in sessions
                        if who == customer[order] and start and end and end - dt.timedelta(days=30) <= start <= end)
        for place, (_, session) in enumerate(reversed(recent)):
            credit[session][0] += 1
            credit[session][1] += total // len(recent) + (place < total % len(recent))
        if not recent:
            credit[None][0] += 1
            credit[None][1] += total
    return {s: (n, Decimal(c) / 100) for s, (n, c) in credit.items()}


@pytest.mark.parametrize("block", [1000, 3])
def test_credit_equals_sharing_each_order_alone(spark, monkeypatch, block):
    monkeypatch.setattr(journeys, "BLOCK", block)
    rng = random.Random(block)
    # customer 1 is busy; moments repeat, and some lie exactly 30 days apart
    who = lambda: rng.choice([1, 1, 1, 2, 3])
    sessions = [(f"s{i}", rng.choice([who(), None]) if i % 9 == 0 else who(), at(rng.randrange(0, 2000, 24)) if i % 7 else None) for i in range(120)]
    orders = [(i, at(rng.randrange(0, 2400, 24)) if i % 11 else None) for i in range(70)]
    owner = {i: who() for i, _ in orders}
    sales = [(i, owner[i], START.date(), Decimal(rng.randrange(0, 3000)) / 100, rng.choice(["Delivered", "Returned", "Cancelled", None, "Placed"]))
             for i, _ in orders for _ in range(2)]
    got = journeys.shared_credit(
        spark.createDataFrame(sales, SALES), spark.createDataFrame(orders, "order_id long, created_at timestamp"),
        spark.createDataFrame(sessions, "session_id string, customer_id long, session_start timestamp")).collect()
    assert {r.session_id: (r.orders, r.credit) for r in got} == plain_credit(sales, orders, sessions)
    assert sum(r.credit for r in got) == sum(s[3] for s in sales if s[4] not in (None, "Cancelled"))


def test_stages_count_only_in_order(spark):
    rng = random.Random(3)
    kinds = ["page_view", "product_view", "add_to_cart", "checkout", "purchase"]
    events = [(f"s{rng.randrange(60)}", rng.choice(kinds), at(rng.randrange(40) / 7) if rng.random() > 0.05 else None) for _ in range(900)]
    waits, reached = [[] for _ in kinds[1:]], [0] * 4
    for session in {e[0] for e in events}:
        now = None
        for step, kind in enumerate(kinds[1:]):
            later = [t for s, k, t in events if s == session and k == kind and t and (now is None or t >= now)]
            if not later:
                break
            reached[step] += 1
            waits[step].append(((min(later) - now) if now else dt.timedelta()).total_seconds())
            now = min(later)
    table = spark.createDataFrame(events, "session_id string, event_type string, event_ts timestamp")
    got = {r.step: r for r in journeys.funnel_in_order(table).collect()}
    assert [got[i].sessions for i in (1, 2, 3, 4)] == reached and got[1].median_seconds is None
    assert all(abs(got[i].median_seconds - median(waits[i - 1])) < 1e-6 for i in (2, 3, 4))
    none = journeys.funnel_in_order(table.limit(0)).collect()
    assert [(r.sessions, r.median_seconds) for r in none] == [(0, None)] * 4


def test_totals_and_medians_of_a_long_sequence(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aab"), i, rng.choice([None, rng.randrange(-50, 50)])) for i in range(500)]
    table = spark.createDataFrame(rows, "key string, at int, value int").withColumn("part", F.expr("at div 37"))
    total = running_totals(table, ["key"], "part", ["at"], {"total": F.col("value")})
    for r in total.collect():
        assert r.total == sum(v or 0 for k, i, v in rows if k == r.key and i <= r.at)
    for parts in (1, 7, 256):
        got = {r.key: r["median"] for r in exact_medians(table, "key", "value", parts).collect()}
        assert got == {k: median(v for key, _, v in rows if key == k and v is not None) for k in "ab"}


def test_unusual_days_stand_out_from_four_weeks(spark):
    rng, day = random.Random(6), START.date()
    days = {day + dt.timedelta(days=i): Decimal(rng.randrange(90_00, 110_00)) / 100 for i in range(100)}
    days[day + dt.timedelta(days=60)] = Decimal("900.00")
    days[day + dt.timedelta(days=5)] = Decimal("900.00")  # too early to compare
    del days[day + dt.timedelta(days=70)]
    rows = [(1, 1, d, revenue, "Delivered") for d, revenue in days.items()] + [(2, 1, day + dt.timedelta(days=70), Decimal(50), "Cancelled")]
    want = {}
    for i in range(28, 100):
        recent = [days.get(day + dt.timedelta(days=i - k), Decimal(0)) for k in range(1, 29)]
        usual = median(recent)
        spread, own = median(abs(v - usual) for v in recent), days.get(day + dt.timedelta(days=i), Decimal(0))
        if abs(own - usual) > 5 * spread:
            want[day + dt.timedelta(days=i)] = (own, usual, spread)
    sales = spark.createDataFrame(rows, SALES)
    got = {r.order_date: (r.gross_revenue, r.median_revenue, r.spread) for r in outliers.revenue_outliers(sales).collect()}
    assert got == want and {day + dt.timedelta(days=60), day + dt.timedelta(days=70)} <= set(got)
    assert outliers.revenue_outliers(sales.limit(0)).count() == 0


def test_any_difference_counts_where_all_days_are_equal(spark):
    day = START.date()
    rows = [(i, 1, day + dt.timedelta(days=i), Decimal("10.01" if i == 30 else "10.00"), "Placed") for i in range(32)]
    assert [r.order_date for r in outliers.revenue_outliers(spark.createDataFrame(rows, SALES)).collect()] == [day + dt.timedelta(days=30)]
