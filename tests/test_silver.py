import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import gold, reports, silver

UTC = dt.timezone.utc
T = dt.datetime(2026, 3, 1, 10, 0, tzinfo=UTC)
ORDERS = ("order_id long, customer_id long, order_date date, status string, order_amount decimal(12,2), "
          "created_at timestamp, updated_at timestamp, ingest_date date")


def test_orders_latest_version_status_and_placeholder_date(spark):
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    raw = spark.createDataFrame([
        (1, 10, dt.date(2026, 3, 1), " placed", Decimal("5.00"), T, T, d1),
        (1, 10, dt.date(2026, 3, 1), "SHIPPED\t", Decimal("5.00"), T, T + dt.timedelta(hours=1), d2),
        # two versions with equal change time in one batch: the smaller raw values win
        (2, 11, dt.date(1900, 1, 1), "canceled", Decimal("7.00"), dt.datetime(2025, 6, 1, 23, 59, 59, tzinfo=UTC), T, d1),
        (2, 11, dt.date(1900, 1, 1), "delivered", Decimal("7.00"), dt.datetime(2025, 6, 1, 23, 59, 59, tzinfo=UTC), T, d1),
        (None, 12, dt.date(2026, 3, 1), "Placed", Decimal("1.00"), T, T, d1),
    ], ORDERS)
    got = {r.order_id: r for r in silver.silver_orders(raw).collect()}
    assert set(got) == {1, 2}
    assert got[1].status == "Shipped"
    assert got[2].status == "Cancelled" and got[2].order_date == dt.date(2025, 6, 1)


def test_night_by_night_equals_one_rebuild(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    days = sorted(r[0] for r in raw.select("ingest_date").distinct().collect())
    chunks = [days[i:i + 150] for i in range(0, len(days), 150)]
    table = None
    for chunk in chunks:
        table = silver.apply_order_batch(table, raw.where(F.col("ingest_date").isin(chunk))).checkpoint()
    rebuilt = silver.silver_orders(raw)
    assert table.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(table).count() == 0
    replayed = silver.apply_order_batch(table, raw.where(F.col("ingest_date") == days[-1]))
    assert replayed.exceptAll(table).count() == 0


def test_clickstream_quarantine_reasons_and_kept_fields(spark):
    # made-up clickstream lines for the test, including deliberately broken ones
    lines = spark.createDataFrame([
        ('{"event_id":"e1","session_id":"s1","product_id":"abc","event_type":" Add to_cart"}',),
        ('{"event_id":"e2","sess',),
        ('',),
        ('   ',),
        ('{"session_id":"s1"}',),
        ('{"event_id":null}',),
        ('[1,2]',),
    ], "value string").withColumn("ingest_date", F.lit(dt.date(2026, 1, 2)))
    q = {r.value: r.reason for r in silver.web_events_quarantine(lines).collect()}
    assert q == {'{"event_id":"e2","sess': "malformed", "": "blank", "   ": "blank",
                 '{"session_id":"s1"}': "no_event_id", '{"event_id":null}': "no_event_id", "[1,2]": "malformed"}
    products = spark.createDataFrame([(1,)], "product_id long")
    kept = silver.silver_web_events(lines, products).collect()
    assert [(r.event_id, r.product_id, r.event_type) for r in kept] == [("e1", None, "add to_cart")]


def test_event_rules_blank_bot_unknown_product_and_first_delivery(spark):
    # made-up clickstream lines and user agents for the test
    def line(eid, sid, agent=None, product=None, ts="2026-01-01T00:00:00Z"):
        pid = "null" if product is None else product
        agent = "null" if agent is None else f'"{agent}"'
        sid = "null" if sid is None else f'"{sid}"'
        return (f'{{"event_id":"{eid}","session_id":{sid},"user_agent":{agent},"product_id":{pid},'
                f'"event_ts":"{ts}","event_type":"page_view"}}')
    d1, d2 = dt.date(2026, 1, 2), dt.date(2026, 1, 3)
    lines = spark.createDataFrame([
        (line("a", "s1"), d1), (line("a", "s1", ts="2026-01-02T00:00:00Z"), d2),
        (line("b", " "), d1), (line("c", None), d1),
        (line("d", "s2"), d1), (line("e", "s2", agent="SomeCrawler/1.0"), d2),
        (line("f", "s3", product=1), d1), (line("g", "s3", product=99), d1), (line("h", "s3", product=-1), d1),
    ], "value string, ingest_date date")
    products = spark.createDataFrame([(1,)], "product_id long")
    cleaned = silver.clean_web_events(lines, products)
    kept = {(r.event_id, r.event_ts) for r in cleaned.table.collect()}
    assert kept == {("a", dt.datetime(2026, 1, 1)), ("f", dt.datetime(2026, 1, 1))}
    counts = cleaned.audit.agg(*[e.alias(n) for n, e in cleaned.rules.items()]).first().asDict()
    assert counts == {"duplicate event ids removed": 1, "blank sessions dropped": 2,
                      "bot session events dropped": 2, "unknown product events dropped": 2}


def test_sessions_flags_are_independent_and_late_login_fills_customer(spark):
    events = spark.createDataFrame([
        ("s1", None, "purchase", dt.datetime(2026, 1, 1, 23, 59, tzinfo=UTC), "mobile", None),
        ("s1", 7, "page_view", dt.datetime(2026, 1, 2, 0, 5, tzinfo=UTC), None, "google"),
    ], "session_id string, customer_id long, event_type string, event_ts timestamp, device string, utm_source string")
    s = gold.fact_web_sessions(events).first()
    assert (s.session_date, s.customer_id, s.device, s.events) == (dt.date(2026, 1, 1), 7, "mobile", 2)
    assert (s.reached_add_to_cart, s.reached_purchase) == (0, 1)


def test_revenue_definition(spark):
    sales = spark.createDataFrame(
        [("Delivered", Decimal("100")), ("Returned", Decimal("30")), ("Cancelled", Decimal("50")), (None, Decimal("7"))],
        "status string, gross_revenue decimal(23,2)").withColumn("order_date", F.lit(dt.date(2026, 1, 1)))
    r = reports.revenue_summary(sales).first()
    assert (r.gross_revenue, r.returned_revenue, r.net_revenue) == (Decimal("130.00"), Decimal("30.00"), Decimal("100.00"))
    empty = reports.revenue_summary(sales, through="2000-01-01").first()
    assert empty.gross_revenue == Decimal("0.00")


def test_first_order_counts_cancelled_and_none_is_null(spark):
    customers = spark.createDataFrame([(1, "a", "Pune", dt.date(2025, 5, 17), False), (2, "b", None, dt.date(2025, 1, 1), False),
                                       (3, "qa", None, dt.date(2025, 1, 1), None)],
                                      "customer_id long, customer_name string, city string, signup_date date, is_test boolean")
    orders = spark.createDataFrame([(1, dt.date(2025, 6, 1), "Cancelled"), (1, dt.date(2025, 7, 1), "Delivered")],
                                   "customer_id long, order_date date, status string")
    got = {r.customer_id: (r.signup_cohort, r.first_order_date) for r in gold.dim_customer(customers, orders).collect()}
    assert got == {1: (dt.date(2025, 5, 1), dt.date(2025, 6, 1)), 2: (dt.date(2025, 1, 1), None)}


def test_text_or_a_second_object_after_the_first_is_malformed(spark):
    good = '{"event_id":"a","utm_source":"x}y"}'
    lines = [good, good + "  ", '{"event_id":"a"} tail', '{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"},{"event_id":"b"}', '{"session_id":"s"} tail']
    table = spark.createDataFrame([(x, dt.date(2026, 7, 1)) for x in lines], "value string, ingest_date date")
    rows = {r.value: r.reason for r in silver.parse_lines(table).collect()}
    assert [rows[x] for x in lines] == [None, None, *["malformed"] * 4]


def test_cleaning_compares_repeated_events_only(spark, tmp_path):
    def line(i, session, second, agent="app"):  # made up for the test
        return (f'{{"event_id":"e{i}","session_id":"{session}","event_ts":"2026-01-01T00:00:{second:02}Z","user_agent":"{agent}"}}',
                dt.date(2026, 1, 1 + second % 3))

    rows = [line(i, f"s{i % 7}", i % 60) for i in range(60)] + [line(i, f"s{i % 5}", i % 7) for i in range(0, 60, 9)]
    rows += [line(99, "s3", 1, "Googlebot"), line(98, "s4", 2, "Googlebot"), line(98, "s6", 0)]
    silver.parse_lines(spark.createDataFrame(rows, "value string, ingest_date date")).write.parquet(f"{tmp_path}/lines")
    lines, products = spark.read.parquet(f"{tmp_path}/lines"), spark.createDataFrame([], "product_id long")

    def store(df, name):
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    plain, stored = silver.clean_web_events(lines, products), silver.clean_web_events(lines, products, store=store)
    assert sorted(stored.table.collect(), key=str) == sorted(plain.table.collect(), key=str)
    counts = [c.audit.agg(*[rule.alias(name) for name, rule in c.rules.items()]).first() for c in (plain, stored)]
    assert counts[0] == counts[1] and counts[0]["duplicate event ids removed"] == 8
    once = silver.first_deliveries(silver.parse_clickstream(lines), repeated=store(silver.repeated_ids(lines), "ids"))
    plan = once._jdf.queryExecution().executedPlan().toString().split("Union")[1].split("Window")[0]
    assert "Exchange hashpartitioning" not in plan


def test_short_lists_of_keys_spare_the_events_a_shuffle(spark, tmp_path):
    # made up for the test
    rows = [(f'{{"event_id":"e{i % 9}","session_id":"s{i % 4}","product_id":{i % 3},"user_agent":"app"}}', dt.date(2026, 1, 1)) for i in range(12)]
    silver.parse_lines(spark.createDataFrame(rows, "value string, ingest_date date")).write.parquet(f"{tmp_path}/lines")

    def store(df, name):
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every list is too long for Spark's own limit
    try:
        cleaned = silver.clean_web_events(spark.read.parquet(f"{tmp_path}/lines"), spark.range(2).toDF("product_id"), store=store)
        plan = cleaned.table._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joins = [row for row in plan.splitlines() if "SortMergeJoin" in row]
    assert not [row for row in joins if "Inner" not in row], joins  # the inner one counts repeated events
    assert cleaned.table.count() == 6
