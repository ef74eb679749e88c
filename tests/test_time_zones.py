"""UTC dates and months must not depend on the session time zone."""

from ledgerline.jobs import reporting


def collect_sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_ignore_the_session_time_zone(spark, sf001):
    jobs = [reporting.funnel_by_day, reporting.payment_method_mix, reporting.silver_orders, reporting.approx_daily_sessions]
    in_utc = {job.__name__: collect_sorted(job(spark, sf001)) for job in jobs}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for job in jobs:
            assert collect_sorted(job(spark, sf001)) == in_utc[job.__name__], job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_results_ignore_the_shuffle_partition_count(spark, sf001):
    jobs = [reporting.fact_sales, reporting.fact_web_sessions, reporting.silver_payments, reporting.top_products]
    base = {job.__name__: collect_sorted(job(spark, sf001)) for job in jobs}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for job in jobs:
            assert collect_sorted(job(spark, sf001)) == base[job.__name__], job.__name__
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
