"""What customers do on the way to a purchase: visits that share an order's revenue, and stages passed in order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.parse import utc_date
from ledgerline.functions.vocab import FUNNEL_STAGES
from ledgerline.operators.ordered import exact_medians, running_totals
from ledgerline.plans.reports import is_sale
from ledgerline.sources.storage import materialize

CREDIT_DAYS = 30
#: Sessions of one customer whose credit is summed in one task.
BLOCK = 1000


def shared_credit(sales: DataFrame, orders: DataFrame, sessions: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """``session_id, orders, credit``: every order's revenue in equal shares over the customer's recent sessions.

    Shares are whole cents; the cents left over go one each to the latest
    sessions, and an order without a session to the row without ``session_id``,
    so that nothing is lost.

    Orders and sessions never meet in pairs, as a busy customer has far too
    many. A customer's sessions are numbered in time instead. An order then
    covers a run of numbers, found by counting the sessions before either end of
    its time span, and says only where its share begins and ends; running totals
    of these changes are the credit of each session.
    """
    cents = (F.sum("gross_revenue") * 100).cast("bigint").alias("cents")
    sold = sales.where(is_sale()).groupBy("order_id", "customer_id").agg(cents)
    sold = sold.join(orders.select("order_id", "created_at"), "order_id")

    def moments(df: DataFrame, step: int, at: str, session="NULL", order="NULL", cents="NULL") -> DataFrame:
        return df.selectExpr("customer_id", f"{step} AS step", f"{at} AS at", f"CAST({session} AS STRING) AS session_id",
                             f"CAST({order} AS BIGINT) AS order_id", f"CAST({cents} AS BIGINT) AS cents")

    # at the same moment a time span opens before a session starts, and closes after it
    timed = (
        moments(sold, 0, f"created_at - INTERVAL {days * 24} HOURS", order="order_id", cents="cents")
        .unionByName(moments(sessions.where("customer_id IS NOT NULL AND session_start IS NOT NULL"), 1, "session_start", session="session_id"))
        .unionByName(moments(sold, 2, "created_at", order="order_id", cents="cents"))
        .where("at IS NOT NULL").withColumn("day", utc_date("at"))
    )
    numbered = materialize(running_totals(
        timed, ["customer_id"], "day", ["at", "step", "session_id"], {"number": F.when(F.col("step") == 1, 1).otherwise(0)}))

    spans = numbered.where("step != 1").groupBy("customer_id", "order_id", "cents").agg(
        F.min(F.when(F.col("step") == 0, F.col("number"))).alias("before"), F.max("number").alias("last"))
    spans = spans.withColumn("visits", F.col("last") - F.col("before"))
    left_over = F.pmod("cents", "visits")
    shared = spans.where("visits > 0").withColumn("left_over", left_over).withColumn(
        "share", F.expr("(cents - left_over) div visits"))

    def change(number, orders, cents):
        return F.struct(number.alias("number"), F.lit(orders).alias("orders"), cents.cast("bigint").alias("cents"))

    ends = F.col("last") + 1
    changes = shared.select("customer_id", F.explode(F.array(
        change(F.col("before") + 1, 1, F.col("share")), change(ends, -1, -F.col("share")),
        change(ends - F.col("left_over"), 0, F.lit(1)), change(ends, 0, F.lit(-1)),
    )).alias("change")).groupBy("customer_id", "change.number").agg(  # however many orders lie between two sessions
        F.sum("change.orders").alias("orders"), F.sum("change.cents").alias("cents"))
    changes = changes.withColumn("session_id", F.lit(None).cast("string"))
    visits = numbered.where("step = 1").select("customer_id", "number", F.lit(0).alias("orders"), F.lit(0).cast("bigint").alias("cents"), "session_id")
    steps = changes.unionByName(visits).withColumn("block", F.expr(f"number div {BLOCK}"))
    credited = running_totals(steps, ["customer_id"], "block", ["number", F.col("session_id").isNotNull()],
                              {"n": F.col("orders"), "sum": F.col("cents")}).where("session_id IS NOT NULL AND n > 0")
    alone = spans.where("visits = 0").select("cents").unionByName(sold.where("created_at IS NULL").select("cents")).agg(F.count("*").alias("n"), F.sum("cents").alias("sum")).where("n > 0")
    return credited.select("session_id", "n", "sum").unionByName(
        alone.select(F.lit(None).cast("string").alias("session_id"), "n", "sum")
    ).select("session_id", F.col("n").cast("bigint").alias("orders"),
             (F.col("sum").cast("decimal(31,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(33,2)").alias("credit"))


def funnel_in_order(events: DataFrame, stages=FUNNEL_STAGES) -> DataFrame:
    """``stage, step, sessions, median_seconds``: sessions that pass the stages one after the other.

    A session reaches a stage at its first such event since the stage before.
    Each stage is one join and one minimum per session, so a session of any
    length never has to fit in a task.
    """
    timed = events.where(F.col("event_ts").isNotNull() & F.col("event_type").isin(*stages))
    timed = materialize(timed.select("session_id", "event_type", F.unix_micros("event_ts").alias("at")))
    reached = timed.where(F.col("event_type") == stages[0]).groupBy("session_id").agg(F.min("at").alias("since"))
    passed = [reached.select(F.lit(1).alias("step"), F.lit(None).cast("bigint").alias("waited"))]
    for step, stage in enumerate(stages[1:], 2):
        later = timed.where(F.col("event_type") == stage).join(reached, "session_id").where("at >= since")
        found = materialize(later.groupBy("session_id", "since").agg(F.min("at").alias("at")))
        passed.append(found.select(F.lit(step).alias("step"), (F.col("at") - F.col("since")).alias("waited")))
        reached = found.select("session_id", F.col("at").alias("since"))
    waits = passed[0]
    for more in passed[1:]:
        waits = waits.unionByName(more)
    waits = materialize(waits)

    counts = waits.groupBy("step").agg(F.count("*").alias("sessions"))
    medians = exact_medians(waits, "step", "waited").select("step", (F.col("median") / 1_000_000).alias("median_seconds"))
    every = events.sparkSession.createDataFrame([(s, i) for i, s in enumerate(stages, 1)], "stage string, step int")
    return every.join(counts, "step", "left").join(medians, "step", "left").select(
        "stage", "step", F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"), "median_seconds")
