"""Silver: raw snapshots, change batches, feeds and clickstream lines made clean and current.

Every function is a pure DataFrame transformation. The rebuild functions read
the whole history at once; they give the same table as applying the nightly
batches one by one (``apply_*_batch``), because the row order used to pick a
winner puts the earliest batch first among equal versions, exactly as an
upsert that only replaces on a strictly newer version would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.parse import parse_event_time
from ledgerline.functions.text import WHITESPACE_CLASS, is_blank, norm
from ledgerline.functions.vocab import (
    BOT_AGENT_PATTERN,
    CATEGORY_MAP,
    CHANNEL_MAP,
    CITY_MAP,
    METHOD_MAP,
    QA_EMAIL_SUFFIX,
    STATUS_MAP,
)
from ledgerline.operators.clean import (
    conform_schema,
    conform_values,
    extract_numbers,
    flag_test_accounts,
    normalize_text,
    parse_dates,
    repair_placeholder_date,
    require_values,
)
from ledgerline.operators.dedup import asc, desc, drop_exact_duplicates, pick_one
from ledgerline.operators.joins import bot_sessions, key_list
from ledgerline.operators.merge import insert_if_absent, upsert_if_newer
from ledgerline.plans.audit import Cleaned

PLACEHOLDER_DATE = dt.date(1900, 1, 1)

CLICKSTREAM_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_ts", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("device", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("utm_source", T.StringType()),
    ]
)

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "email", "city", "signup_date", "updated_at", "is_test"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "unit_price", "updated_at"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "order_amount", "created_at", "updated_at"]
PAYMENT_COLUMNS = ["payment_id", "order_id", "amount", "method", "paid_at", "updated_at"]
ORDER_ITEM_COLUMNS = ["order_item_id", "order_id", "product_id", "quantity", "item_price", "created_at"]
SUPPLIER_PRICE_COLUMNS = ["product_id", "supplier_name", "supplier_cost", "effective_date", "ingest_date"]
MARKETING_COLUMNS = ["spend_date", "campaign", "channel", "clicks", "spend_amount", "ingest_date"]
WEB_EVENT_COLUMNS = [f.name for f in CLICKSTREAM_SCHEMA.fields]
SUPPLIER_PRICE_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("supplier_cost", T.DecimalType(12, 2)),
    T.StructField("effective_date", T.DateType()),
    T.StructField("ingest_date", T.DateType()),
])
ORDER_ITEM_SCHEMA = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("item_price", T.DecimalType(12, 2)),
    T.StructField("created_at", T.TimestampType()),
])
QUARANTINE_COLUMNS = ["value", "reason"]


def up_to(df: DataFrame, run_date: dt.date | str | None, column: str = "ingest_date") -> DataFrame:
    """Rows landed on or before ``run_date``; all rows when it is None."""
    if run_date is None:
        return df
    return df.where(F.col(column) <= F.lit(run_date).cast("date"))


def latest_snapshot(df: DataFrame, run_date: dt.date | str | None = None) -> DataFrame:
    """The rows of the newest ``ingest_date`` on or before ``run_date``, without that column.

    The newest date is a scalar subquery, so on a date-partitioned table the
    scan only opens that one folder.
    """
    candidates = up_to(df, run_date)
    newest = candidates.select(F.max("ingest_date")).scalar()
    return candidates.where(F.col("ingest_date") == newest).drop("ingest_date")


# --- full-snapshot dimensions ---------------------------------------------------------------


def clean_customer_rows(rows: DataFrame, keys: list[str], cities=CITY_MAP,
                        qa_suffix: str = QA_EMAIL_SUFFIX) -> DataFrame:
    """One cleaned row per ``keys``, the one updated last."""
    one = pick_one(require_values(rows, ["customer_id"]), keys, [desc("updated_at")])
    cleaned = normalize_text(conform_values(one, "city", cities), ["email"], lower=True, collapse=False)
    return flag_test_accounts(cleaned, "email", qa_suffix)


def clean_customers(raw: DataFrame, run_date=None, cities=CITY_MAP, qa_suffix: str = QA_EMAIL_SUFFIX) -> Cleaned:
    """Customers of one snapshot: city conformed, e-mail cleaned, QA accounts flagged, one row per id."""
    cleaned = clean_customer_rows(latest_snapshot(raw, run_date), ["customer_id"], cities, qa_suffix)
    cleaned = cleaned.select(*CUSTOMER_COLUMNS)
    return Cleaned(cleaned, CUSTOMER_COLUMNS, "customers", {"test accounts flagged": F.count_if(F.col("is_test"))})


def silver_customers(raw: DataFrame, run_date=None, **kwargs) -> DataFrame:
    return clean_customers(raw, run_date, **kwargs).table


def silver_products(raw: DataFrame, run_date=None, categories=CATEGORY_MAP) -> DataFrame:
    """Products of one snapshot: category conformed, names tidied, one row per id."""
    snapshot = require_values(latest_snapshot(raw, run_date), ["product_id"])
    one = pick_one(snapshot, ["product_id"], [desc("updated_at")])
    tidy = normalize_text(conform_values(one, "category", categories), ["product_name"])
    return tidy.select(*PRODUCT_COLUMNS)


# --- file feeds -------------------------------------------------------------------------------


def clean_supplier_prices(raw: DataFrame, products: DataFrame, run_date=None) -> Cleaned:
    """Supplier price history parsed from text; exact repeats and unknown products removed, both counted."""
    prices = normalize_text(up_to(raw, run_date), ["product_id"], collapse=False)
    prices = parse_dates(extract_numbers(prices, ["supplier_cost"], "decimal(12,2)"), "effective_date")
    parsed = conform_schema(prices, SUPPLIER_PRICE_SCHEMA)
    distinct = drop_exact_duplicates(parsed, count_as="_copies")
    known = products.select("product_id").distinct().withColumn("_known", F.lit(True))
    audit = distinct.join(known, "product_id", "left")
    rules = {
        "exact duplicate rows removed": F.sum(F.col("_copies") - 1),
        "rows for unknown products dropped": F.count_if(F.col("_known").isNull()),
    }
    return Cleaned(audit, SUPPLIER_PRICE_COLUMNS, "supplier_price_list", rules, F.col("_known").isNotNull())


def silver_supplier_prices(raw: DataFrame, products: DataFrame, run_date=None) -> DataFrame:
    return clean_supplier_prices(raw, products, run_date).table


def clean_marketing_spend(raw: DataFrame, run_date=None, channels=CHANNEL_MAP) -> Cleaned:
    """Marketing spend parsed from text; exact repeats and blank spend removed, both counted."""
    spend = parse_dates(up_to(raw, run_date), "spend_date", ["yyyy-MM-dd"])
    spend = extract_numbers(extract_numbers(conform_values(spend, "channel", channels), ["clicks"], "bigint"),
                            ["spend_amount"], "decimal(12,2)")
    parsed = spend.select(*MARKETING_COLUMNS)
    audit = drop_exact_duplicates(parsed, count_as="_copies")
    rules = {
        "exact duplicate rows removed": F.sum(F.col("_copies") - 1),
        "blank-spend rows dropped": F.count_if(F.col("spend_amount").isNull()),
    }
    return Cleaned(audit, MARKETING_COLUMNS, "marketing_spend", rules, F.col("spend_amount").isNotNull())


def silver_marketing_spend(raw: DataFrame, run_date=None, channels=CHANNEL_MAP) -> DataFrame:
    return clean_marketing_spend(raw, run_date, channels).table


# --- change batches -------------------------------------------------------------------------


# Which of an order's versions counts: the newest, then the first one landed, then the smallest values.
ORDER_PRIORITY = [desc("updated_at")] + [
    asc(c) for c in ("ingest_date", "customer_id", "order_date", "status", "order_amount", "created_at")
]


def clean_order_values(orders: DataFrame) -> DataFrame:
    """Status conformed and placeholder dates repaired."""
    return repair_placeholder_date(conform_values(orders, "status", STATUS_MAP), "order_date", "created_at",
                                   PLACEHOLDER_DATE)


def order_batch_winners(batch: DataFrame) -> DataFrame:
    """Latest version per order in a batch (or a run of batches), cleaned."""
    one = pick_one(require_values(batch, ["order_id"]), ["order_id"], ORDER_PRIORITY)
    return clean_order_values(one).select(*ORDER_COLUMNS)


def apply_order_batch(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert one night's order changes: a row is replaced only by a strictly newer version."""
    return upsert_if_newer(target, order_batch_winners(batch), ["order_id"], "updated_at")


def silver_orders(raw: DataFrame, run_date=None) -> DataFrame:
    """Current orders after every batch up to ``run_date``."""
    return order_batch_winners(up_to(raw, run_date))


def payment_batch_winners(batch: DataFrame, methods=METHOD_MAP) -> DataFrame:
    """Latest version per payment in a batch (or a run of batches), method conformed."""
    rows = require_values(batch, ["payment_id"])
    ties = ["ingest_date", "order_id", "amount", "method", "paid_at"]
    one = pick_one(rows, ["payment_id"], [desc("updated_at")] + [asc(c) for c in ties])
    return conform_values(one, "method", methods).select(*PAYMENT_COLUMNS)


def apply_payment_batch(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    return upsert_if_newer(target, payment_batch_winners(batch), ["payment_id"], "updated_at")


def silver_payments(raw: DataFrame, run_date=None) -> DataFrame:
    """Current payments after every batch up to ``run_date``; retries all stay."""
    return payment_batch_winners(up_to(raw, run_date))


def order_item_batch_rows(batch: DataFrame) -> DataFrame:
    """One row per line id in a batch (or a run of batches): the earliest batch's smallest row."""
    rows = require_values(batch, ["order_item_id"])
    ties = ["ingest_date", "order_id", "product_id", "quantity", "item_price", "created_at"]
    one = pick_one(rows, ["order_item_id"], [asc(c) for c in ties])
    return conform_schema(one, ORDER_ITEM_SCHEMA)


def apply_order_item_batch(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Insert unseen line ids; a line already stored never changes."""
    return insert_if_absent(target, order_item_batch_rows(batch), ["order_item_id"])


def silver_order_items(raw: DataFrame, run_date=None) -> DataFrame:
    return order_item_batch_rows(up_to(raw, run_date))


# --- clickstream ------------------------------------------------------------------------------


CORRUPT_COLUMN = "_corrupt_record"
PARSE_SCHEMA = T.StructType(CLICKSTREAM_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every raw line with its quarantine reason (NULL for an event) and its typed event fields.

    Each line is parsed once. The parse runs as a generator (``inline``), so a
    later filter on the parsed fields stays above it instead of being pushed
    down with a copy of the parse. A line is a complete JSON object when the
    parser reports no corrupt record, it opens with a brace and its first closing
    brace ends it; only the rare other lines get the strict check, which also
    rejects text or a second object after the first. Lines read from a table of
    parsed lines (they have a ``reason``) come back as they are.
    """
    if "reason" in lines.columns:
        return lines
    options = {"columnNameOfCorruptRecord": CORRUPT_COLUMN}
    parsed = lines.select(
        "value", "ingest_date", F.inline(F.array(F.from_json(F.col("value"), PARSE_SCHEMA, options)))
    )
    value = F.col("value")
    braced = value.rlike("^" + WHITESPACE_CLASS + "*[{]")
    closed = F.locate("}", value) == F.length(value)
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1, F.lit(False))
    complete = F.when(F.col(CORRUPT_COLUMN).isNull() & braced & closed, F.lit(True)).otherwise(
        F.json_object_keys(value).isNotNull() & alone
    )
    reason = (
        F.when(is_blank(value), F.lit("blank"))
        .when(~complete, F.lit("malformed"))
        .when(F.col("event_id").isNull(), F.lit("no_event_id"))
    )
    return parsed.select(
        "value",
        "ingest_date",
        reason.alias("reason"),
        "event_id",
        "session_id",
        "customer_id",
        norm(F.col("event_type")).alias("event_type"),
        parse_event_time(F.col("event_ts")).alias("event_ts"),
        "product_id",
        "order_id",
        "device",
        "user_agent",
        "utm_source",
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot become events, verbatim, with their reason and landing date."""
    return parse_lines(lines).where(F.col("reason").isNotNull()).select("value", "reason", "ingest_date")


def parse_clickstream(lines: DataFrame) -> DataFrame:
    """The event lines with their typed fields; a missing or wrongly typed field is NULL."""
    return parse_lines(lines).where(F.col("reason").isNull()).drop("reason")


def clean_quarantine(lines: DataFrame, run_date=None) -> Cleaned:
    """Lines that cannot become events, verbatim, with the reason."""
    quarantined = quarantined_lines(up_to(lines, run_date))
    return Cleaned(quarantined, QUARANTINE_COLUMNS, "web_events", {"lines quarantined": F.count(F.lit(1))})


def web_events_quarantine(lines: DataFrame, run_date=None) -> DataFrame:
    return clean_quarantine(lines, run_date).table


def _short(digest: Column) -> Column:
    return F.pmod(digest, F.lit(1 << 31)).cast("int")


def repeated_ids(events: DataFrame) -> DataFrame:
    """Short digests (``_id``) of all event ids that were delivered several times; a few others may share one."""
    several = events.groupBy(F.xxhash64("event_id").alias("_digest")).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return several.select(_short(F.col("_digest")).alias("_id")).distinct()


def among_ids(events: DataFrame, repeated: DataFrame, how: str = "left_semi") -> DataFrame:
    """Events whose id is one of the ``repeated_ids``; with ``left_anti``, all others."""
    return events.withColumn("_id", _short(F.xxhash64("event_id"))).join(repeated, "_id", how).drop("_id")


def first_deliveries(events: DataFrame, count_as: str | None = None, repeated: DataFrame | None = None) -> DataFrame:
    """One row per event id: earliest landing, then earliest event time, then smallest line.

    With the ``repeated_ids`` of ``events``, only deliveries of those are
    compared, and all other events stay where they are.
    """
    order = [asc("ingest_date"), asc("event_ts"), asc("value")]
    if repeated is None:
        return pick_one(events, ["event_id"], order, count_as=count_as)
    once = among_ids(events, repeated, "left_anti")
    if count_as:
        once = once.withColumn(count_as, F.lit(1).cast("bigint"))
    return once.unionByName(pick_one(among_ids(events, repeated), ["event_id"], order, count_as=count_as))


def judge_events(events: DataFrame, products: DataFrame, bot_pattern: str = BOT_AGENT_PATTERN,
                 store: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Deduplicated events with ``_fate``: NULL when kept, else the rule that removes them.

    The rules apply in order: blank sessions, bot sessions (decided over all
    events given), products not in the catalogue. For ``store`` see ``clean_web_events``.
    """
    blank = is_blank(F.col("session_id"))
    bots = bot_sessions(events.where(~blank), pattern=bot_pattern)
    known = products.select("product_id").distinct()
    if store:
        bots, known = key_list(store(bots, "bot_sessions")), key_list(store(known, "known_products"))
    bots, known = bots.withColumn("_bot", F.lit(True)), known.withColumn("_known", F.lit(True))
    joined = events.join(bots, "session_id", "left").join(known, "product_id", "left")
    fate = (
        F.when(blank, F.lit("blank"))
        .when(F.col("_bot").isNotNull(), F.lit("bot"))
        .when(F.col("product_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_product"))
    )
    return joined.withColumn("_fate", fate)


def clean_web_events(lines: DataFrame, products: DataFrame, run_date=None,
                     bot_pattern: str = BOT_AGENT_PATTERN, count_duplicates: bool = True,
                     store: Callable[[DataFrame, str], DataFrame] | None = None) -> Cleaned:
    """Clean events with the fate of every parsed event: kept, or which rule removed it.

    Duplicate event ids go first, then the rules of ``judge_events``. Without
    ``count_duplicates`` the duplicate rule is not counted, which lets the
    deduplication reduce copies map-side.

    ``store`` writes a table under a name and returns it read back. With it,
    repeated event ids, bot sessions and known products are stored first. They are
    few, so they can be counted and sent to all events, which need no shuffle then.
    ``lines`` should be parsed already, as they are read several times.
    """
    parsed = parse_clickstream(up_to(lines, run_date))
    repeated = key_list(store(repeated_ids(parsed), "repeated_ids")) if store else None
    deduped = first_deliveries(parsed, "_copies" if count_duplicates else None, repeated)
    audit = judge_events(deduped, products, bot_pattern, store)
    rules = {
        "duplicate event ids removed": F.sum(F.col("_copies") - 1) if count_duplicates else F.lit(None),
        "blank sessions dropped": F.count_if(F.col("_fate") == "blank"),
        "bot session events dropped": F.count_if(F.col("_fate") == "bot"),
        "unknown product events dropped": F.count_if(F.col("_fate") == "unknown_product"),
    }
    return Cleaned(audit, WEB_EVENT_COLUMNS, "web_events", rules, F.col("_fate").isNull())


def silver_web_events(lines: DataFrame, products: DataFrame, run_date=None) -> DataFrame:
    return clean_web_events(lines, products, run_date, count_duplicates=False).table
