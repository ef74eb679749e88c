"""The clickstream as a stream: clean events, quarantine, sessions and the daily funnel.

Nothing stored is ever replaced. Each micro-batch adds its own ``batch=N``
folder to these tables, in this order:

1. ``parsed_lines``: the batch's lines, parsed once, with the quarantine reason;
2. ``repeated_ids``: digests of the event ids delivered several times so far;
3. ``touched_sessions``: sessions with any delivery of an event id of the batch;
4. ``session_events``: the clean events of those sessions, worked out anew from
   every delivery so far (first delivery wins; a late bot event empties its
   whole session);
5. ``session_facts``: the session rows of those events.

Lists of bot sessions and known products are stored on the way, as ``bot_sessions``
and ``known_products``.

A session's current rows are those of the last batch that touched it, and a
batch counts once its last folder is complete. A batch stopped anywhere leaves
the published tables as they were; its rerun reads only what earlier batches
stored, rewrites its own folders and gives the same result. What a batch writes
depends on the sessions it touches, not on the age of the stream. To find
earlier deliveries it reads the stored history, joined by event and session id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.joins import key_list
from ledgerline.plans import gold, reports, silver
from ledgerline.sources.storage import path_exists
from ledgerline.streaming.upserts import read_landing_stream

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


@dataclass(frozen=True)
class ClickstreamTables:
    """The stream's folder: its stored batches and its progress, which belong together."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def quarantine_counts(self) -> str:
        return f"{self.root}/quarantine_counts"

    def batch(self, table: str, number: int) -> str:
        return f"{self.root}/{table}/batch={number}"

    def is_complete(self, spark: SparkSession, number: int) -> bool:
        return path_exists(spark, f"{self.batch('session_facts', number)}/_SUCCESS")

    def stored(self, spark: SparkSession, table: str, last: int) -> DataFrame:
        """Rows of ``table`` from all batches up to ``last``, with their ``batch`` number."""
        return spark.read.parquet(f"{self.root}/{table}").where(F.col("batch") <= last)

    def last_complete(self, spark: SparkSession) -> int:
        """Number of the newest complete batch; batches complete in order."""
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/session_facts/batch=*/_SUCCESS")
        found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        if not found:
            raise ValueError(f"no complete batch under {self.root}")
        return max(int(f.getPath().getParent().getName().split("=")[1]) for f in found)

    def _current(self, spark: SparkSession, table: str) -> DataFrame:
        last = self.last_complete(spark)
        newest = self.stored(spark, "touched_sessions", last).groupBy("session_id").agg(F.max("batch").alias("batch"))
        return self.stored(spark, table, last).join(newest, ["session_id", "batch"], "left_semi").drop("batch")

    def events(self, spark: SparkSession) -> DataFrame:
        """Clean web events as of the last complete batch."""
        return self._current(spark, "session_events").select(*silver.WEB_EVENT_COLUMNS)

    def sessions(self, spark: SparkSession) -> DataFrame:
        """Session facts as of the last complete batch."""
        return self._current(spark, "session_facts").select(*gold.SESSION_COLUMNS)

    def funnel_by_day(self, spark: SparkSession) -> DataFrame:
        """Daily funnel as of the last complete batch."""
        return reports.funnel_by_day(self.sessions(spark))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Lines that could not become events, each once."""
        lines = self.stored(spark, "parsed_lines", self.last_complete(spark))
        return lines.where(F.col("reason").isNotNull()).select(*silver.QUARANTINE_COLUMNS)


def store_batch(rows: DataFrame, path: str) -> None:
    """Write one batch's own folder; a rerun of the batch writes it again."""
    rows.write.mode("overwrite").option("compression", "zstd").parquet(path)


def process_batch(spark: SparkSession, tables: ClickstreamTables, products: DataFrame, lines: DataFrame,
                  number: int) -> None:
    if tables.is_complete(spark, number):
        return

    def store(rows: DataFrame, table: str) -> DataFrame:
        store_batch(rows, tables.batch(table, number))
        return spark.read.schema(rows.schema).parquet(tables.batch(table, number))

    store(silver.parse_lines(lines), "parsed_lines")
    deliveries = tables.stored(spark, "parsed_lines", number).where(F.col("reason").isNull()).drop("reason")

    # few ids are delivered several times: the other events need no comparing with earlier ones
    repeated = key_list(store(silver.repeated_ids(deliveries), "repeated_ids"))
    arrived = deliveries.where(F.col("batch") == number)
    arrived_again = silver.among_ids(arrived, repeated).select("event_id")
    again = silver.among_ids(deliveries, repeated).join(arrived_again, "event_id", "left_semi")
    sessions = arrived.select("session_id").union(again.select("session_id"))
    touched = key_list(store(sessions.where(F.col("session_id").isNotNull()).distinct(), "touched_sessions"))

    firsts = silver.first_deliveries(deliveries.drop("batch"), repeated=repeated).join(touched, "session_id", "left_semi")
    clean = silver.judge_events(firsts, products, store=store).where(F.col("_fate").isNull())
    events = store(clean.select(*silver.WEB_EVENT_COLUMNS), "session_events")
    store(gold.fact_web_sessions(events), "session_facts")


def start_clickstream(spark: SparkSession, landing_root: str, tables: ClickstreamTables, products: DataFrame,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Process arriving clickstream line files into the clean-event, quarantine and session tables."""

    def apply(batch: DataFrame, number: int) -> None:
        process_batch(spark, tables, products, batch, number)

    writer = read_landing_stream(spark, landing_root, LINE_SCHEMA, max_files_per_trigger).writeStream
    writer = writer.foreachBatch(apply).option("checkpointLocation", tables.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_quarantine_counts(spark: SparkSession, landing_root: str, tables: ClickstreamTables, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Quarantined lines per arrival day and reason, kept as streaming aggregation state."""
    lines = read_landing_stream(spark, landing_root, LINE_SCHEMA, max_files_per_trigger)
    reasons = silver.quarantined_lines(lines)
    counts = reasons.groupBy("ingest_date", "reason").agg(F.count(F.lit(1)).alias("lines"))

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(tables.quarantine_counts)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
