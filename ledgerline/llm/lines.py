"""Line deduplication across documents, with DataFrame functions only.

A line counts as repeated when its key (outer white space stripped, A-Z
lower-cased) occurs in two documents or more; only the smallest ``doc_id``
keeps it. Lines travel as 128-bit hashes, range-partitioned by hash and sorted
by document and position, so a running first value marks the later ones. The
answer is a small bitmap of dropped lines per document, not text.

A line shared by a large part of the corpus doesn't meet in one task: only such
lines are dealt into slices, as many as their occurrences need, and the first
document of every slice goes on to be compared across slices.

A null or empty text is one empty line. Keys under ``min_length`` code points
are never dropped. Rows that share a ``doc_id`` don't take lines from each
other; rows without one keep all their lines and take none from others.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common_values import RUN_ROWS, with_slices
from ledgerline.sources.storage import materialize

MIN_LENGTH = 10
BLANKS = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without outer white space, A-Z in lower case; other letters keep their case."""
    trimmed = F.btrim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(trimmed) == F.length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))


def _text_id() -> Column:
    """Tells apart the texts of rows with one ``doc_id``; rows equal in both lose the same lines."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id")


def sorted_lines(documents: DataFrame, min_length: int = MIN_LENGTH, run_rows: int = RUN_ROWS) -> DataFrame:
    """Every line that can be dropped, by its hash ``h1, h2``, with ``later`` where an earlier document has it too."""
    lines = (
        documents.where("doc_id is not null").select("doc_id", _text_id(), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
        .select("doc_id", "text_id", "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_length)
        .select("doc_id", "text_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"))
    )
    lines = materialize(lines)
    lines = with_slices(lines, "h1", F.col("doc_id"), lines.count(), run_rows)
    in_slice = Window.partitionBy("h1", "h2", "slice").orderBy("doc_id", "pos")
    return lines.repartitionByRange("h1", "h2", "slice").withColumn("later", F.first("doc_id").over(in_slice) != F.col("doc_id"))


def dropped_lines(documents: DataFrame, min_length: int = MIN_LENGTH, run_rows: int = RUN_ROWS) -> DataFrame:
    """``doc_id, text_id, dropped`` for each text that loses lines.

    ``dropped`` maps the number of a block of 64 lines to the bits of the lines
    that go; blocks that keep everything are left out.
    """
    placed = sorted_lines(documents, min_length, run_rows)
    # lines already known to go are left in their slice; one document per slice is compared with the other slices
    across = Window.partitionBy("h1", "h2", "part").orderBy("doc_id", "pos")
    gone = (
        placed.withColumn("part", F.when(F.col("later"), F.col("slice")).otherwise(-1))
        .withColumn("later", F.col("later") | (F.first("doc_id").over(across) != F.col("doc_id")))
        .where("later")
    )
    blocks = gone.groupBy("doc_id", "text_id", F.expr("pos div 64").alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
    return blocks.groupBy("doc_id", "text_id").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))


def apply_drops(documents: DataFrame, drops: DataFrame) -> DataFrame:
    """``documents`` with only the kept lines in ``text``, plus ``n_lines`` (before) and ``n_dropped``."""
    others = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = documents.select("doc_id", _text_id(), "text", F.struct(*others).alias("others")).join(drops, ["doc_id", "text_id"], "left")
    text = F.coalesce("text", F.lit(""))

    def stays(line: Column, i: Column) -> Column:
        bits = F.coalesce(F.try_element_at("dropped", F.shiftright(i, 6).cast("bigint")), F.lit(0).cast("bigint"))
        return F.getbit(bits, i % 64) == 0

    kept = F.array_join(F.filter(lines_of(F.col("text")), stays), "\n")
    dropped = F.aggregate(F.map_values("dropped"), F.lit(0).cast("bigint"), lambda n, bits: n + F.bit_count(bits))
    return joined.select(
        "others",
        F.when(F.col("dropped").isNull(), text).otherwise(kept).alias("text"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("n_lines"),
        F.coalesce(dropped, F.lit(0)).cast("bigint").alias("n_dropped"),
    ).select("others.*", "text", "n_lines", "n_dropped")
