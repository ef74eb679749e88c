"""Exact deduplication by sorting contents, with DataFrame functions only.

Two texts are equal when they are identical once every run of white space is
one space. Spark samples splitters, range-partitions the texts, and sorts each
range, so equal texts stand next to each other; a running first value over the
whole text then names the smallest ``doc_id`` of each run. The splitters see
only a short prefix and a hash, so that sampling stays small however long the
texts are; equality is always decided on the full text.

A text that fills a large part of the corpus would all fall into one range.
Only such texts are dealt into slices, as many as their copies need, and the
first document of each slice is compared again across slices.

Null and empty texts are equal. Rows that share a ``doc_id`` each get a row. A
row without ``doc_id`` is grouped like any other, but never stands for a group
that has one with an id, and is never removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common_values import RUN_ROWS, with_slices
from ledgerline.sources.storage import materialize

PREFIX = 24


def normalized(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sorted_copies(rows: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """``doc_id, row, slice_first, slice_row, text_sha256``: the document that stands first among equal neighbours."""
    texts = rows.select("doc_id", "row", normalized(F.col("text")).alias("content")).withColumns({
        "prefix": F.left("content", F.lit(PREFIX)), "hash": F.xxhash64("content")})
    texts = with_slices(texts, "hash", F.col("row"), rows.count(), run_rows)
    range_keys = ("prefix", "hash", "slice")
    run = Window.partitionBy(*range_keys, "content").orderBy(F.asc_nulls_last("doc_id"), "row")
    return materialize(
        texts.repartitionByRange(*range_keys)
        .select("doc_id", "row", F.first("doc_id").over(run).alias("slice_first"), F.first("row").over(run).alias("slice_row"),
                F.sha2("content", 256).alias("text_sha256"))
    )


def _grouped(rows: DataFrame, run_rows: int) -> DataFrame:
    """``doc_id, row, first, group_size, text_sha256`` of ``rows``; ``first`` has the ``doc_id`` and ``row`` that stand for the group."""
    firsts = sorted_copies(rows, run_rows)
    # one row per text and slice, so few rows meet for any text
    reps = firsts.groupBy("slice_row", "slice_first", "text_sha256").agg(F.count("*").alias("n"))
    same = Window.partitionBy("text_sha256")
    first = F.struct(F.col("slice_first").isNull().alias("no_id"), F.col("slice_first").alias("doc_id"), F.col("slice_row").alias("row"))
    groups = reps.select("slice_row", F.min(first).over(same).alias("first"), F.sum("n").over(same).alias("group_size"))
    return firsts.join(groups, "slice_row").select("doc_id", "row", "first", "group_size", "text_sha256")


def numbered(documents: DataFrame) -> DataFrame:
    """``row, fields``: a stored number for each row, apart from the row's own columns."""
    return materialize(documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*documents.columns).alias("fields")))


def copy_groups(documents: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest ``doc_id`` with an equal text, ``kept`` marks the rows with that id.
    """
    keep_id = F.col("first.doc_id")
    return _grouped(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), run_rows).select(
        "doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def keep_first_copies(documents: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """``documents`` with one row of every group of equal texts, all columns as they are.

    Rows are told apart by a stored number, as a ``doc_id`` may occur more than once.
    """
    rows = numbered(documents)
    grouped = _grouped(rows.select("fields.doc_id", "fields.text", "row"), run_rows)
    dropped = grouped.where("doc_id is not null and row != first.row").select("row")
    return rows.join(dropped, "row", "left_anti").select("fields.*")
