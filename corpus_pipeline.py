"""From raw documents to training tokens, one stage after the other.

Each stage takes ``(spark, docs, root)``, where ``docs`` is what the stage
before has kept and ``root`` the folder of tables, and returns a DataFrame.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm import copies, leaks, merge_automaton, near_copies, toxicity
from ledgerline.sources.raw import read_raw
from ledgerline.sources.storage import work_dir

#: Rows of whole texts that pass between Spark and Python at a time; both sides hold them in memory beside the heap.
BATCH_ROWS = 1000


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones among them, lets pass."""
    return toxicity.remove_toxic(docs, toxicity.fit_from_tables(docs, read_raw(spark, root, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return copies.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return leaks.remove_leaks(docs, read_raw(spark, root, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """BPE ids of each text, and the text they decode to."""
    return merge_automaton.encode_texts(docs)


def in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]):
    """``stage`` in a session that hands at most ``BATCH_ROWS`` rows to Python at once; the session keeps the setting."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, root)

    return run_stage


STAGES = [(name, in_small_batches(stage)) for name, stage in [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_leaks),
    ("bpe_tokens", encode),
]]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared work folder before the next stage reads it."""
    folder = work_dir(spark, "corpus")
    docs = read_raw(spark, root, "documents")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
