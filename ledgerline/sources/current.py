"""Current (merged) tables stored in key ranges, so a merge rewrites only the ranges it touches.

Rows are laid out in ``key_range=N`` folders, ``N = key // range_width``.
Keys are assigned in increasing order, so a night's changes land in the newest
ranges plus the few older ones holding late updates: the merge reads those
ranges (partition pruning), merges the batch into them, checkpoints the
result and replaces exactly those folders with a dynamic partition overwrite.
Everything else in the table is neither read nor written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.storage import materialize, path_exists

KEY_RANGE = "key_range"

BatchMerge = Callable[[DataFrame | None, DataFrame], DataFrame]


@dataclass(frozen=True)
class CurrentTable:
    path: str
    key: str
    range_width: int = 1_000_000

    def key_range(self, key: Column | None = None) -> Column:
        key = F.col(self.key) if key is None else key
        return F.floor(key / F.lit(self.range_width)).cast("bigint")

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).drop(KEY_RANGE)

    def read_ranges(self, spark: SparkSession, ranges: list[int]) -> DataFrame:
        table = spark.read.parquet(self.path)
        return table.where(F.col(KEY_RANGE).isin(ranges)).drop(KEY_RANGE)

    def replace_ranges(self, rows: DataFrame) -> None:
        ranged = materialize(rows.withColumn(KEY_RANGE, self.key_range()))
        (
            ranged.repartition(KEY_RANGE)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(KEY_RANGE)
            .parquet(self.path)
        )


def merge_into(spark: SparkSession, table: CurrentTable, batch: DataFrame, merge: BatchMerge) -> int:
    """Merge a raw change batch into the key ranges it touches; returns how many ranges were rewritten.

    ``merge(current_rows, batch)`` must return the merged rows for every key
    of ``current_rows`` and of the batch (as the Silver ``apply_*_batch``
    functions do). A batch without rows changes nothing.
    """
    keyed = batch.where(F.col(table.key).isNotNull())
    touched = [r[0] for r in keyed.select(table.key_range().alias("r")).distinct().collect()]
    if not touched:
        return 0
    current = table.read_ranges(spark, touched) if table.exists(spark) else None
    table.replace_ranges(merge(current, batch))
    return len(touched)
