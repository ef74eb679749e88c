"""What differs between two versions of a table, read in key ranges.

Each version is condensed to one digest per range of keys. Only the rows of
ranges whose digests differ are matched, so two versions of a large table that
differ in a few new orders cost two scans and a small join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys in one range.
RANGE = 10_000


def _row_digest(columns: list[str], seed: int) -> Column:
    """Hash of a row; NULLs are marked, as the hash function skips them."""
    return F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def range_digests(table: DataFrame, key: str, columns: list[str], size: int = RANGE) -> DataFrame:
    """``range, rows, digest`` over every ``size`` keys; the order of rows doesn't matter."""
    sums = [F.sum(_row_digest(columns, seed).cast("decimal(38,0)")) for seed in (1, 2)]
    ranges = table.groupBy(F.floor(F.col(key) / size).alias("range"))
    return ranges.agg(F.count(F.lit(1)).alias("rows"), F.struct(*sums).alias("digest"))


def differing_ranges(old: DataFrame, new: DataFrame, key: str, columns: list[str], size: int = RANGE) -> DataFrame:
    """The ranges whose rows aren't the same in both versions."""
    before = range_digests(old, key, columns, size).select("range", F.struct("rows", "digest").alias("old"))
    after = range_digests(new, key, columns, size).select("range", F.struct("rows", "digest").alias("new"))
    return before.join(after, "range", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("range")


def table_differences(old: DataFrame, new: DataFrame, key: str, size: int = RANGE) -> DataFrame:
    """``key, change, column_name, old_value, new_value`` for rows added, removed, or changed in a column.

    Both versions have the same columns and a whole number as ``key``, each value
    once. They are read twice: pass stored tables.
    """
    columns = [c for c in new.columns if c != key]
    ranges = differing_ranges(old, new, key, [key, *columns], size)

    def touched(table: DataFrame, name: str) -> DataFrame:
        rows = table.withColumn("range", F.floor(F.col(key) / size)).join(ranges, "range", "left_semi")
        return rows.select(key, F.struct(*columns).alias(name))

    both = touched(old, "old").join(touched(new, "new"), key, "full")
    none = F.lit(None).cast("string")
    entry = lambda change, column=none, before=none, after=none: F.struct(
        F.lit(change).alias("change"), column.alias("column_name"), before.alias("old_value"), after.alias("new_value"))
    values = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")),
                     entry("changed", F.lit(c), F.col(f"old.{c}").cast("string"), F.col(f"new.{c}").cast("string")))
              for c in columns]
    found = F.when(F.col("old").isNull(), F.array(entry("added"))).when(
        F.col("new").isNull(), F.array(entry("removed"))).otherwise(F.array_compact(F.array(*values)))
    return both.select(key, F.explode(found).alias("entry")).select(key, "entry.*")
