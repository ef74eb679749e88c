"""Merges of a change batch into a current table, computed as joins.

Both merges are idempotent: applying a batch a second time changes nothing,
so a replayed night or an overlapping extraction is harmless.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_if_newer(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Insert new keys; replace a whole row only when the batch version is strictly newer.

    ``batch`` must hold one row per key. Equal, older or NULL versions leave the
    current row, and nothing is deleted. ``target=None`` creates the table.
    """
    if target is None:
        return batch
    columns = target.columns
    t = target.select(*columns, F.lit(True).alias("_t"))
    b = batch.select(*columns, F.lit(True).alias("_b"))
    joined = t.alias("t").join(b.alias("b"), list(keys), "full_outer")
    take_batch = F.col("t._t").isNull() | (
        F.col("b._b").isNotNull() & F.coalesce(F.col(f"b.{version}") > F.col(f"t.{version}"), F.lit(False))
    )
    values = [
        F.col(c) if c in keys else F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        for c in columns
    ]
    return joined.select(*values)


def insert_if_absent(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the batch rows whose key is not yet present; existing rows never change."""
    if target is None:
        return batch
    new_rows = batch.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new_rows.select(*target.columns))
