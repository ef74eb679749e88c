"""The smallest sets of columns that identify a row.

Sets aren't tried one after the other. Rows that agree on some columns prove at
once that none of these columns' subsets identifies a row, so the search only
tests the smallest sets that no such proof rules out. The first proofs come from
leaving out one column at a time, which rules out the most. Each turn tests all
of its sets on every row in one job. One proof is enough to rule a set out, so a
second job only looks at a few groups of rows for each set that failed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.storage import materialize

ColumnSet = frozenset[str]
#: Groups of rows that are looked at for proofs, for each set that does not identify a row.
WITNESSES = 64


def smallest_outside(columns: Iterable[str], proofs: Iterable[ColumnSet]) -> set[ColumnSet]:
    """The smallest sets of ``columns`` that lie within none of ``proofs``."""
    every = frozenset(columns)
    found: set[ColumnSet] = {frozenset()}
    for proof in proofs:
        outside = every - proof
        held = {s for s in found if s & outside}
        grown = {s | {c} for s in found - held for c in outside}
        found = held | {s for s in grown if not any(h <= s for h in held)}
    return {s for s in found if not any(other < s for other in found)}


def _with_keys(digests: DataFrame, columns: list[str], sets: list[ColumnSet]) -> DataFrame:
    """Every row once for each set, with the set's number and the 128-bit digest ``_a, _b`` of its values."""
    hashed = lambda half, names: [F.col(f"{c}_{half}") for c in columns if c in names]
    keys = [F.struct(F.lit(i).alias("_set"), F.xxhash64(F.lit(1), *hashed(1, s)).alias("_a"), F.xxhash64(F.lit(2), *hashed(2, s)).alias("_b"))
            for i, s in enumerate(sets)]
    return digests.select("*", F.inline(F.array(*keys)))


def shared_values(digests: DataFrame, columns: list[str], sets: list[ColumnSet]) -> DataFrame:
    """``_set, _a, _b`` of values that several rows share: for each set up to ``WITNESSES``, those of the fewest rows first.

    All rows are counted, but only their keys and counts are shuffled, however many columns there are.
    """
    repeated = _with_keys(digests, columns, sets).groupBy("_set", "_a", "_b").agg(F.count("*").alias("_rows")).where("_rows > 1")
    rank = F.row_number().over(Window.partitionBy("_set").orderBy("_rows", "_a", "_b"))
    return repeated.withColumn("_rank", rank).where(F.col("_rank") <= WITNESSES).select("_set", "_a", "_b")


def _agreements(digests: DataFrame, columns: list[str], sets: list[ColumnSet]) -> dict[ColumnSet, set[ColumnSet]]:
    """For each set that rows share, columns on which such rows agree."""
    witnesses = shared_values(digests, columns, sets).collect()
    if not witnesses:
        return {}
    listed = F.broadcast(digests.sparkSession.createDataFrame(witnesses, "_set int, _a long, _b long"))
    same = [((F.min(f"{c}_1") == F.max(f"{c}_1")) & (F.min(f"{c}_2") == F.max(f"{c}_2"))).alias(c) for c in columns]
    groups = _with_keys(digests, columns, sets).join(listed, ["_set", "_a", "_b"]).groupBy("_set", "_a", "_b").agg(*same)
    found: dict[ColumnSet, set[ColumnSet]] = {}
    for number, *flags in groups.select("_set", *columns).distinct().collect():
        found.setdefault(sets[number], set()).add(frozenset(c for c, agrees in zip(columns, flags) if agrees))
    return found


def identifying_columns(table: DataFrame) -> list[ColumnSet]:
    """Every set of columns that identifies a row of ``table`` and no longer does without any one of them.

    Rows equal in all columns count as one, and NULL equals NULL. Values are
    compared by 128-bit digests. With at most one row, the empty set identifies it.
    """
    columns = table.columns
    halves = [F.xxhash64(F.lit(seed), c, F.col(c).isNull()).alias(f"{c}_{seed}") for c in columns for seed in (1, 2)]
    digests = materialize(table.select(*halves).distinct())
    if len(digests.take(2)) < 2:
        return [frozenset()]
    proofs: set[ColumnSet] = {frozenset()}
    sets, identifying = {frozenset(columns) - {c} for c in columns} - proofs, set()
    while sets:
        shared = _agreements(digests, columns, sorted(sets, key=sorted))
        identifying |= sets - set(shared)
        proofs |= set().union(*shared.values())
        sets = smallest_outside(columns, proofs) - identifying
    return sorted(smallest_outside(columns, proofs), key=lambda s: (len(s), sorted(s)))
