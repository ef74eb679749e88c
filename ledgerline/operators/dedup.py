"""One row per key, chosen by a total order.

Picking a row per key is ``row_number() = 1`` over a window partitioned by the
key. Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so
each map task keeps only its best row per key: a key holding a large share of
the rows is reduced map-side instead of being shuffled and sorted whole in
one task. Every order ends with all remaining columns, so the winner is the
same on every run and for every partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One term of a row order: a column, its direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_last: bool = True

    def expr(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def asc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, False, nulls_last)


def desc(column: str, nulls_last: bool = True) -> Order:
    return Order(column, True, nulls_last)


def complete_order(df: DataFrame, keys: Sequence[str], order: Sequence[Order]) -> list[Order]:
    """``order`` followed by every other column ascending, NULLs last: a total order."""
    used = set(keys) | {o.column for o in order}
    return list(order) + [asc(c) for c in df.columns if c not in used]


def pick_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    count_as: str | None = None,
) -> DataFrame:
    """The first row of each key group under ``order``, ties broken on all other columns.

    NULL keys form their own group. With ``count_as`` each kept row also
    carries its group's size, so the rows removed can be counted in the same
    job; the sizes come from a map-side combined count per key joined to the
    winners, so no task ever holds a whole group.
    """
    full = complete_order(df, keys, order)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*[o.expr() for o in full]))
    winners = df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")
    if not count_as:
        return winners
    sizes = df.groupBy(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)]).agg(
        F.count(F.lit(1)).alias(count_as)
    )
    same_key = [winners[k].eqNullSafe(sizes[f"_key{i}"]) for i, k in enumerate(keys)]
    return winners.join(sizes, same_key).drop(*[f"_key{i}" for i in range(len(keys))])


def drop_exact_duplicates(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Whole-row distinct; with ``count_as`` each kept row carries its copy count."""
    if not count_as:
        return df.distinct()
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_as))


def latest_version(df: DataFrame, keys: Sequence[str], version: str, then: Sequence[str] = ()) -> DataFrame:
    """Newest ``version`` per key; ties go to the earliest ``then`` columns, then all others."""
    return pick_one(df, keys, [desc(version)] + [asc(c) for c in then])
