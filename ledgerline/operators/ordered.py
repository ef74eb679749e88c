"""Running totals and medians of sequences too long for one task.

A sequence is cut into parts along its order. Totals run within each part, and
start from the sum of the parts before, which is one row per part. A key that
holds a large share of all rows is thus spread over as many tasks as it has
parts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, keys: Sequence[str], part: str, order: Sequence[Column | str],
                   totals: Mapping[str, Column]) -> DataFrame:
    """``df`` with the sum of each of ``totals`` over all rows of the same ``keys`` up to and with this one.

    ``part`` must never fall along ``order``; rows need values in ``keys`` and ``part``.
    """
    groups = [*keys, part]
    sums = df.groupBy(*groups).agg(*[F.sum(value).alias(f"_{name}") for name, value in totals.items()])
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*groups, *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals])
    within = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.join(before, groups).select(
        *df.columns, *[(F.col(f"_{name}") + F.coalesce(F.sum(value).over(within), F.lit(0))).alias(name)
                       for name, value in totals.items()])


def exact_medians(df: DataFrame, key: str, value: str, parts: int = 64) -> DataFrame:
    """``key, n, median``: the middle number, or the mean of the two middle ones; NULLs don't count.

    Equal values are one row with a count. The values of a key are cut at
    approximate quantiles into parts of about the same size, so no task holds
    them all; the quantiles only decide where to cut, and the median is exact.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_count"))
    cuts = F.percentile_approx(value, [i / parts for i in range(1, parts + 1)], 20 * parts)
    span = counted.groupBy(key).agg(cuts.alias("_cuts"), F.sum("_count").alias("n"))
    placed = counted.join(span, key).withColumn("_part", F.size(F.filter("_cuts", lambda cut: cut < F.col(value)))).drop("_cuts")
    ranked = running_totals(placed, [key], "_part", [value], {"_upto": F.col("_count")})
    first, second = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    after = F.col("_upto") - F.col("_count")
    middle = ranked.where((F.col("_upto") >= first) & (after < second))
    return middle.groupBy(key).agg(F.first("n").alias("n"), F.avg(value).alias("median"))
