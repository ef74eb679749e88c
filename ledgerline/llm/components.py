"""Connected components of a graph stored as a table of links.

Large-star and small-star steps take turns: each node points its larger
neighbours, then its smaller ones, at the smallest node it knows. Every step
keeps the components and the table at the size of the graph, and after a
number of turns that grows with the logarithm of the size, each component is a
star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.storage import materialize


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("root"))
    return both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    moved = down.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select(F.col("node").alias("a"), F.col("root").alias("b"))).where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    """Tells two link tables apart: number of links and a sum of their hashes."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``) that isn't the smallest of its component.

    ``component`` is the smallest node that can be reached. Self-links and
    links with a null end say nothing and are skipped.
    """
    links = materialize(links.where("a != b").select("a", "b").distinct())
    before = _state(links)
    while before[0]:
        links = materialize(_small_star(_large_star(links)))
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
