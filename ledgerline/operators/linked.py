"""Groups of rows that share values, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.storage import materialize


def _roots(steps: DataFrame) -> DataFrame:
    """``group, into`` with every group sent to the end of its path; the paths only lead to smaller groups."""
    while True:
        ahead = steps.select(F.col("group").alias("into"), F.col("into").alias("further"))
        moved = materialize(steps.join(ahead, "into", "left").select("group", F.coalesce("further", "into").alias("next"), "into"))
        steps = moved.select("group", F.col("next").alias("into"))
        if moved.where("next != into").isEmpty():
            return steps


def linked_groups(values: DataFrame, node: str, value: str) -> DataFrame:
    """``node, group`` for each node of ``values``: the smallest node of all that it is linked with.

    Nodes with an equal ``value`` are linked; NULL links nothing. In each turn
    every group joins the smallest group that shares a value with it, so about
    half of the groups are gone after two turns, however long the chains are. A
    value that very many nodes share is one minimum, never pairs of nodes.
    """
    nodes = values.select(F.col(node).alias("node")).distinct()
    grouped = materialize(nodes.withColumn("group", F.col("node")))
    shared = materialize(values.where(F.col(value).isNotNull()).select(F.col(node).alias("group"), F.col(value).alias("value")).distinct())
    while True:
        least = shared.groupBy("value").agg(F.min("group").alias("least"), F.count("*").alias("groups")).where("groups > 1")
        met = shared.join(least, "value")
        steps = materialize(met.groupBy("group").agg(F.min("least").alias("into")).where("into < group"))
        if steps.isEmpty():
            return grouped.select(F.col("node").alias(node), "group")
        # the groups that others join stand for themselves
        ends = steps.select(F.col("into").alias("group")).distinct().join(steps, "group", "left_anti")
        roots = _roots(steps.unionByName(ends.withColumn("into", F.col("group"))))
        grouped = materialize(grouped.join(roots, "group", "left").select("node", F.coalesce("into", "group").alias("group")))
        shared = materialize(met.join(roots, "group", "left").select(F.coalesce("into", "group").alias("group"), "value").distinct())
