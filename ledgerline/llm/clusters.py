"""Clusters of embedding vectors around integer centroids, with DataFrame functions only.

Components become integers first, so that sums, distances and centroids are
exact and a cluster doesn't depend on how rows are partitioned. Each round has
the centroids as literal arrays in the plan: every vector finds its nearest one
where it lies, and only one row of column sums per centroid and task is
shuffled. A centroid that stands for a third of all vectors is thus no burden.

Vectors of another size and those with null, infinite or undefined components
are left out. Integers beyond ``LARGEST`` count as ``LARGEST``, so that every
distance fits. Of equal hashes the smaller id starts, then the smaller vector;
with fewer vectors than clusters there are fewer clusters.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.storage import work_dir

LARGEST = 1 << 27


@dataclass
class Clusters:
    """``assigned`` has ``vec_id, cluster, distance`` of every vector; the other lists go by cluster number."""

    assigned: DataFrame
    centroids: list[list[int]]
    inertia: list[int]

    def digest(self, cluster: int) -> str:
        return hashlib.sha256(",".join(map(str, self.centroids[cluster])).encode()).hexdigest()


def whole_components(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id, point, norm``: components times ``scale``, rounded down, and the sum of their squares."""
    infinite = F.lit(float("inf"))
    sound = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite))

    def whole(x: Column) -> Column:
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))

    points = vectors.where(sound).select("vec_id", F.transform("embedding", whole).alias("point"))
    return points.withColumn("norm", F.aggregate("point", F.lit(0).cast("bigint"), lambda total, x: total + x * x))


def nearest(centroids: list[list[int]]) -> Column:
    """``distance, cluster`` of the nearest centroid; of equally near ones the first.

    The squared distance is the point's norm, minus twice its product with the
    centroid, plus the centroid's norm, which is the least work per component.
    """
    def distance(centroid: list[int]) -> Column:
        products = F.zip_with("point", F.lit([-2 * c for c in centroid]).cast("array<bigint>"), lambda x, c: x * c)
        return F.aggregate(products, F.col("norm") + sum(c * c for c in centroid), lambda total, x: total + x)

    return F.array_min(F.array(*[
        F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids)]))


def _moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    placed = points.select("point", nearest(centroids).cluster.alias("cluster"))
    sums = placed.groupBy("cluster").agg(F.count("*"), *[F.sum(F.col("point")[i]) for i in range(len(centroids[0]))])
    centroids = list(centroids)
    for cluster, count, *totals in sums.collect():  # one row per centroid
        centroids[cluster] = [total // count for total in totals]
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1) -> Clusters:
    """Group ``vectors`` (``vec_id, embedding``) around ``clusters`` centroids.

    The vectors whose ids have the smallest SHA-256 under ``seed`` are the first
    centroids. After ``rounds`` moves every vector is assigned once more.
    """
    spark = vectors.sparkSession
    folder = work_dir(spark, "clusters")
    whole_components(vectors.select("vec_id", "embedding"), size, scale).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")

    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(chance.asc_nulls_last(), F.asc_nulls_last("vec_id"), "point").limit(clusters)
    centroids = [list(row.point) for row in first.select("point").collect()]
    if not centroids:
        return Clusters(points.selectExpr("vec_id", "0 AS cluster", "norm AS distance"), [], [])
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    found = points.select("vec_id", nearest(centroids).alias("nearest")).select("vec_id", "nearest.cluster", "nearest.distance")
    found.write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    inertia = [0] * len(centroids)
    for cluster, total in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect():
        inertia[cluster] = int(total)
    return Clusters(assigned, centroids, inertia)
