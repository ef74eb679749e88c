import hashlib
import math
import random

import pytest

from ledgerline.llm import clusters


def brute_force(rows, k, rounds, size, scale, seed):
    """Plain Python integers all the way."""
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
              if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    chance = lambda row: hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest()
    centroids = [p for _, p in sorted(points, key=chance)[:k]]
    nearest = lambda p: min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        placed = [(nearest(p)[1], p) for _, p in points]
        for i in range(len(centroids)):
            own = [p for at, p in placed if at == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    return {i: nearest(p) for i, p in points}, centroids


@pytest.mark.parametrize("k", [1, 4, 60])
def test_clusters_equal_a_plain_computation(spark, k):
    rng = random.Random(k)
    rows = [(i, [rng.gauss(i % 5, 0.3) for _ in range(6)]) for i in range(50)]
    rows += [(50, None), (51, []), (52, [1.0] * 5), (53, [1.0] * 5 + [None]), (54, [math.nan] * 6), (55, [math.inf] * 6),
             (56, rows[3][1]), (57, rows[3][1])]
    table = spark.createDataFrame([(*row, 9) for row in rows], "vec_id long, embedding array<float>, point int").repartition(3)
    stored = [(r.vec_id, r.embedding) for r in table.collect()]  # as floats hold them
    found = clusters.cluster_vectors(table, clusters=k, rounds=2, size=6, scale=16, seed=3)
    want, centroids = brute_force(sorted(stored), k, 2, 6, 16, 3)
    assert {r.vec_id: (r.distance, r.cluster) for r in found.assigned.collect()} == want
    assert found.centroids == centroids
    assert found.inertia == [sum(d for d, at in want.values() if at == i) for i in range(len(centroids))]


def test_vectors_without_ids_or_of_huge_size_are_clustered_too(spark):
    rows = [(None, [1e30, -1e30]), (None, [1e30, -1e30]), (1, [0.0, 0.0]), (1, [0.5, 0.5])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = clusters.cluster_vectors(table, clusters=2, size=2)
    assert sorted((r.vec_id or 0, r.cluster) for r in found.assigned.collect()) == [(0, 0), (0, 0), (1, 1), (1, 1)]
    empty = clusters.cluster_vectors(table.limit(0), size=2)
    assert empty.assigned.count() == 0 and empty.centroids == []
