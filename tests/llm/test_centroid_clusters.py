"""Clusters of vectors against plain arithmetic on whole numbers."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tankflow.llm.centroid_clusters import cluster_vectors


def plain_clusters(vectors, seeds, rounds):
    centroids = [list(map(int, seed)) for seed in seeds]

    def assign():
        for row in vectors:
            distances = [sum((int(x) - y) ** 2 for x, y in zip(row, c)) for c in centroids]
            yield distances.index(min(distances)), min(distances)

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for row, (cluster, _) in zip(vectors, assign()):
            members[cluster].append(row)
        for k, rows in enumerate(members):
            if rows:
                centroids[k] = [sum(int(row[d]) for row in rows) // len(rows) for d in range(len(seeds[0]))]
    return list(assign()), centroids


@pytest.mark.parametrize("spread, size", [(3, 2), (200, 8), (300_000_000, 5)])
def test_equals_plain_arithmetic(spark, spread, size):
    random = np.random.default_rng(spread)
    vectors = random.integers(-spread, spread, (400, size)).tolist() + [[spread * 3] * size]  # one far away
    seeds = [*vectors[:6], vectors[0]]  # the last one is never the nearest
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>").repartition(3)
    got = {r.vec_id: r for r in cluster_vectors(frame, seeds, rounds=3).collect()}
    want, centroids = plain_clusters(vectors, seeds, 3)
    assert [(got[i].cluster, got[i].distance) for i in range(len(vectors))] == want
    assert {r.inertia for r in got.values()} == {min(sum(d for _, d in want), 2**63 - 1)}
    for r in got.values():
        assert r.cluster_inertia == min(sum(d for k, d in want if k == r.cluster), 2**63 - 1)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_odd_rows_take_no_part(spark):
    rows = [(1, [0, 0]), (1, [0, 0]), (2, None), (3, [1]), (4, [None, 1]), (5, [9, 9])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = sorted((r.vec_id, r.cluster) for r in cluster_vectors(frame, [[1, 1], [8, 8]]).collect())
    assert got == [(1, 0), (1, 0), (5, 1)]
    assert cluster_vectors(frame, []).count() == 0
    assert cluster_vectors(frame.limit(0), [[1, 1]]).count() == 0
