"""Clusters against a plain run of Lloyd's method over whole vectors."""

from __future__ import annotations

import hashlib
import math
import random

from stockyard.llm import centroids
from stockyard.llm.centroids import cluster_vectors


def plain_clusters(vectors: dict[int, list[float]], clusters: int, rounds: int):
    points = {i: [math.floor(64 * x) for x in vector] for i, vector in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [points[i] for i in first[:clusters]]

    def nearest(point):
        return min((sum((a - b) ** 2 for a, b in zip(point, centre)), number) for number, centre in enumerate(centres))

    for _ in range(rounds):
        members = [[] for _ in centres]
        for point in points.values():
            members[nearest(point)[1]].append(point)
        centres = [[sum(column) // len(own) for column in zip(*own)] if own else centre for own, centre in zip(members, centres)]
    return {i: nearest(point) for i, point in points.items()}, centres


def test_clusters_equal_a_plain_run(spark, monkeypatch):
    monkeypatch.setattr(centroids, "CHUNK_ROWS", 37)
    draw = random.Random(3)
    vectors = {i: [draw.choice([-1.0, 0.3, 2.0]) + draw.gauss(0, 0.1) for _ in range(20)] for i in range(300)}
    vectors[300] = vectors[7]
    odd = [[1.0] * 19, [1.0] * 21, [], None, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] * 20, [1e30] * 20]
    rows = [(i, vector, "own") for i, vector in [*vectors.items(), *enumerate(odd, 1000)]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(4)
    expected, centres = plain_clusters(vectors, 6, 3)
    found = cluster_vectors(table, clusters=6, dims=20)
    assert found.centroids.tolist() == centres
    assert sorted((r.vec_id, r.distance, r.cluster) for r in found.assigned.collect()) == sorted(
        (i, *pair) for i, pair in expected.items())


def test_fewer_vectors_than_clusters(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.0, 0.0]), (None, [0.5, 1.0])], "vec_id long, embedding array<float>")
    found = cluster_vectors(table, dims=2)
    assert len(found.centroids) == 3 and {r.distance for r in found.assigned.collect()} == {0}
    empty = cluster_vectors(table.limit(0), dims=2)
    assert len(empty.centroids) == 0 and empty.assigned.count() == 0
