"""Clusters against plain rounds over all distances."""

from __future__ import annotations

import hashlib
import math
import os

import numpy as np
import pytest

from navflow.llm.clustering import cluster_vectors, nearest_centroids, spread_out, squared_distances


def plain(rows: list[tuple], clusters: int, rounds: int, size: int) -> dict:
    kept = {i: [math.floor(256 * float(x)) for x in v] for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def assign() -> dict:
        table = np.array(centroids, np.int64)
        return {i: (int(d.argmin()), int(d.min())) for i, v in kept.items() for d in [((table - np.array(v)) ** 2).sum(axis=1)]}

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [kept[i] for i, (k, _) in found.items() if k == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    total = {c: sum(d for k, d in found.values() if k == c) for c in range(len(centroids))}
    return {i: (c, d, total[c], sum(total.values()), centroids[c]) for i, (c, d) in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_given_tables(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "embeddings.parquet")
    if not os.path.exists(path):
        pytest.skip("no such tables")
    vectors = spark.read.parquet(path)
    got = {r[0]: tuple(r)[1:] for r in cluster_vectors(vectors, clusters=40, rounds=5, seed=2).collect()}
    assert got == plain([tuple(r) for r in vectors.select("vec_id", "embedding").collect()], 40, 5, 64)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.0, 1.0]), (2, [0.0, 1.0]), (3, None), (4, []), (5, [1.0]), (6, [nan, 0.0]), (7, [inf, 0.0]), (8, [None, 1.0]), (9, [-0.001, 0.5]), (10, [3.0, -9.0])]
    frame = spark.createDataFrame([(*r, "c") for r in rows], "vec_id long, embedding array<float>, cluster string")
    got = {r[0]: tuple(r)[1:] for r in cluster_vectors(frame, clusters=3, rounds=2, seed=2, dimensions=2).collect()}
    assert got == plain(rows, 3, 2, 2)
    assert len(cluster_vectors(frame, clusters=40, rounds=1, dimensions=2).collect()) == 4
    assert cluster_vectors(frame.limit(0), clusters=3, rounds=1, dimensions=2).collect() == []


def test_bounds_rule_out_centroids_but_never_the_nearest():
    rng = np.random.default_rng(3)
    groups = rng.integers(-2000, 2000, (30, 8))
    vectors = groups[rng.integers(0, 30, 2000)] + rng.integers(-50, 50, (2000, 8))
    pivots = spread_out(groups, 6)
    to_pivots = np.sqrt(np.stack([squared_distances(vectors, p) for p in pivots], axis=1).astype(float))
    best, distance, computed = nearest_centroids(vectors, to_pivots, groups, pivots)
    every = squared_distances(vectors[:, None], groups[None])
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert computed < every.size / 5
