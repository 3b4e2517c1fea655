"""Clustering vectors around centroids with a table of distances to pivots.

The distances of every vector to a few fixed pivots are computed and stored once.  By the
triangle inequality the difference of a vector's and a centroid's distance to a pivot
is a lower bound of their own distance.  So in each round a vector needs the exact distance
to the few centroids only that the bounds don't rule out.  All decisions are made on exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navflow.llm.common import stored
from navflow.runtime import ship_package

DIMENSIONS = 64
SCALE = 256
PIVOTS = 8

# Components are kept below this size, so that squared distances fit 64 bits.
_LARGEST = 2**27


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long binary rows of 32-bit integers as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(len(column), width).astype(np.int64)


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of integer vectors, row by row."""
    gap = vectors - others
    return np.einsum("...i,...i->...", gap, gap)


def spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of ``vectors``, each the farthest from those chosen before."""
    chosen = [0]
    nearest = squared_distances(vectors, vectors[0])
    while len(chosen) < min(count, len(vectors)) and nearest.max():
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared_distances(vectors, vectors[chosen[-1]]))
    return vectors[chosen]


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each vector, the first of equally near ones, its squared distance, and the number of distances computed."""
    centroid_to_pivots = np.sqrt(squared_distances(centroids[:, None], pivots[None]).astype(float))
    bound = np.abs(to_pivots[:, None, 0] - centroid_to_pivots[None, :, 0])
    for i in range(1, len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, None, i] - centroid_to_pivots[None, :, i]), out=bound)
    rows = np.arange(len(vectors))
    guess = bound.argmin(axis=1)
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    distance[rows, guess] = squared_distances(vectors, centroids[guess])
    # The margin is far above the rounding of the bounds, so equally near centroids always stay.
    left = bound <= np.sqrt(distance[rows, guess].astype(float))[:, None] * (1 + 1e-9) + 1e-3
    left[rows, guess] = False
    row, centroid = np.nonzero(left)
    for at in range(0, len(row), 1 << 16):
        r, c = row[at : at + (1 << 16)], centroid[at : at + (1 << 16)]
        distance[r, c] = squared_distances(vectors[r], centroids[c])
    best = distance.argmin(axis=1)
    return best, distance[rows, best], len(vectors) + len(row)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        if batch.num_rows:
            vectors = _matrix(batch.column("vector"), centroids.shape[1])
            to_pivots = np.frombuffer(b"".join(batch.column("to_pivots").to_pylist()), float).reshape(len(vectors), len(pivots))
            yield batch, vectors, *nearest_centroids(vectors, to_pivots, centroids, pivots)[:2]


def cluster_vectors(
    vectors: DataFrame, clusters: int, rounds: int, seed: int = 0, dimensions: int = DIMENSIONS, scale: int = SCALE, pivots: int = PIVOTS,
) -> DataFrame:
    """Clusters ``vectors`` (``vec_id``, ``embedding``) around ``clusters`` centroids.

    Components are turned into integers, ``floor(scale * x)``, cut off at 2**27 in size.  The centroids start as the vectors with the
    smallest SHA-256 of ``<seed>:<vec_id>``.  Each round assigns every vector to the nearest centroid, the first of
    equally near ones, and moves centroids to the floor of their vectors' mean; one without vectors stays.

    Returns ``vec_id``, ``cluster``, the squared ``distance``, its sums ``cluster_inertia`` and ``inertia``, and ``centroid``,
    an array of integers.  Vectors of another length, with null or non-finite components or without an id are left
    out.  With fewer vectors than ``clusters`` each is a centroid; without any the result is empty.  Repeated rows count each.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where("vec_id is not null").where((F.size("embedding") == dimensions) & finite)
    valid = valid.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))

    def whole(rows: np.ndarray) -> np.ndarray:
        return np.clip(np.floor(rows * scale), -_LARGEST, _LARGEST).astype(np.int64)

    # One row for each cluster.
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = valid.orderBy(order).limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    centroids = whole(np.array([r["embedding"] for r in first]))
    fixed = spread_out(centroids, pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = whole(batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions))
                to_pivots = np.sqrt(np.stack([squared_distances(rows, p) for p in fixed], axis=1).astype(float))
                columns = [pa.array([r.tobytes() for r in m], pa.binary()) for m in (rows.astype(np.int32), to_pivots)]
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), *columns], ["vec_id", "vector", "to_pivots"])

    table = stored(valid.mapInArrow(measure, "vec_id long, vector binary, to_pivots binary"), "pivot-table")

    for _ in range(rounds):
        now = centroids

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(now), np.zeros(len(now), np.int64)
            for _, rows, cluster, _ in _assigned(batches, now, fixed):
                np.add.at(sums, cluster, rows)
                counts += np.bincount(cluster, minlength=len(now))
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

        # One row for each component of each centroid.
        parts = table.mapInArrow(add_up, "cluster int, n long, sums array<long>").select("cluster", "n", F.posexplode("sums").alias("place", "sum"))
        totals = parts.groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).collect()
        centroids = now.copy()
        for r in totals:
            centroids[r["cluster"], r["place"]] = r["sum"] // r["n"]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in _assigned(batches, centroids, fixed):
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(table.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    whole_inertia = sum(inertia.values())
    about = spark.createDataFrame(
        [(c, i, whole_inertia, centroids[c].tolist()) for c, i in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid array<long>"
    )
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
