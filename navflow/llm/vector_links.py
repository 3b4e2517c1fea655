"""Linking near-duplicate vectors exactly.

Vectors of equal label whose cosine reaches a threshold are linked.  On unit
vectors that is a bound on their distance, a metric: pivots divide the space into
cells, each vector's home being that of its nearest pivot, and by the triangle
inequality a vector can only have links into cells whose pivot is not much further
away than its own.  It is copied to those, and every cell is joined by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navflow.llm.common import connected_components, stored
from navflow.operators.joins import bounded_broadcast
from navflow.runtime import ship_package

# A pivot for so many vectors, and most pivots in all (they are sent to every task).
CELL_VECTORS = 4096
MOST_PIVOTS = 1024

# Vectors of a cell that meet in one task are two blocks of this size at most.
BLOCK_VECTORS = 4096


def _unit(column: pa.Array, size: int) -> np.ndarray:
    x = column.values.slice(column.offsets[0].as_py(), len(column) * size).to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _cells(pivots: dict[tuple[int, int], np.ndarray], reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, sizes = batch.column("label").to_numpy(), batch.column("size").to_numpy()
            home, near = np.zeros(len(batch), np.int32), [[0]] * len(batch)
            for label, size in set(zip(labels.tolist(), sizes.tolist())):
                rows = np.flatnonzero((labels == label) & (sizes == size))
                if (label, size) in pivots:
                    x = _unit(batch.column("vector").take(pa.array(rows)), size)
                    away = np.sqrt(np.maximum(0, 2 - 2 * x @ pivots[label, size].T))
                    home[rows] = away.argmin(axis=1)
                    # Anything within reach of x in another cell is at least as near to that cell's pivot
                    # as to x's own, so that pivot is at most twice the reach further from x.
                    inside = away <= away.min(axis=1, keepdims=True) + 2 * reach + 1e-9
                    for row, cells in zip(rows.tolist(), inside):
                        near[row] = np.flatnonzero(cells).tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(home), pa.array(near, pa.list_(pa.int32()))], [*batch.schema.names, "home", "cells"]
            )

    return run


def _links(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        """Links from the vectors at home in block i to those of block j."""
        table = table.combine_chunks()
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        size = table["size"][0].as_py()
        x = _unit(table["vector"].chunk(0), size)
        own, other = np.flatnonzero(table["is_own"].to_numpy()), np.flatnonzero(table["is_other"].to_numpy())
        count, seen_own, seen_other = np.zeros(len(own), np.int64), np.zeros(len(own), bool), np.zeros(len(other), bool)
        link = np.zeros((len(own), len(other)), bool)
        for at in range(0, len(own), 512):
            rows = own[at : at + 512]
            part = (x[rows] @ x[other].T >= cosine) & (ids[rows][:, None] != ids[other][None, :])
            link[at : at + 512] = part
            count[at : at + 512] = part @ copies[other]
        pairs: list[tuple[int, int]] = []
        for start in np.flatnonzero(count):  # a spanning tree of what hangs together here, not all links
            if seen_own[start]:
                continue
            seen_own[start], todo = True, [start]
            while todo:
                row = todo.pop()
                new = np.flatnonzero(link[row] & ~seen_other)
                seen_other[new] = True
                pairs.extend((ids[own[start]], ids[other[k]]) for k in new)
                for k in new:
                    more = np.flatnonzero(link[:, k] & ~seen_own)
                    seen_own[more] = True
                    pairs.extend((ids[own[start]], ids[own[m]]) for m in more)
                    todo.extend(more.tolist())
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        n = len(own)
        return pa.table({
            "vec_id": np.concatenate([ids[own], a]), "links": np.concatenate([count, np.zeros(len(a), np.int64)]),
            "to": pa.array(np.concatenate([np.zeros(n, np.int64), b]), mask=np.arange(n + len(a)) < n),
        })

    return run


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links between vectors of equal label, as counts and components.

    ``vectors`` has ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label`` (integer).  Returns a row for each: ``vec_id``, ``n_links`` (other
    vectors whose cosine is at least ``cosine``, in double precision),
    ``component_id`` (smallest id that can be reached over links) and ``kept``,
    true for the one vector of each component that represents it.  Vectors that are
    null, zero or hold nulls or non-finite numbers, vectors without a label and
    vectors of different length link with nothing.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.col("label").cast("long").alias("label"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    # Equal vectors have equal links: the smallest id stands for all of them.
    distinct = stored(
        usable.groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")).withColumn("size", F.size("vector")),
        "distinct-vectors",
    )
    every = max(CELL_VECTORS, distinct.count() // MOST_PIVOTS)
    pivots: dict[tuple[int, int], list] = {}
    for row in distinct.where(F.pmod(F.xxhash64("vec_id"), F.lit(every)) == 0).select("label", "size", "vector").collect():
        pivots.setdefault((row["label"], row["size"]), []).append(row["vector"])
    units = {k: (x := np.array(v)) / np.linalg.norm(x, axis=1, keepdims=True) for k, v in pivots.items()}
    schema = "label long, vector array<double>, vec_id long, copies long, size int, home int, cells array<int>"
    placed = distinct.mapInArrow(_cells(units, (2 - 2 * cosine) ** 0.5), schema).withColumn("cell", F.explode("cells")).drop("cells")
    cell = ["label", "size", "cell"]
    large = placed.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks")).where("blocks > 1")
    placed = placed.join(bounded_broadcast(stored(large, "large-cells")), cell, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    # Block i of the vectors at home meets every block j; a vector is in the tasks of its row and its column.
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    steps = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_own = F.when(F.col("home") == F.col("cell"), F.transform(steps, lambda j: F.struct(F.col("block").alias("i"), j.alias("j")))).otherwise(F.array())
    as_other = F.transform(steps, lambda i: F.struct(i.alias("i"), F.col("block").alias("j")))
    tasks = placed.withColumn("task", F.explode(F.array_union(as_own, as_other))).select(
        *cell, "task.i", "task.j", "vec_id", "vector", "copies",
        ((F.col("home") == F.col("cell")) & (F.col("block") == F.col("task.i"))).alias("is_own"), (F.col("block") == F.col("task.j")).alias("is_other"),
    )
    found = stored(tasks.groupBy(*cell, "i", "j").applyInArrow(_links(cosine), "vec_id long, links long, to long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = connected_components(found.where("to is not null").select(F.col("vec_id").alias("a"), F.col("to").alias("b")))
    per_vector = distinct.select("label", "vector", "vec_id", "copies").join(counts, "vec_id", "left").join(
        classes.withColumnRenamed("node", "vec_id"), "vec_id", "left"
    ).select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component"),
    )
    per_vector = stored(per_vector, "vector-classes")
    known = usable.join(per_vector, ["label", "vector"]).select("vec_id", "links", "component")
    return vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(True)).alias("kept"),
    )
