"""Steps that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navflow.config import run_dir

# One word of a text: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage: later steps read files that survive the loss of any
    executor, and what was computed once is not computed again.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_parts(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """``df`` stored in global order: column ``part`` numbers the ranges in order.

    Every row of one part sorts before every row of the next, so that running
    figures need one window per part and one small table of part totals.
    """
    return stored(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), name)


def with_total_before(parts: DataFrame, order: list[str], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows that sort earlier.

    ``parts`` comes from ``in_parts``.  The table of part totals has one row
    for each part, however large the input, and is broadcast.
    """
    totals = parts.groupBy("part").agg(F.sum(value).alias("_sum"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.join(F.broadcast(totals), "part")
        .withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_base")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of an undirected graph.

    ``edges`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, the smallest node that can be reached.  Each pass hangs
    every node below its smallest neighbour and contracts the graph to the
    nodes they hang below; the number of edges shrinks quickly, and the passes
    end when none is left.  All passes are joins and aggregates, so a node with
    very many neighbours is combined before it is shuffled.
    """
    spark = edges.sparkSession
    levels = []
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("up")).select("node", F.least("node", "up").alias("up"))
        # Parents may hang below others in turn: one look further up halves long chains.
        higher = parents.select(F.col("node").alias("up"), F.col("up").alias("top"))
        parents = stored(parents.join(higher, "up").select("node", F.col("top").alias("up")), "parents")
        levels.append(parents)
        edges = (
            edges.join(parents.select(F.col("node").alias("a"), F.col("up").alias("ua")), "a")
            .join(parents.select(F.col("node").alias("b"), F.col("up").alias("ub")), "b")
            .where("ua != ub")
            .select(F.least("ua", "ub").alias("a"), F.greatest("ua", "ub").alias("b"))
            .distinct()
        )
        edges = stored(edges, "edges")
    if not levels:
        return spark.createDataFrame([], "node long, component long")
    found = levels[0].withColumnRenamed("up", "component")
    for level in levels[1:]:
        next_up = level.select(F.col("node").alias("component"), "up")
        found = found.join(next_up, "component", "left").select("node", F.coalesce("up", "component").alias("component"))
    return found
