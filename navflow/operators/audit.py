"""Feed audits: corrections, lateness and redelivery.

``late_ticks`` needs, for every tick, the latest day among all ticks before it
in feed order: a prefix maximum over the whole feed.  Instead of a window
without partitions (which runs in a single task), the feed is range
partitioned by ``seq`` and checkpointed; a window computes the running maximum
of each partition, and the maxima of all earlier partitions (one row per
partition) are combined and joined back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navflow.config import shared_dir
from navflow.operators.joins import bounded_broadcast


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per seq (copies are identical); hashed and combined map-side."""
    return ticks.distinct()


def tick_corrections(ticks: DataFrame) -> DataFrame:
    """Ticker-days quoted with two or more distinct prices.

    Columns: as_of, ticker, n_ticks (distinct seqs), n_prices, first_price
    (lowest seq), last_price (highest seq).
    """
    # Copies are removed by seq and every later grouping is combined before its
    # shuffle, so a much quoted ticker-day is spread over many tasks.
    per_seq = ticks.select("seq", "as_of", "ticker", "price").distinct()
    per_price = per_seq.groupBy("as_of", "ticker", "price").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("lo"), F.max("seq").alias("hi")
    )
    g = per_price.groupBy("as_of", "ticker").agg(
        F.sum("n").alias("n_ticks"),
        F.count(F.lit(1)).alias("n_prices"),
        F.min_by("price", "lo").alias("first_price"),
        F.max_by("price", "hi").alias("last_price"),
    )
    return g.filter(F.col("n_prices") >= 2).select(
        "as_of", "ticker", F.col("n_ticks").cast("long"), F.col("n_prices").cast("long"), "first_price", "last_price"
    )


def late_ticks(ticks: DataFrame, partitions: int | None = None) -> DataFrame:
    """Ticks whose day is earlier than the latest day of any earlier tick.

    Columns: seq, ticker, as_of, max_prior_as_of, days_behind.  Copies of a
    seq count once; the first tick is never late.
    """
    spark = ticks.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    t = distinct_ticks(ticks.select("seq", "ticker", "as_of"))
    # Both branches below must see the same partition ids; range bounds come
    # from sampling, so the partitioned feed is checkpointed once and read
    # twice rather than recomputed.
    t = t.repartitionByRange(n, "seq").withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    runs = t.withColumn("prior_in_part", F.max("as_of").over(earlier))
    part_max = t.groupBy("part").agg(F.max("as_of").alias("part_max"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_max.select("part", F.max("part_max").over(before).alias("prior_parts"))
    runs = runs.join(bounded_broadcast(offsets), "part", "left")
    prior = F.greatest(F.col("prior_in_part"), F.col("prior_parts"))
    out = runs.withColumn("max_prior_as_of", prior).filter(F.col("as_of") < F.col("max_prior_as_of"))
    return out.select(
        "seq", "ticker", "as_of", "max_prior_as_of",
        F.datediff("max_prior_as_of", "as_of").cast("int").alias("days_behind"),
    )


def redelivered(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed, every seq delivered on more than one row and its copy count."""
    parts = [
        df.groupBy("seq").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
        .select(F.lit(name).alias("source"), "seq", "copies")
        for name, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def nav_history_gaps(nav: DataFrame) -> DataFrame:
    """Trading days inside each portfolio's stored span that have no NAV row.

    The span runs from the portfolio's first to its last stored day.  Days
    are generated per portfolio from that span (bounded by the calendar,
    not by the data volume) and anti-joined with the history on the full
    key.  Columns: investor_id, portfolio_id, as_of.
    """
    from navflow.functions import is_trading_day

    keys = ["investor_id", "portfolio_id"]
    spans = nav.groupBy(*keys).agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi"))
    days = spans.select(*keys, F.explode(F.sequence("lo", "hi")).alias("as_of")).filter(is_trading_day("as_of"))
    return days.join(nav.select(*keys, "as_of"), [*keys, "as_of"], "left_anti")
