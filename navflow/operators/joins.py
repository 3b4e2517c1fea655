"""Join strategies that hold up under skew.

``bounded_broadcast`` broadcasts a side only after counting that it really is
small, and otherwise leaves the join to a shuffle.  ``salted_join`` spreads
hot keys of a large side over several tasks: a key that holds a third of all
rows is split into as many buckets as its row count needs, and the matching
rows of the other side are copied once per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count that is broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000

# Rows of the large side handled by one bucket of a salted key.
ROWS_PER_BUCKET = 50_000

# Buckets per key when even the keys that need several are too many to broadcast.
UNIFORM_BUCKETS = 32


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most one more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is proven small."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def salted_join(
    big: DataFrame,
    other: DataFrame,
    keys: list[str],
    rows_per_bucket: int = ROWS_PER_BUCKET,
    spread_by: list[str] | None = None,
    uniform_buckets: int = UNIFORM_BUCKETS,
) -> DataFrame:
    """Inner equi-join of ``big`` and ``other`` on ``keys`` with hot keys split.

    The per-key row counts of ``big`` are aggregated (map-side combined, one
    row per key) and give each key ``ceil(count / rows_per_bucket)`` buckets.
    A ``big`` row goes to bucket ``hash(spread_by) mod n``; each ``other`` row is
    copied into all ``n`` buckets of its key.  The join then shuffles on
    ``keys + bucket``, so no task receives more than about ``rows_per_bucket``
    rows of one key from ``big``.  Keys absent from ``big`` drop out, as in an
    inner join.

    The per-key bucket counts are broadcast when their number is proven
    small; otherwise only those of keys with more than one bucket, of which
    there is at most one for each ``rows_per_bucket`` rows.  Should these be too
    many as well, every key gets ``uniform_buckets`` buckets, so the join
    never shuffles on a bare key that one hot key could dominate.
    """
    spread = spread_by or [c for c in big.columns if c not in keys]
    buckets = (
        big.groupBy(*keys).count()
        .select(*keys, F.greatest(F.lit(1), F.ceil(F.col("count") / F.lit(rows_per_bucket))).cast("int").alias("_buckets"))
    )
    hot = buckets.where("_buckets > 1")
    if is_small(buckets):
        buckets = F.broadcast(buckets)
        big_b = big.join(buckets, keys)
        other_b = other.join(buckets, keys)
    elif is_small(hot):
        one = {"_buckets": F.coalesce("_buckets", F.lit(1))}
        big_b = big.join(F.broadcast(hot), keys, "left").withColumns(one)
        other_b = other.join(F.broadcast(hot), keys, "left").withColumns(one)
    else:
        big_b = big.withColumn("_buckets", F.lit(uniform_buckets))
        other_b = other.withColumn("_buckets", F.lit(uniform_buckets))
    big_b = big_b.withColumn(
        "_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.col("_buckets")).cast("int")
    )
    other_b = other_b.withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)))
    return big_b.join(other_b.drop("_buckets"), [*keys, "_bucket"]).drop("_bucket", "_buckets")
