"""NAV per share rows and the NAV upsert.

The stored NAV history has one row per ``(investor_id, portfolio_id, as_of)``.
An upsert replaces all three measures of a key with those of its newest
accepted message (NULLs included) and keeps every other stored row.  Only the
small side, the batch of messages, is aggregated by key; the large history is
filtered with an anti join against the batch's keys, so a batch never
reshuffles the whole history when its keys are few enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navflow.config import STORED, shared_dir
from navflow.functions import fits_decimal, money_div_half_up
from navflow.operators.joins import bounded_broadcast
from navflow.operators.messages import shares_lookup

KEY = ["investor_id", "portfolio_id", "as_of"]
MEASURES = ["nav_per_share", "daily_change", "daily_change_pct"]


def newest_per_key(rows: DataFrame, order: str = "seq") -> DataFrame:
    """The row with the highest ``order`` value per key (NULL measures win too)."""
    cols = [c for c in rows.columns if c not in KEY]
    w = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order))
    # Few keys repeat, so rows are shuffled before they're combined: no task sorts a whole file first.
    return rows.repartition(*KEY).groupBy(*KEY).agg(w.alias("w")).select(*KEY, *[F.col(f"w.{c}").alias(c) for c in cols])


def _winners(batch: DataFrame) -> DataFrame:
    """The newest row of each key, stored in the shared folder."""
    shared_dir(batch.sparkSession)
    return newest_per_key(batch.select(*KEY, *MEASURES, "seq")).checkpoint(eager=True)


def load_changes(history: DataFrame, batch: DataFrame) -> DataFrame:
    """What an upsert of ``batch`` changes in ``history``: one row for each key it inserts or updates.

    ``action`` is ``insert`` or ``update``, and each measure has its value before and after.  NULL differs from
    any value but not from NULL; keys restated unchanged have no row.
    """
    winners = _winners(batch)
    stored = history.select(*KEY, *[F.col(m).alias(f"old_{m}") for m in MEASURES], F.lit(True).alias("_stored"))
    stored = stored.join(bounded_broadcast(winners.select(*KEY)), KEY, "left_semi")
    both = winners.join(stored, KEY, "left")
    same = F.col("_stored").isNotNull()
    for m in MEASURES:
        same = same & F.col(f"old_{m}").eqNullSafe(F.col(m))
    measures = [c for m in MEASURES for c in (F.col(f"old_{m}"), F.col(m).alias(f"new_{m}"))]
    action = F.when(F.col("_stored").isNull(), "insert").otherwise("update")
    return both.where(~same).select(*KEY, action.alias("action"), *measures, "seq")


def upsert(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge accepted NAV rows (with ``seq``) into a NAV history.

    Per key the batch row with the highest seq replaces the stored measures;
    keys without batch rows keep their history row with a NULL seq.  Applying
    the same batch twice gives the same table.

    The batch's winners are used three times (size check, anti join, union),
    so they are checkpointed once to the shared folder; they are batch-sized,
    and the decoding upstream of them runs only once.
    """
    winners = _winners(batch)
    keys = bounded_broadcast(winners.select(*KEY))
    kept = history.select(*KEY, *MEASURES).join(keys, KEY, "left_anti").withColumn(
        "seq", F.lit(None).cast("long")
    )
    return kept.unionByName(winners)


def nav_measures_from_valuations(valuations: DataFrame, shares: DataFrame) -> DataFrame:
    """``valuations`` with their NAV measures as attempted, and whether the NAV table holds them (``fits``).

    Adds ``nav_per_share = value / shares`` and ``daily_change_per_share =
    change / shares``, half away from zero to cents, and ``daily_change`` and
    ``daily_change_pct``, the changes of the whole portfolio.
    """
    v = shares_lookup(valuations, shares)
    # As rows of a generator they're computed once, not again for each use in ``fits``.
    v = v.select("*", F.inline(F.array(F.struct(
        money_div_half_up(F.col("value"), F.col("shares")).alias("nav_per_share"),
        F.col("change").alias("daily_change"),
        F.col("change_pct").alias("daily_change_pct"),
        money_div_half_up(F.col("change"), F.col("shares")).alias("daily_change_per_share"),
    ))))
    # None of these is NULL for a valued day unless its computation left the
    # representable range, so NULL counts as not fitting.
    fits = F.lit(True)
    for m in [*MEASURES, "daily_change_per_share"]:
        fits = fits & F.col(m).isNotNull() & fits_decimal(F.col(m))
    return v.withColumn("fits", fits)


def nav_rows_from_valuations(valuations: DataFrame, shares: DataFrame) -> DataFrame:
    """NAV per share rows from daily valuations and shares outstanding, without those that don't fit."""
    stored = nav_measures_from_valuations(valuations, shares).where("fits")
    measures = [*MEASURES, "daily_change_per_share"]
    return stored.select(*KEY, *[F.col(m).cast(STORED).alias(m) for m in measures], "value")
