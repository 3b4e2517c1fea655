"""Valuations as the live service makes them.

For every investor and day a buffer holds the latest price of each ticker that the
investor needs.  The tick that completes the set fires a valuation of all the investor's
portfolios and empties the buffer, so the day fires again only after a new full set.

A buffer has a ticker exactly if the ticker's last tick of the day came after the day's
last valuation.  So the last tick of each ticker and day, shared by all investors, and
the last valuation of each investor and day are all that must be known of the past.
Whole runs of days are valued together with numpy: of each needed ticker the first tick after the
last valuation is looked up, and the latest of these is the tick that fires.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from navflow.config import MONEY
from navflow.functions import is_trading_day
from navflow.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from navflow.operators.pricing import K, add_daily_change
from navflow.runtime import ship_package

# Holdings of the investors that are valued together.
GROUP_HOLDINGS = 100_000

# Ticks, and prices of holdings, that one task has at a time, as far as single days allow.
GROUP_TICKS = 500_000
GROUP_PRICES = 1_000_000

EMISSIONS = "investor_id string, portfolio_id string, as_of date, value decimal(18,2), emit_seq long"
QUOTES = "seq long, ticker string, as_of date, price decimal(12,2)"

_FIRED_SCHEMA = "investor_id string, portfolio_id string, day int, cents long, emit_seq long"
_LARGEST = 10**18  # in cents, the end of what money columns hold


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``starts``, one range after the other."""
    first = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) - np.repeat(first - starts, lengths)


def _starts(changed: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin, from whether each value but the first differs from the one before."""
    return np.flatnonzero(np.r_[True, changed])


def value_days(events: pd.DataFrame, holdings: pd.DataFrame) -> pd.DataFrame:
    """All valuations that the ticks of some days fire, for the investors of ``holdings``.

    ``events`` has ticks (``day``, ``ticker``, ``seq``, ``cents``) and the last valuations before
    them (``day``, ``investor_id``, ``seq``); the column that a row lacks is null.  ``holdings`` has one row for each
    portfolio (``investor_id``, ``portfolio_id``), with its ``tickers`` and their ``quantities``.
    """
    past = events["ticker"].isna()
    ticks, fired = events[~past], events[past]
    if ticks.empty or holdings.empty:
        return pd.DataFrame()
    owned = holdings.sort_values(["investor_id", "portfolio_id"], kind="stable")
    each = owned["tickers"].map(len).to_numpy()
    held = pd.DataFrame({
        **{c: np.repeat(owned[c].to_numpy(object), each) for c in K},
        "ticker": np.concatenate(owned["tickers"].to_list()), "quantity": np.concatenate(owned["quantities"].to_list()),
    })
    tickers = pd.Index(held["ticker"].unique())
    ticks = ticks[ticks["ticker"].isin(tickers)]
    if ticks.empty:
        return pd.DataFrame()
    need = tickers.get_indexer(held["ticker"])
    investor, names = pd.factorize(held["investor_id"].to_numpy(object))
    first = _starts(investor[1:] != investor[:-1])  # of each investor's holdings
    count = np.diff(np.r_[first, len(held)])

    # Ticks in order of day, ticker and seq, as one number each.
    seqs = np.unique(ticks["seq"].to_numpy(np.int64))
    days, day = np.unique(ticks["day"].to_numpy(np.int64), return_inverse=True)
    step = len(seqs) + 1
    code = (day * len(tickers) + tickers.get_indexer(ticks["ticker"])) * step + np.searchsorted(seqs, ticks["seq"].to_numpy(np.int64)) + 1
    order = np.argsort(code, kind="stable")
    code, cents = code[order], ticks["cents"].to_numpy(np.int64)[order]

    # Every investor on every day, and how many of the seqs the day's last valuation has behind it.
    who = np.tile(np.arange(len(names)), len(days))
    when = np.repeat(np.arange(len(days)), len(names))
    behind = np.zeros(len(who), np.int64)
    if len(fired):
        at, of = pd.Index(days).get_indexer(fired["day"].astype("int64")), pd.Index(names).get_indexer(fired["investor_id"])
        known = (at >= 0) & (of >= 0)
        np.maximum.at(behind, at[known] * len(names) + of[known], np.searchsorted(seqs, fired["seq"].to_numpy(np.int64)[known], "right"))

    quantity = held["quantity"].to_numpy(np.int64)
    most = float(np.abs(quantity).max()) * float(np.abs(cents).max()) * int(count.max())
    if most >= 2**62:  # exact integers of any size
        quantity, cents = quantity.astype(object), cents.astype(object)
    portfolio = held["portfolio_id"].to_numpy(object)
    found = []
    while len(who):
        length = count[who]
        rows = _ranges(first[who], length)
        start = np.cumsum(length) - length
        base = (np.repeat(when, length) * len(tickers) + need[rows]) * step
        place = np.searchsorted(code, base + np.repeat(behind, length), "right")
        next_tick = code[np.minimum(place, len(code) - 1)] - base
        missing = (place == len(code)) | (next_tick >= step)
        full = ~np.logical_or.reduceat(missing, start)
        fires = np.maximum.reduceat(np.where(missing, 0, next_tick), start)
        keep = np.repeat(full, length)
        who, when, behind = who[full], when[full], fires[full]
        if not len(who):
            break
        rows, base, length = rows[keep], base[keep], count[who]
        price = cents[np.searchsorted(code, base + np.repeat(behind, length), "right") - 1]
        owner = np.repeat(np.arange(len(who)), length)
        each = _starts((owner[1:] != owner[:-1]) | (portfolio[rows][1:] != portfolio[rows][:-1]))
        value = np.add.reduceat(quantity[rows] * price, each)
        cents_or_none = np.array([v if abs(v) < _LARGEST else None for v in value.tolist()], object)
        found.append((names[who[owner[each]]], portfolio[rows[each]], days[when[owner[each]]], cents_or_none, seqs[behind[owner[each]] - 1]))
    if not found:
        return pd.DataFrame()
    columns = ["investor_id", "portfolio_id", "day", "cents", "emit_seq"]
    result = pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*found)))))
    return result.astype({"cents": "Int64"})


def groups_of(n_ticks: int, n_days: int, n_held: int) -> tuple[int, int]:
    """How many groups investors are dealt to, and how many days of a group one task values at a time.

    Ticks are copied to every group that needs them and holdings to every run of days, so groups are
    as large and runs as long as a task's memory allows.
    """
    investors = -(-n_held // GROUP_HOLDINGS) or 1
    return investors, max(1, min(GROUP_TICKS * n_days // max(1, n_ticks), GROUP_PRICES * investors // max(1, n_held)))


def needed_ticks(ticks: DataFrame, holdings: DataFrame) -> DataFrame:
    """The ticks that can change a valuation: those on trading days, of tickers that somebody holds."""
    held = bounded_broadcast(holdings.select("ticker").distinct())
    return ticks.where(is_trading_day("as_of")).join(held, "ticker", "left_semi").select("seq", "ticker", "as_of", "price")


def fire_valuations(ticks: DataFrame, holdings: DataFrame, quotes: DataFrame | None = None, fired: DataFrame | None = None) -> DataFrame:
    """The valuations (``EMISSIONS``) that ``ticks``, from ``needed_ticks``, fire in ``seq`` order.

    ``quotes`` are the last ticks before them of each ticker and day, and ``fired`` has the seq of
    the last valuation of each investor and day; both are empty at the start of a feed.
    Copies of a tick change nothing.  A value of more than 18 digits is NULL.
    """
    spark = ticks.sparkSession
    ship_package(spark)
    day = F.datediff("as_of", F.lit("1970-01-01").cast("date"))
    both = ticks
    if quotes is not None:
        both = both.unionByName(quotes.select("seq", "ticker", "as_of", "price"))
    both = both.select(
        day.alias("day"), "ticker", F.lit(None).cast("string").alias("investor_id"), "seq", (F.col("price") * 100).cast("long").alias("cents")
    )
    n_ticks, n_days = both.agg(F.count("*"), F.count_distinct("day")).first()
    n_held = holdings.count()
    investors, span = groups_of(n_ticks, n_days, n_held)
    bucket = F.pmod(F.xxhash64("investor_id"), F.lit(investors)).cast("int")
    needed = holdings.select("ticker", bucket.alias("bucket")).distinct()
    events = both.join(bounded_broadcast(needed), "ticker")
    if fired is not None:
        past = fired.select(
            day.alias("day"), F.lit(None).cast("string").alias("ticker"), "investor_id", "seq", F.lit(None).cast("long").alias("cents")
        )
        events = events.unionByName(past.withColumn("bucket", bucket))
    days = F.floor(F.col("day") / span).cast("int")
    events = events.withColumn("days", days)
    # Every run of days needs the holdings.  They join the runs where these are valued, so that no copies are shuffled.
    owned = holdings.groupBy(*K).agg(F.collect_list(F.struct("ticker", "quantity")).alias("held"))
    owned = owned.select(*K, F.col("held.ticker").alias("tickers"), F.col("held.quantity").alias("quantities"), bucket.alias("bucket"))
    runs = both.select(days.alias("run")).distinct().crossJoin(F.broadcast(spark.range(investors).select(F.col("id").cast("int").alias("bucket"))))
    # Merged by the few bytes of their ticks, many groups would be too much for a task to sort, so then all partitions stay.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    apart = [tasks] if 4 * investors * n_days // span >= tasks else []
    owned = runs.repartition(*apart, "bucket", "run").join(F.broadcast(owned) if n_held <= BROADCAST_MAX_ROWS else owned, "bucket")
    found = events.groupBy("bucket", "days").cogroup(owned.groupBy("bucket", "run")).applyInPandas(value_days, _FIRED_SCHEMA)
    return found.select(
        *K, F.date_from_unix_date("day").alias("as_of"),
        (F.col("cents").cast("decimal(18,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(MONEY).alias("value"), "emit_seq",
    )


def add_emitted_change(emissions: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """Change and percent change of each valuation against the portfolio's one before it, whatever its day.

    ``last`` has the latest valuation of each portfolio before ``emissions``.
    """
    rows = emissions.withColumn("_old", F.lit(False))
    if last is not None:
        rows = rows.unionByName(last.withColumn("_old", F.lit(True)))
    return add_daily_change(rows, order="emit_seq").where(~F.col("_old")).select(*K, "as_of", "value", "change", "change_pct", "emit_seq")


def live_valuations(ticks: DataFrame, holdings: DataFrame) -> DataFrame:
    """Every valuation that the live service makes of a whole feed."""
    return add_emitted_change(fire_valuations(needed_ticks(ticks, holdings), holdings))


def outdated_valuations(live: DataFrame, final: DataFrame) -> DataFrame:
    """Portfolio-days whose last live valuation differs from the final one, with both.

    ``live`` has every emission; a later tick of the day that completed no new set left its
    last one outdated.  NULL differs from any figure but not from NULL.
    """
    figures = ["value", "change", "change_pct"]
    # Both are dealt to tasks by portfolio already, so that putting them together needs no shuffle, as a join would.
    both = live.select(*K, "as_of", F.struct(*figures).alias("figures"), "emit_seq")
    both = both.unionByName(final.select(*K, "as_of", F.struct(*figures).alias("figures"), F.lit(None).cast("long").alias("emit_seq")))
    days = both.groupBy(*K, "as_of").agg(
        F.max_by("figures", "emit_seq").alias("live"), F.max_by("figures", F.when(F.col("emit_seq").isNull(), 1)).alias("final")
    ).where("live is not null and final is not null")
    same = F.lit(True)
    for c in figures:
        same = same & F.col(f"live.{c}").eqNullSafe(F.col(f"final.{c}"))
    return days.where(~same).select(*K, "as_of", *[F.col(f"live.{c}").alias(f"live_{c}") for c in figures], *[f"final.{c}" for c in figures])
