"""From ticks and holdings to daily portfolio valuations.

The batch plan is::

    ticks -> trading days -> held tickers -> latest price per (as_of, ticker)
          -> one row per ticker and month -> salted join to holdings
          -> shuffle by investor_id: positions, portfolio sums + completeness gate,
             change against the previous valued day

The latest-price aggregate is combined map-side, so a heavily quoted ticker
collapses to one row per day and task before it is shuffled.  The position
join splits tickers that many portfolios hold (see ``salted_join``).  Sums, the
gate and changes share one shuffle keyed by investor.  Where an investor has very many
holdings, or only values are wanted, the month joins the key, which spreads even a very
large investor over many tasks; changes then need a shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navflow.config import MONEY, shared_dir
from navflow.functions import is_trading_day, percent_half_up
from navflow.operators.joins import bounded_broadcast, salted_join

K = ["investor_id", "portfolio_id"]

# Most holdings of an investor whose days are all valued in one task.
INVESTOR_HOLDINGS = 10_000


def trading_day_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks dated Monday to Friday and not on a fixed holiday; copies kept."""
    return ticks.filter(is_trading_day("as_of"))


def trading_calendar(ticks: DataFrame) -> DataFrame:
    """Every trading day from the earliest to the latest ``as_of`` of ``ticks``.

    The span is one aggregate row; the days are generated from it, so the
    result depends on the span only, never on how many ticks there are.
    """
    span = ticks.agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("as_of"))
    return days.filter(is_trading_day("as_of"))


def latest_price(ticks: DataFrame) -> DataFrame:
    """The highest-``seq`` quote of each ``(as_of, ticker)``, any exchange.

    Redelivered copies share a seq and are identical, so they never change
    the winner.  ``max_by`` is a combinable aggregate: map-side partial
    aggregation reduces a hot ticker before the shuffle.
    """
    cols = [c for c in ("price", "exchange", "seq") if c in ticks.columns]
    win = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("seq"))
    return (
        ticks.groupBy("as_of", "ticker").agg(win.alias("w"))
        .select("as_of", "ticker", *[F.col(f"w.{c}").alias(c) for c in cols])
    )


def required_tickers(holdings: DataFrame) -> DataFrame:
    """Distinct ``(investor_id, ticker)``: every ticker an investor needs priced."""
    return holdings.select("investor_id", "ticker").distinct()


def held_prices(ticks: DataFrame, holdings: DataFrame) -> DataFrame:
    """Latest trading-day prices of tickers that somebody holds.

    Unheld tickers are dropped before the aggregate by a semi join against the
    distinct held tickers, broadcast when their count is proven small.
    """
    held = bounded_broadcast(holdings.select("ticker").distinct())
    t = trading_day_ticks(ticks.select("seq", "ticker", "as_of", "price"))
    t = t.join(held, "ticker", "left_semi")
    # A fixed-width buffer (decimal price, long seq) keeps this a hash
    # aggregate with map-side combining.
    return t.groupBy("as_of", "ticker").agg(F.max_by("price", "seq").alias("price"))


def position_values(ticks: DataFrame, holdings: DataFrame) -> DataFrame:
    """Each holding priced on each day its ticker has a price; no gate."""
    prices = held_prices(ticks, holdings)
    pos = salted_join(holdings, prices, ["ticker"], spread_by=K)
    return pos.select(
        *K, "ticker", "as_of", "quantity", "price",
        (F.col("quantity") * F.col("price")).try_cast(MONEY).alias("position_value"),
    )


def priced_holdings(holdings: DataFrame, prices: DataFrame, by: list[str]) -> DataFrame:
    """``holdings`` on each day their ticker has a price, with the other columns of ``prices``; dealt to tasks by ``by``.

    ``by`` has columns of ``holdings``, and ``month`` if each month may go to another task.

    A ticker's prices of a month are joined and shuffled as one row, so that the rows of single days, by far the
    most, are only made where they are used.  Group by ``by`` and more to use them without another shuffle.
    """
    each = [c for c in prices.columns if c != "ticker"]
    months = prices.groupBy("ticker", F.trunc("as_of", "month").alias("as_of")).agg(F.collect_list(F.struct(*each)).alias("_days"))
    months = months.select("ticker", "as_of", *[F.col(f"_days.{c}").alias(f"_{c}") for c in each])
    joined = salted_join(holdings, months, ["ticker"], spread_by=[c for c in K if c in holdings.columns]).repartition(*["as_of" if c == "month" else c for c in by])
    days = F.arrays_zip(*[F.col(f"_{c}") for c in each])
    joined = joined.select(*holdings.columns, F.col("as_of").alias("month"), F.explode(days).alias("_day"))
    return joined.select(*holdings.columns, "month", *[F.col(f"_day._{c}").alias(c) for c in each])


def complete_portfolio_days(prices: DataFrame, holdings: DataFrame, *more: Column, days_together: bool = False) -> DataFrame:
    """The exact ``value`` of each portfolio on its investor's complete days, from a price table ``(as_of, ticker, price)``.

    An investor-day is complete when every holding row of the investor is
    priced, which is the same as every ticker of the investor's required set
    being priced, because holdings repeat no ``(investor, portfolio, ticker)``.
    A ticker missing from one portfolio therefore blocks the investor's
    other portfolios too.

    ``more`` are further named aggregates over a portfolio's ``ticker``, ``quantity`` and ``price`` on the day.
    With ``days_together`` one task gets all days of an investor, unless it has too many holdings, so that
    windows and groups over a portfolio's days need no further shuffle.
    """
    inv_rows = holdings.groupBy("investor_id").agg(F.count(F.lit(1)).alias("n_inv_rows"))
    h = holdings.join(inv_rows, "investor_id")
    together = days_together and inv_rows.where(F.col("n_inv_rows") > INVESTOR_HOLDINGS).isEmpty()
    by = ["investor_id"] if together else ["investor_id", "month"]
    pos = priced_holdings(h, prices.select("as_of", "ticker", "price"), by)
    per_port = pos.groupBy(*K, "month", "as_of").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("value"),
        *more,
        F.count(F.lit(1)).alias("n_priced"),
        F.max("n_inv_rows").alias("n_inv_rows"),
    )
    inv_day = Window.partitionBy("investor_id", "month", "as_of")
    gated = per_port.withColumn("n_inv_priced", F.sum("n_priced").over(inv_day))
    return gated.filter(F.col("n_inv_priced") == F.col("n_inv_rows")).drop("month", "n_inv_priced", "n_inv_rows", "n_priced")


def portfolio_value_from_prices(prices: DataFrame, holdings: DataFrame, days_together: bool = False) -> DataFrame:
    """Gated portfolio values as money from a price table ``(as_of, ticker, price)``."""
    return complete_portfolio_days(prices, holdings, days_together=days_together).select(*K, "as_of", F.col("value").try_cast(MONEY).alias("value"))


def portfolio_value(ticks: DataFrame, holdings: DataFrame) -> DataFrame:
    """Value of each portfolio on the days its whole investor is priced."""
    return portfolio_value_from_prices(held_prices(ticks, holdings), holdings)


def add_daily_change(values: DataFrame, order: str = "as_of", keys: list[str] = K) -> DataFrame:
    """Change and percent change against the previous valued day, or the row before in another ``order``.

    With ``p`` the value on the portfolio's previous valued date: if ``p > 0``
    the change is ``value - p`` and the percent is ``change / p * 100`` rounded
    half away from zero to 2 places; otherwise both are 0, including on the
    first valued date.  Skipped days are bridged.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    prev = F.lag("value").over(w)
    v = values.withColumn("_prev", prev)
    positive = F.col("_prev") > 0
    change = F.when(positive, F.col("value") - F.col("_prev")).otherwise(F.lit(0))
    v = v.withColumn("change", change.try_cast(MONEY))
    pct = percent_half_up(F.col("change"), F.col("_prev"))
    v = v.withColumn("change_pct", F.when(positive, pct).otherwise(F.lit(0)).try_cast(MONEY))
    # As rows of a generator they're computed once; later filters would repeat plain expressions wherever they use them.
    return v.select(*values.columns, F.inline(F.array(F.struct("change", "change_pct"))))


def latest_values(values: DataFrame, order: str = "as_of") -> DataFrame:
    """The row of each portfolio with the highest ``order``.

    Columns of fixed width, unlike a struct of them, are combined without sorting all rows first.
    """
    newest = [(F.max(c) if c == order else F.max_by(c, order)).alias(c) for c in values.columns if c not in K]
    return values.groupBy(*K).agg(*newest)


def daily_valuations(ticks: DataFrame, holdings: DataFrame) -> DataFrame:
    """Value, change and percent change per portfolio and valued day."""
    return add_daily_change(portfolio_value_from_prices(held_prices(ticks, holdings), holdings, days_together=True)).select(
        *K, "as_of", "value", "change", "change_pct"
    )


def investor_coverage(prices: DataFrame, holdings: DataFrame) -> DataFrame:
    """Priced required tickers per investor-day with at least one priced, from ``held_prices``.

    Columns: investor_id, as_of, n_priced, n_tickers.
    """
    req = required_tickers(holdings)
    n_req = req.groupBy("investor_id").agg(F.count(F.lit(1)).cast("int").alias("n_tickers"))
    req = req.join(n_req, "investor_id")
    hits = priced_holdings(req, prices.select("ticker", "as_of"), ["investor_id", "month"])
    return hits.groupBy("investor_id", "month", "as_of").agg(
        F.count(F.lit(1)).cast("int").alias("n_priced"),
        F.max("n_tickers").alias("n_tickers"),
    ).drop("month")


def complete_days(ticks: DataFrame, holdings: DataFrame) -> DataFrame:
    """Investor-days on which every required ticker has a price; no fill."""
    return complete_investor_days(held_prices(ticks, holdings), holdings)


def complete_investor_days(prices: DataFrame, holdings: DataFrame) -> DataFrame:
    """The complete days of each investor from ``held_prices``."""
    cov = investor_coverage(prices, holdings)
    return cov.filter(F.col("n_priced") == F.col("n_tickers")).select("investor_id", "as_of", "n_tickers")


def blocked_investor_days(ticks: DataFrame, holdings: DataFrame) -> DataFrame:
    """Investor-days with ticks but not valued, listing the unpriced tickers.

    Days range over trading days with at least one tick.  For each required
    ticker the days it lacks a price are generated from the span of those
    days (one scalar aggregate; the day list is bounded by the calendar
    span, not by the data volume), anti-joined with its
    prices, and then attached to the investors needing it with the salted
    join, so a widely held ticker is spread over many tasks.
    """
    # The feed is read once; all that follows needs only which ticker has a price on which day.
    shared_dir(ticks.sparkSession)
    priced = trading_day_ticks(ticks.select("ticker", "as_of")).distinct().checkpoint(eager=True)
    days = bounded_broadcast(priced.select("as_of").distinct())
    req = required_tickers(holdings)
    tickers = req.select("ticker").distinct()
    lo, hi = days.agg(F.min("as_of"), F.max("as_of")).first()
    if lo is None:
        lo = hi = "1970-01-01"
    grid = (
        tickers.select("ticker", F.explode(F.sequence(F.lit(lo).cast("date"), F.lit(hi).cast("date"))).alias("as_of"))
        .join(days, "as_of", "left_semi")
    )
    missing = grid.join(priced, ["ticker", "as_of"], "left_anti")
    per_inv = salted_join(req, missing, ["ticker"], spread_by=["investor_id"])
    per_inv = per_inv.repartition("investor_id", "as_of")
    return per_inv.groupBy("investor_id", "as_of").agg(
        F.sort_array(F.collect_set("ticker")).alias("missing")
    ).select("investor_id", "as_of", "missing", F.size("missing").cast("int").alias("n_missing"))
