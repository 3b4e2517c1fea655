"""A market index of all listed stocks, and how portfolios compare with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navflow.operators.joins import bounded_broadcast
from navflow.operators.pricing import K, complete_portfolio_days


def market_index(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Columns ``as_of`` and ``index``, one row for each day in ``prices``, starting at 1.

    Every day multiplies the index by the mean of price / price on the day before, over the listed tickers
    with positive prices on both days; without any it stays.  Stocks thus count equally, whatever they cost.
    """
    # One row a day, so these windows over all days stay as small as the calendar.
    in_order = Window.orderBy("as_of")
    days = prices.select("as_of").distinct().select("as_of", F.lag("as_of").over(in_order).alias("day_before"))
    listed = prices.join(bounded_broadcast(listings.select("ticker")), "ticker", "left_semi")
    last = F.lag(F.struct("as_of", "price")).over(Window.partitionBy("ticker").orderBy("as_of"))
    moves = listed.withColumn("last", last).where("price > 0 and last.price > 0")
    moves = moves.groupBy("as_of", F.col("last.as_of").alias("day_before")).agg(
        F.avg(F.col("price").cast("double") / F.col("last.price").cast("double")).alias("growth")
    )
    growth = F.coalesce("growth", F.lit(1.0))
    return days.join(moves, ["as_of", "day_before"], "left").select("as_of", F.product(growth).over(in_order).alias("index"))


def market_comparison(prices: DataFrame, holdings: DataFrame, listings: DataFrame) -> DataFrame:
    """Each portfolio's return, the market's over the same days, and how the portfolio follows the market.

    ``prices`` has the latest price of every ticker and trading day, held or not.  Returns run from a portfolio's
    first valued day to its last.  ``beta`` is the slope of its percent changes between consecutive valued days on
    those of the index, ``correlation`` is Pearson's; both are NULL where either side never varies (``beta``: the
    index).  Changes from values of 0 or less have no percentage and are left out.
    """
    values = complete_portfolio_days(prices, holdings, days_together=True).withColumn("value", F.col("value").cast("double"))
    # One row a day: small however large the feed.
    values = values.join(F.broadcast(market_index(prices, listings)), "as_of")
    before = F.lag(F.struct("value", "index")).over(Window.partitionBy(*K).orderBy("as_of"))
    values = values.withColumn("before", before)
    known = F.col("before.value") > 0
    changes = values.select(
        *K, "as_of", "value", "index",
        F.when(known, (F.col("value") - F.col("before.value")) / F.col("before.value") * 100).alias("own"),
        F.when(known, (F.col("index") - F.col("before.index")) / F.col("before.index") * 100).alias("market"),
    )
    ends = F.struct("value", "index")
    found = changes.groupBy(*K).agg(
        F.min_by(ends, "as_of").alias("first"), F.max_by(ends, "as_of").alias("last"), F.covar_pop("own", "market").alias("together"),
        F.var_pop("market").alias("var_market"), (F.stddev_pop("own") * F.stddev_pop("market")).alias("apart"),
    )
    return found.select(
        *K, F.when(F.col("first.value") > 0, (F.col("last.value") - F.col("first.value")) / F.col("first.value") * 100).alias("return_pct"),
        ((F.col("last.index") - F.col("first.index")) / F.col("first.index") * 100).alias("market_return_pct"),
        F.try_divide("together", "var_market").alias("beta"), F.try_divide("together", "apart").alias("correlation"),
    )
