"""Valuations that carry a stock's last price over days without one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navflow.config import MONEY
from navflow.functions import is_trading_day
from navflow.operators.pricing import K, held_prices, priced_holdings, trading_day_ticks


def carried_prices(prices: DataFrame, until: DataFrame) -> DataFrame:
    """The price of each ticker on every trading day from its first one, with the day it comes from.

    ``until`` has one row with the last day, ``last_day``.
    """
    after = F.lead("as_of").over(Window.partitionBy("ticker").orderBy("as_of"))
    held = prices.withColumn("after", after).join(F.broadcast(until))
    end = F.coalesce(F.date_sub("after", 1), "last_day")
    days = held.select("ticker", "price", F.col("as_of").alias("price_day"), F.explode(F.sequence("as_of", end)).alias("as_of"))
    return days.filter(is_trading_day("as_of"))


def estimated_valuations(ticks: DataFrame, holdings: DataFrame) -> DataFrame:
    """Value of every portfolio on every trading day once each of its own tickers has had a price.

    ``carried_value`` is the part of ``value`` at prices of earlier days, ``carried`` the number of those tickers and
    ``oldest_price_day`` the earliest day a price comes from.  Days end with the feed.
    """
    until = trading_day_ticks(ticks.select("as_of")).agg(F.max("as_of").alias("last_day"))
    held = holdings.join(holdings.groupBy(*K).agg(F.count("*").alias("tickers")), K)
    priced = priced_holdings(held, carried_prices(held_prices(ticks, holdings), until), [*K, "month"])
    value, old = F.col("quantity") * F.col("price"), F.col("price_day") < F.col("as_of")
    days = priced.groupBy(*K, "month", "as_of").agg(
        F.sum(value).try_cast(MONEY).alias("value"), F.coalesce(F.sum(F.when(old, value)), F.lit(0)).try_cast(MONEY).alias("carried_value"),
        F.count(F.when(old, 1)).alias("carried"), F.min("price_day").alias("oldest_price_day"), F.count("*").alias("n"), F.max("tickers").alias("tickers"),
    )
    return days.filter(F.col("n") == F.col("tickers")).drop("month", "n", "tickers")
