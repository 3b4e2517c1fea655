"""Monthly figures straight from prices: what moved each portfolio, and investors' statements.

Only the last valued day of each month is priced, so that months of daily positions are
never computed.  Valued days are those on which all tickers of an investor have a price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navflow.config import MONEY
from navflow.operators.joins import salted_join
from navflow.operators.pricing import K, add_daily_change, complete_investor_days


def valued_months(prices: DataFrame, holdings: DataFrame) -> DataFrame:
    """Each investor's months with a valued day: ``month``, ``end_day`` and ``base_day``.

    ``end_day`` is the last valued day.  ``base_day`` is the last one before the month, or the first
    of all in an investor's first month.
    """
    days = complete_investor_days(prices, holdings)
    months = days.groupBy("investor_id", F.trunc("as_of", "month").alias("month")).agg(
        F.max("as_of").alias("end_day"), F.min("as_of").alias("first_day")
    )
    before = F.lag("end_day").over(Window.partitionBy("investor_id").orderBy("month"))
    return months.select("investor_id", "month", "end_day", F.coalesce(before, "first_day").alias("base_day"))


def change_attribution(prices: DataFrame, holdings: DataFrame) -> DataFrame:
    """What each holding contributed to its portfolio's change in value in each month.

    ``contribution`` is the quantity times the change in price from ``base_day`` to ``end_day``, so the
    contributions of a month add up to the portfolio's change between these days.
    """
    ends = F.explode(F.array(F.struct(F.col("end_day").alias("as_of"), F.lit(1).alias("sign")), F.struct(F.col("base_day").alias("as_of"), F.lit(-1).alias("sign"))))
    held = holdings.join(valued_months(prices, holdings), "investor_id").select(*K, "month", "ticker", "quantity", ends.alias("end"))
    held = held.select(*K, "month", "ticker", "end.as_of", (F.col("quantity") * F.col("end.sign")).alias("quantity"))
    priced = salted_join(held, prices.select("ticker", "as_of", "price"), ["ticker", "as_of"], spread_by=K)
    return priced.groupBy(*K, "month", "ticker").agg(
        F.sum(F.col("quantity") * F.col("price")).try_cast(MONEY).alias("contribution")
    )


def investor_statements(prices: DataFrame, holdings: DataFrame, investors: DataFrame) -> DataFrame:
    """One statement for each investor and month with a valued day, as of the last such day.

    ``value`` covers all portfolios.  The change is that since the previous statement.  Name and city are
    those of the ``investors`` dimension, NULL where it lacks the investor.
    """
    held = holdings.join(valued_months(prices, holdings), "investor_id").select(
        *K, "month", "ticker", F.col("end_day").alias("as_of"), "quantity"
    )
    priced = salted_join(held, prices.select("ticker", "as_of", "price"), ["ticker", "as_of"], spread_by=K)
    values = priced.groupBy("investor_id", "month", "as_of").agg(
        F.count_distinct("portfolio_id").alias("portfolios"), F.sum(F.col("quantity") * F.col("price")).try_cast(MONEY).alias("value")
    )
    return add_daily_change(values, keys=["investor_id"]).join(investors.select("investor_id", "name", "city"), "investor_id", "left").select(
        "investor_id", "month", F.col("as_of").alias("statement_day"), "name", "city", "portfolios", "value", "change", "change_pct"
    )
