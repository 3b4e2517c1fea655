"""Correcting misspelled tickers in the holdings, which keep investors from being valued."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navflow.operators.pricing import complete_investor_days, held_prices

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _spelling(ticker: str) -> Column:
    """A ticker without blanks at its ends and with A to Z in lower case."""
    return F.translate(F.btrim(ticker), _UPPER, _UPPER.lower())


def ticker_corrections(holdings: DataFrame, listings: DataFrame) -> DataFrame:
    """Held tickers (``ticker``) that aren't listed as written but match exactly one ``listed`` ticker otherwise."""
    known = listings.select(F.col("ticker").alias("listed")).distinct()
    single = known.groupBy(_spelling("listed").alias("spelling")).agg(F.count("*").alias("n"), F.first("listed").alias("listed")).where("n = 1")
    unknown = holdings.select("ticker").distinct().join(known, F.col("ticker") == F.col("listed"), "left_anti")
    return unknown.withColumn("spelling", _spelling("ticker")).join(single, "spelling").select("ticker", "listed")


def corrected_holdings(holdings: DataFrame, corrections: DataFrame) -> DataFrame:
    """``holdings`` with the listed tickers; rows of a portfolio that now share a ticker become one."""
    fixed = holdings.join(corrections, "ticker", "left").withColumn("ticker", F.coalesce("listed", "ticker"))
    return fixed.groupBy("investor_id", "portfolio_id", "ticker").agg(F.sum("quantity").alias("quantity"))


def freed_days(ticks: DataFrame, holdings: DataFrame, corrected: DataFrame, corrections: DataFrame) -> DataFrame:
    """For each investor with a corrected ticker: the corrections, and the days on which it can be valued before and after."""
    changed = holdings.join(corrections, "ticker").groupBy("investor_id").agg(F.array_sort(F.collect_set(F.struct("ticker", "listed"))).alias("corrections"))
    before, after = (h.join(changed.select("investor_id"), "investor_id", "left_semi") for h in (holdings, corrected))
    prices = held_prices(ticks, before.select("ticker").union(after.select("ticker")))
    for name, held in (("days_before", before), ("days_after", after)):
        days = complete_investor_days(prices, held).groupBy("investor_id").agg(F.count("*").alias(name))
        changed = changed.join(days, "investor_id", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return changed
