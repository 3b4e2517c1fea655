"""Returns, volatility and drawdown of portfolios from their NAV history, and of investors from their statements.

One window per portfolio or investor carries the previous value and the highest value so far with its
day, and one aggregate over the same shuffle derives all figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navflow.operators.pricing import K


def _pct(change: Column, base: Column) -> Column:
    """``change`` in percent of ``base``, NULL where that isn't positive.  Both are whole cents, so equal ratios are equal doubles."""
    return F.when(base > 0, change / base * 100)


def portfolio_performance(nav: DataFrame) -> DataFrame:
    """One row for each portfolio; missing days are bridged.

    ``total_return_pct`` and the entries of ``yearly`` compare the last NAV with the first, or with the last
    one before the year.  ``stddev_return_pct`` is the sample deviation of the changes between consecutive
    rows.  ``max_drawdown_pct`` is the deepest fall below the highest NAV so far, first reached on ``trough_day``
    from ``peak_day``, the last day before it at that high; without a fall it is 0 and both days are NULL.
    """
    return _performance(nav.select(*K, "as_of", (F.col("nav_per_share") * 100).cast("long").alias("nav")), K)


def investor_performance(statements: DataFrame) -> DataFrame:
    """The figures of ``portfolio_performance`` for all portfolios of an investor together, from monthly statements.

    Holdings don't change, so changes in value are returns.  Returns and falls are those between ``statement_day``s.
    """
    cents = (F.col("value") * 100).cast("long")
    return _performance(statements.select("investor_id", F.col("statement_day").alias("as_of"), cents.alias("nav")), ["investor_id"])


def _performance(nav: DataFrame, keys: list[str]) -> DataFrame:
    """The figures for each of ``keys`` from its values ``nav`` in cents."""
    in_order = Window.partitionBy(*keys).orderBy("as_of")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = nav.withColumn("year", F.year("as_of"))
    rows = rows.select(
        "*", F.lag("nav").over(in_order).alias("before"), F.max(F.struct("nav", "as_of")).over(so_far).alias("high"),
        (F.lead("year").over(in_order).eqNullSafe(F.col("year"))).alias("more"),
    )
    fall = _pct(F.col("high.nav") - F.col("nav"), F.col("high.nav"))
    # Of equal falls the earliest has the highest negated day.
    deepest = F.struct(fall.alias("fall"), (-F.unix_date("as_of")).alias("first"), "as_of", F.col("high.as_of").alias("peak"))
    totals = rows.groupBy(*keys).agg(
        F.min_by("nav", "as_of").alias("first"), F.max_by("nav", "as_of").alias("last"),
        F.stddev_samp(_pct(F.col("nav") - F.col("before"), F.col("before"))).alias("stddev_return_pct"),
        F.max(F.when(fall > 0, deepest)).alias("low"),
        F.array_sort(F.collect_list(F.when(~F.col("more"), F.struct("year", "nav")))).alias("ends"),
    )
    yearly = F.transform("ends", lambda end, i: F.struct(
        end["year"].alias("year"),
        F.transform(F.array(F.when(i == 0, F.col("first")).otherwise(F.get("ends", i - 1)["nav"])), lambda base: _pct(end["nav"] - base, base))[0].alias("return_pct"),
    ))
    return totals.select(
        *keys, _pct(F.col("last") - F.col("first"), F.col("first")).alias("total_return_pct"), "stddev_return_pct",
        F.coalesce("low.fall", F.lit(0.0)).alias("max_drawdown_pct"), F.col("low.peak").alias("peak_day"), F.col("low.as_of").alias("trough_day"),
        yearly.alias("yearly"),
    )
