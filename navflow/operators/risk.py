"""What portfolios could lose in a day, by replaying past days on present positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from navflow.config import MONEY
from navflow.operators.pricing import K, complete_portfolio_days

# One scenario in so many is a loss beyond the value at risk: 95% confidence.
TAIL = 20


def portfolio_risk(prices: DataFrame, holdings: DataFrame) -> DataFrame:
    """Historical value at risk of each portfolio with a valued day, from ``held_prices``.

    ``value`` is that of the last valued day.  Every two consecutive valued days make a scenario, in which each position
    moves as its ticker's price did between them; its loss is the fall in ``value``, negative for a gain.  Days on which
    a price of the portfolio is 0 or less make none.  Of the worst twentieth of the ``scenarios``, rounded up,
    ``value_at_risk`` is the smallest loss and ``expected_shortfall`` the mean.  ``worst_day`` is the later day of the
    largest loss, the earliest if several are equal.  Without scenarios these three are NULL.

    A portfolio's prices of one day travel as one array in ticker order, so that days are compared without a
    row for each position and day being shuffled again.
    """
    held = F.transform(
        F.array_sort(F.collect_list(F.struct("ticker", "quantity", (F.col("price") * 100).cast("long").alias("cents")))),
        lambda p: F.struct(p["quantity"].alias("quantity"), p["cents"].alias("cents")),
    )
    days = complete_portfolio_days(prices, holdings, held.alias("held"), (F.min("price") > 0).alias("priced"), days_together=True)
    in_order = Window.partitionBy(*K).orderBy("as_of")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = days.select(
        *K, "as_of", "value", "held", F.lag("held").over(in_order).alias("before"), F.last("held").over(whole).alias("now"),
        (F.col("priced") & F.lag("priced").over(in_order)).alias("comparable"),
    )
    # Prices are whole cents, so equal moves are equal doubles and ties are exact.
    move = F.zip_with("before", "held", lambda a, b: (a["cents"] - b["cents"]) / a["cents"])
    losses = F.zip_with("now", move, lambda p, fall: p["quantity"].cast("double") * p["cents"] * fall)
    loss = F.when(F.col("comparable"), F.aggregate(losses, F.lit(0.0), lambda total, x: total + x) / 100)
    days = days.select(*K, "as_of", "value", loss.alias("loss"))
    found = days.groupBy(*K).agg(
        F.max_by("value", "as_of").try_cast(MONEY).alias("value"), F.count("loss").alias("scenarios"),
        F.sort_array(F.collect_list("loss"), asc=False).alias("losses"),
        F.max(F.when(F.col("loss").isNotNull(), F.struct("loss", (-F.unix_date("as_of")).alias("first"), "as_of"))).alias("worst"),
    )
    worst = F.slice("losses", 1, F.ceil(F.col("scenarios") / TAIL).cast("int"))
    return found.withColumn("tail", worst).select(
        *K, "value", "scenarios", F.try_element_at("tail", F.lit(-1)).alias("value_at_risk"),
        F.try_divide(F.aggregate("tail", F.lit(0.0), lambda total, x: total + x), F.size("tail")).alias("expected_shortfall"),
        F.col("worst.as_of").alias("worst_day"),
    )
