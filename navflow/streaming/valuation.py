"""Live valuation service: ticks in feed order -> portfolio valuations.

A tick that completes the set of prices an investor needs for a day fires a valuation of
all its portfolios (``navflow.operators.live``), with the change against each portfolio's
previously emitted value.  ``OrderedFeed`` passes the ticks on in ``seq`` order.

Three tables below the service's folder are its state and its output, each with one part
for each step: the valuations, the last tick of each ticker and day (``quotes``), and the latest
valuation of each portfolio (``last``).  A restart goes on from them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navflow.operators.joins import bounded_broadcast
from navflow.operators.live import EMISSIONS, QUOTES, add_emitted_change, fire_valuations, needed_ticks
from navflow.operators.pricing import latest_values
from navflow.streaming.ordered import DEFAULT_LAG, OrderedFeed, StepTables

VALUATIONS = ("investor_id string, portfolio_id string, as_of date, value decimal(18,2), "
              "change decimal(18,2), change_pct decimal(18,2), emit_seq long")


class LiveValuation:
    """Values the portfolios of ``holdings`` from an ordered feed of ticks.

    ``publish(valuations, step)`` gets what each step fired, and may get it again if the
    step is repeated after a failure.  With ``open_days`` set, prices of days more than that
    many days older than the newest day of the steps before are forgotten, which bounds
    the state; by default incomplete days wait for ever.
    """

    def __init__(
        self, spark: SparkSession, root: str, holdings: DataFrame, lag: int | None = DEFAULT_LAG,
        open_days: int | None = None, publish: Callable[[DataFrame, int], None] | None = None,
    ):
        self.holdings = holdings
        self.open_days = open_days
        self.publish = publish
        self.tables = StepTables(spark, root)
        self.feed = OrderedFeed(spark, f"{root}/feed", self.value_ticks, lag)

    def value_ticks(self, ticks: DataFrame, step: int) -> None:
        """Value the portfolios for ticks that all come after those of earlier steps."""
        ticks = needed_ticks(ticks, self.holdings).persist()
        days = bounded_broadcast(ticks.select("as_of").distinct())
        quotes = self.tables.read("quotes", QUOTES, before=step)
        if self.open_days is not None:
            newest = quotes.agg(F.max("as_of").alias("newest"))
            quotes = quotes.join(F.broadcast(newest), F.col("as_of") >= F.date_sub("newest", self.open_days)).drop("newest")
        fired = self.tables.read("valuations", VALUATIONS, before=step).groupBy("investor_id", "as_of").agg(F.max("emit_seq").alias("seq"))
        emitted = fire_valuations(ticks, self.holdings, quotes.join(days, "as_of", "left_semi"), fired.join(days, "as_of", "left_semi"))
        last = self.tables.latest("last", EMISSIONS, step)
        self.tables.write("valuations", add_emitted_change(emitted, last), step)
        new = self.tables.spark.read.schema(VALUATIONS).parquet(f"{self.tables.root}/valuations/step={step}")
        self.tables.write("last", latest_values(last.unionByName(new.select(*last.columns)), "emit_seq"), step)
        self.tables.write("quotes", ticks.groupBy("as_of", "ticker").agg(F.max("seq").alias("seq"), F.max_by("price", "seq").alias("price")), step)
        ticks.unpersist()
        if self.publish:
            self.publish(new, step)

    def valuations(self) -> DataFrame:
        """Everything emitted so far."""
        return self.tables.read("valuations", VALUATIONS)
