"""Daily valuation where a day closes once every exchange is past it.

Exchanges replay their history independently, so the newest day of the whole feed says
little about a slow exchange.  A day closes at the tick with which the last exchange has
delivered a day more than ``lateness`` days later.  Until then the latest price of
each ticker counts; ticks for the day that come later are dropped, with a record of each.
Which ticks are dropped depends on their order alone, not on how steps divide the feed.

The state, written anew by each step, holds the latest prices of the open days, each
exchange's progress beyond the last closed day, and each portfolio's last value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navflow.functions import is_trading_day
from navflow.operators.joins import bounded_broadcast
from navflow.operators.live import QUOTES
from navflow.operators.pricing import K, add_daily_change, latest_values, portfolio_value_from_prices
from navflow.streaming.ordered import DEFAULT_LAG, TICK_COLUMNS, OrderedFeed, StepTables

DEFAULT_LATENESS_DAYS = 30

VALUATIONS = ("investor_id string, portfolio_id string, as_of date, value decimal(18,2), "
              "change decimal(18,2), change_pct decimal(18,2)")
_LAST = "investor_id string, portfolio_id string, as_of date, value decimal(18,2)"
_PROGRESS = "exchange string, as_of date, seq long"
_CLOSED = "closed date"


def closing_seqs(progress: DataFrame, exchanges: DataFrame, since: DataFrame, lateness: int) -> DataFrame:
    """The days that close, each with the ``seq`` of the tick that closes it.

    ``progress`` has the first ``seq`` with which an exchange delivered each day (``exchange``,
    ``as_of``, ``seq``), ``since`` one row with the first day that may close, ``from_day``.
    """
    in_order = Window.partitionBy("exchange").orderBy("seq", "as_of")
    before = F.max("as_of").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # A tick with a new latest day takes its exchange past all days up to lateness before it.
    first = F.greatest("from_day", F.date_sub(F.col("before"), lateness))
    last = F.date_sub("as_of", lateness + 1)
    passed = (
        progress.join(F.broadcast(exchanges), "exchange").withColumn("before", before)
        .join(F.broadcast(since), F.col("before").isNull() | (F.col("as_of") > F.col("before")))
        .where(first <= last)
        .select("exchange", "seq", F.explode(F.sequence(first, last)).alias("as_of"))
    )
    number = exchanges.agg(F.count("*").alias("exchanges"))
    return (
        passed.groupBy("as_of").agg(F.count("*").alias("n"), F.max("seq").alias("closing_seq"))
        .join(F.broadcast(number), F.col("n") == F.col("exchanges")).select("as_of", "closing_seq")
    )


def dropped_ticks(ticks: DataFrame, exchanges: DataFrame, lateness: int = DEFAULT_LATENESS_DAYS) -> DataFrame:
    """The ticks of a whole feed that ``DailyClosing`` drops, each once, to choose the lateness by.

    ``closing_seq`` is the tick that had closed the day, ``lateness_needed`` the fewest days of lateness with which
    the tick would still have counted.
    """
    ticks = ticks.where(is_trading_day("as_of")).select(*[c.split()[0] for c in TICK_COLUMNS.split(", ")])
    progress = ticks.groupBy("exchange", "as_of").agg(F.min("seq").alias("seq"))
    waited_for = exchanges.select("exchange").where("exchange is not null").distinct()
    # When all exchanges were past each day; some days more of lateness are the same as a day so much later.
    past = closing_seqs(progress, waited_for, progress.agg(F.min("as_of").alias("from_day")), 0)
    closed = past.select(F.date_sub("as_of", lateness).alias("as_of"), "closing_seq")
    late = ticks.join(F.broadcast(closed), "as_of").where("seq > closing_seq").distinct()
    # One row for each tick that took the slowest exchange further, so no more than days.
    until = F.lead("closing_seq").over(Window.orderBy("closing_seq"))
    steps = past.groupBy("closing_seq").agg(F.max("as_of").alias("past_day")).select("past_day", F.col("closing_seq").alias("since"), until.alias("until"))
    during = (F.col("seq") > F.col("since")) & (F.col("until").isNull() | (F.col("seq") <= F.col("until")))
    needed = (F.datediff("past_day", "as_of") + 1).alias("lateness_needed")
    return late.join(F.broadcast(steps), during).select(*ticks.columns, "closing_seq", needed)


class DailyClosing:
    """Values the portfolios of ``holdings`` on each day of an ordered feed as it closes.

    ``exchanges`` has the exchanges to wait for, in column ``exchange``.  Ticks that aren't on
    trading days are ignored, and prices from other exchanges, or from none, count.  Without
    any exchange, all days stay open until the feed ends.
    """

    def __init__(
        self, spark: SparkSession, root: str, holdings: DataFrame, exchanges: DataFrame,
        lateness: int = DEFAULT_LATENESS_DAYS, lag: int | None = DEFAULT_LAG,
    ):
        self.holdings = holdings
        self.exchanges = exchanges.select("exchange").where("exchange is not null").distinct()
        self.lateness = lateness
        self.tables = StepTables(spark, root)
        self.feed = OrderedFeed(spark, f"{root}/feed", self.close_days, lag)

    def close_days(self, ticks: DataFrame, step: int) -> None:
        """Take in ticks that all come after those of earlier steps, and value the days that close."""
        tables = self.tables
        ticks = ticks.where(is_trading_day("as_of")).persist()
        closed = tables.latest("closed", _CLOSED, step).agg(F.max("closed").alias("closed"))
        progress = tables.latest("progress", _PROGRESS, step).unionByName(ticks.select("exchange", "as_of", "seq"))
        progress = progress.groupBy("exchange", "as_of").agg(F.min("seq").alias("seq")).persist()
        first_day = progress.agg(F.min("as_of").alias("first")).join(closed)
        since = first_day.select(F.coalesce(F.date_add("closed", 1), "first").alias("from_day"))
        closing = closing_seqs(progress, self.exchanges, since, self.lateness).persist()

        # A day may be long closed, close within this step, or stay open.
        judged = ticks.join(F.broadcast(closing), "as_of", "left").join(F.broadcast(closed))
        too_late = F.coalesce(F.col("as_of") <= F.col("closed"), F.lit(False)) | F.coalesce(F.col("seq") > F.col("closing_seq"), F.lit(False))
        columns = [c.split()[0] for c in TICK_COLUMNS.split(", ")]
        tables.write("dropped", judged.where(too_late).select(*columns).distinct(), step)

        held = bounded_broadcast(self.holdings.select("ticker").distinct())
        prices = judged.where(~too_late).join(held, "ticker", "left_semi").select("seq", "ticker", "as_of", "price")
        prices = tables.latest("open", QUOTES, step).unionByName(prices).groupBy("as_of", "ticker").agg(
            F.max("seq").alias("seq"), F.max_by("price", "seq").alias("price")
        ).persist()
        tables.write("open", prices.join(F.broadcast(closing), "as_of", "left_anti").select("seq", "ticker", "as_of", "price"), step)
        self._value(prices.join(F.broadcast(closing), "as_of", "left_semi"), step)

        now = closed.unionByName(closing.select(F.col("as_of").alias("closed"))).agg(F.max("closed").alias("closed"))
        tables.write("closed", now, step)
        # Only days that can still take an exchange past an open day matter from now on.
        ahead = F.col("closed").isNull() | (F.col("as_of") > F.date_add("closed", self.lateness))
        tables.write("progress", progress.join(F.broadcast(now), ahead).select("exchange", "as_of", "seq"), step)
        for used in (ticks, progress, closing, prices):
            used.unpersist()

    def finish(self) -> None:
        """The feed has ended: close all days that are still open."""
        self.feed.finish()
        last = self.tables.last_step("closed")
        if last is not None:
            # Written beside the steps, so that ending the feed again gives the same.
            self._value(self.tables.latest("open", QUOTES, last + 1), last + 1)

    def _value(self, prices: DataFrame, step: int) -> None:
        values = portfolio_value_from_prices(prices, self.holdings)
        last = self.tables.latest("last", _LAST, step)
        both = values.withColumn("_old", F.lit(False)).unionByName(last.withColumn("_old", F.lit(True)))
        changed = add_daily_change(both).where(~F.col("_old")).select(*K, "as_of", "value", "change", "change_pct")
        self.tables.write("valuations", changed, step)
        new = self.tables.spark.read.schema(VALUATIONS).parquet(f"{self.tables.root}/valuations/step={step}")
        self.tables.write("last", latest_values(last.unionByName(new.select(*last.columns))), step)

    def valuations(self) -> DataFrame:
        """One row for each portfolio and closed day on which its whole investor was priced."""
        return self.tables.read("valuations", VALUATIONS)

    def dropped(self) -> DataFrame:
        """Every tick that came after its day had closed, once."""
        return self.tables.read("dropped", TICK_COLUMNS).distinct()
