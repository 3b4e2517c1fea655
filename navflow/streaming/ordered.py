"""Passing on a stream of ticks in feed order.

Files and micro-batches need not bring ticks in ``seq`` order.  ``OrderedFeed`` keeps
every tick until the feed has passed its ``seq`` by a stated lag, and then hands the
ticks on in steps: each step has higher seqs than all steps before it.  A tick that
comes later still can't take its place any more; it is kept in a table of late ticks.

Services that follow the feed keep their own state in ``StepTables``: one folder for
each step, written in overwrite mode.  A step that is run again after a failure reads
only the state of the steps before it and replaces what it wrote, so it takes effect once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from navflow.streaming.triggers import triggered

# How far the feed must be past a tick's seq before the tick is passed on.
DEFAULT_LAG = 1_000_000

TICK_COLUMNS = "seq long, ticker string, as_of date, price decimal(12,2), exchange string"


class StepTables:
    """Tables below one folder that get one part for each step."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, name: str, rows: DataFrame, step: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/step={step}")

    def _read(self, path: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """The rows of all steps, or of those before one; empty if there are none."""
        rows = self._read(f"{self.root}/{name}", f"{schema}, step long")
        if rows is None:
            return self.spark.createDataFrame([], schema)
        return (rows if before is None else rows.where(F.col("step") < before)).drop("step")

    def last_step(self, name: str) -> int | None:
        """The last step that wrote to a table."""
        rows = self._read(f"{self.root}/{name}", "step long")
        return None if rows is None else rows.agg(F.max("step")).first()[0]

    def latest(self, name: str, schema: str, before: int) -> DataFrame:
        """The rows of the last step before ``before``, for tables that every step writes anew."""
        # The end of a feed is an odd step between two batches (see OrderedFeed).
        for step in (before - 1, before - 2):
            rows = self._read(f"{self.root}/{name}/step={step}", schema)
            if rows is not None:
                return rows
        return self.spark.createDataFrame([], schema)


class OrderedFeed:
    """Ticks of a stream in steps of rising ``seq``.

    ``process(ticks, step)`` gets the ticks of each step, redelivered copies included.
    With ``lag`` None ticks wait until ``finish``.  Micro-batch ``n`` is step ``2 n``, and
    the end of the feed after it is step ``2 n + 1``.
    """

    _FRONTIER = "newest long, passed long"

    def __init__(self, spark: SparkSession, root: str, process: Callable[[DataFrame, int], None], lag: int | None = DEFAULT_LAG):
        self.process = process
        self.lag = lag
        self.tables = StepTables(spark, root)

    def start(self, ticks: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Follow ``ticks`` from the earliest file, or from where ``checkpoint`` stopped."""
        columns = [c.split()[0] for c in TICK_COLUMNS.split(", ")]
        writer = ticks.select(*columns).writeStream.foreachBatch(lambda batch, n: self._take(batch, 2 * n))
        return triggered(writer.option("checkpointLocation", checkpoint), trigger).start()

    def finish(self) -> None:
        """The feed has ended: pass on the ticks that still wait."""
        last = self.tables.last_step("frontier")
        if last is not None and last % 2 == 0:
            self._pass_on(None, last + 1, ended=True)

    def late_ticks(self) -> DataFrame:
        """Ticks that came when the feed had already passed them by more than the lag.

        Copies of ticks that were passed on in time are among them.
        """
        return self.tables.read("arrived", f"{TICK_COLUMNS}, late boolean").where("late").drop("late")

    def _take(self, batch: DataFrame, step: int) -> None:
        batch = batch.persist()
        try:
            self._pass_on(batch, step)
        finally:
            batch.unpersist()

    def _pass_on(self, batch: DataFrame | None, step: int, ended: bool = False) -> None:
        known = self.tables.latest("frontier", self._FRONTIER, step).first()
        newest, passed = tuple(known) if known else (None, None)
        waiting = self.tables.read("arrived", f"{TICK_COLUMNS}, late boolean", before=step).drop("late")
        seq = F.col("seq")
        beyond = seq > passed if passed is not None else F.lit(True)
        if batch is not None:
            newest = max((s for s in (newest, batch.agg(F.max("seq")).first()[0]) if s is not None), default=None)
        if newest is None:
            return
        if ended:
            now = newest
        elif self.lag is None:
            now = passed
        else:
            now = max(newest - self.lag, newest - self.lag if passed is None else passed)
        due = beyond & (seq <= now) if now is not None else F.lit(False)
        ready = waiting.where(due)
        if batch is not None:
            kept = batch.withColumn("late", ~beyond).where(F.col("late") | ~due)
            self.tables.write("arrived", kept, step)
            ready = ready.unionByName(batch.where(due))
        self.process(ready, step)
        self.tables.write("frontier", self.tables.spark.createDataFrame([(newest, now)], self._FRONTIER), step)
