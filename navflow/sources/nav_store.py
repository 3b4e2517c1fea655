"""Storage of the NAV table: partitioned history, upsert batches, compaction.

Layout under a table root::

    snapshots/<id>/              compacted copies (Parquet); ``seq`` is that of the
                                 message each row came from, if any
    batches/batch_id=<n>/        every message of upsert batch n with its
                                 outcome: accepted rows carry the key and
                                 measures, rejected ones payload and reason
    _CURRENT                     "<last batch id included> <snapshot path>"

The first snapshot can be an existing history anywhere (``attach``): it is
read in place, never copied, so loading a batch costs the batch, not the
history.

Parquet has no MERGE, so a batch is written to its own ``batch_id`` folder in
overwrite mode: a retried batch replaces its own output and changes nothing.
Readers merge the current snapshot with the batches written after it, newest
``seq`` winning per key.  Compaction writes a new snapshot folder and only
then replaces the small ``_CURRENT`` pointer with an atomic rename, so a
reader sees either the old or the new copy, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navflow.operators.nav import KEY, MEASURES, newest_per_key

NAV_SCHEMA = T.StructType([
    T.StructField("investor_id", T.StringType()),
    T.StructField("portfolio_id", T.StringType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("nav_per_share", T.DecimalType(10, 2)),
    T.StructField("daily_change", T.DecimalType(10, 2)),
    T.StructField("daily_change_pct", T.DecimalType(10, 2)),
])
BATCH_SCHEMA = T.StructType([*NAV_SCHEMA.fields, T.StructField("seq", T.LongType())])
OUTCOME_SCHEMA = T.StructType([
    *BATCH_SCHEMA.fields, T.StructField("payload", T.StringType()), T.StructField("reason", T.StringType()),
])

# Partition columns of the per-portfolio layout.  They copy the ids behind a
# fixed character, as an empty folder value would read as NULL.  The ids
# stay in the data files too, so they survive exactly (blanks, case, Unicode,
# empty text) whatever the folder names do to them.
FOLDER_PREFIX = "="
PART_COLS = {"investor": "investor_id", "portfolio": "portfolio_id"}


def write_partitioned(nav: DataFrame, path: str) -> None:
    """Write a NAV history with one folder per investor and portfolio.

    Rows are clustered by portfolio first, so each portfolio's folder gets
    files from one task rather than one from every task.
    """
    out = nav
    for part, src in PART_COLS.items():
        out = out.withColumn(part, F.concat(F.lit(FOLDER_PREFIX), F.col(src)))
    out = out.repartition(*PART_COLS.values()).sortWithinPartitions(*KEY)
    out.write.mode("overwrite").partitionBy(*PART_COLS).parquet(path)


def read_partitioned(spark: SparkSession, path: str, investor_id: str | None = None,
                     portfolio_id: str | None = None) -> DataFrame:
    """Read a partitioned NAV history; given ids prune the other folders."""
    schema = T.StructType([*NAV_SCHEMA.fields, T.StructField("investor", T.StringType()),
                           T.StructField("portfolio", T.StringType())])
    df = spark.read.schema(schema).parquet(path)
    if investor_id is not None:
        df = df.filter(F.col("investor") == FOLDER_PREFIX + investor_id)
    if portfolio_id is not None:
        df = df.filter(F.col("portfolio") == FOLDER_PREFIX + portfolio_id)
    return df.select(*[f.name for f in NAV_SCHEMA.fields])


class NavTable:
    """A NAV table kept as a snapshot plus idempotent upsert batches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- pointer -----------------------------------------------------------
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jvm, path.getFileSystem(conf)

    def current(self) -> tuple[str | None, int]:
        """(snapshot id, last batch id included) or (None, -1) if empty."""
        jvm, fs = self._fs()
        pointer = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_CURRENT")
        if not fs.exists(pointer):
            return None, -1
        stream = fs.open(pointer)
        try:
            text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        last, snap = text.split(" ", 1)
        return snap, int(last)

    def _set_current(self, snapshot: str, last_batch: int) -> None:
        jvm, fs = self._fs()
        hpath = jvm.org.apache.hadoop.fs.Path
        tmp = hpath(f"{self.root}/_CURRENT.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(f"{last_batch} {snapshot}", "utf-8"))
        finally:
            out.close()
        target = hpath(f"{self.root}/_CURRENT")
        # FileSystem.rename does not replace; FileContext.rename with
        # OVERWRITE is an atomic replace on HDFS and local file systems.
        fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            tmp.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration()
        )
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        fc.rename(tmp, target, options)

    # -- writes ------------------------------------------------------------
    def initialize(self, history: DataFrame) -> None:
        """Store a copy of ``history`` as the first snapshot."""
        snap = f"{self.root}/snapshots/{uuid.uuid4().hex}"
        history.select(*[f.name for f in NAV_SCHEMA.fields]).write.mode("overwrite").parquet(snap)
        self._set_current(snap, -1)

    def attach(self, history_path: str) -> None:
        """Use the NAV history stored at ``history_path`` as the first snapshot.

        Nothing is copied; the history is read where it is and must not be
        rewritten while the table uses it.
        """
        self._set_current(history_path, -1)

    def write_batch(self, batch_id: int, accepted: DataFrame) -> None:
        """Write one batch of accepted rows; rewriting the same id replaces it."""
        out = accepted.select(*[f.name for f in BATCH_SCHEMA.fields])
        out = out.withColumn("payload", F.lit(None).cast("string")).withColumn("reason", F.lit(None).cast("string"))
        out.write.mode("overwrite").parquet(f"{self.root}/batches/batch_id={batch_id}")

    def write_outcomes(self, batch_id: int, classified: DataFrame) -> None:
        """Write every message of a batch with its outcome, in one pass.

        ``classified`` has the key, measures, seq, payload and reason (NULL
        when accepted).  Accepted rows drop their payload; rejected rows
        keep it with their reason.  Rewriting the same id replaces it.
        """
        accepted = F.col("reason").isNull()
        cols = [F.when(accepted, F.col(f.name)).alias(f.name) for f in NAV_SCHEMA.fields]
        out = classified.select(
            *cols, "seq", F.when(~accepted, F.col("payload")).alias("payload"), "reason"
        )
        out.write.mode("overwrite").parquet(f"{self.root}/batches/batch_id={batch_id}")

    # -- reads -------------------------------------------------------------
    def _outcomes(self) -> DataFrame:
        schema = T.StructType([*OUTCOME_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
        path = f"{self.root}/batches"
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _batches(self, after: int) -> DataFrame:
        """Accepted rows of the batches after ``after``."""
        out = self._outcomes()
        return out.filter((F.col("batch_id") > after) & F.col("reason").isNull())

    def _exists(self, path: str) -> bool:
        jvm, fs = self._fs()
        return fs.exists(jvm.org.apache.hadoop.fs.Path(path))

    def read_with_seq(self) -> DataFrame:
        """The merged table with the seq of each key's winning message.

        A batch row replaces the snapshot's row of its key unless that came
        from a message at least as new.  Rows of a history that was attached
        or copied carry no seq and lose to any batch row.
        """
        snap, last = self.current()
        batches = self._batches(last).select(*KEY, *MEASURES, "seq")
        winners = newest_per_key(batches)
        if snap is None:
            return winners
        base = self.spark.read.schema(BATCH_SCHEMA).parquet(snap).select(*KEY, *MEASURES, "seq")
        if "seq" in self.spark.read.parquet(snap).columns:
            stored = base.filter(F.col("seq").isNotNull()).select(*KEY, F.col("seq").alias("stored_seq"))
            outdated = winners.select(*KEY, "seq").join(stored, KEY).filter("stored_seq >= seq").select(*KEY)
            winners = winners.join(outdated, KEY, "left_anti")
        kept = base.join(winners.select(*KEY), KEY, "left_anti")
        return kept.unionByName(winners)

    def read(self) -> DataFrame:
        return self.read_with_seq().select(*[f.name for f in NAV_SCHEMA.fields])

    def rejects(self) -> DataFrame:
        """Quarantined messages (seq, payload, reason); a redelivery counts once."""
        df = self._outcomes().filter(F.col("reason").isNotNull())
        return df.groupBy("seq").agg(F.first("payload").alias("payload"), F.first("reason").alias("reason"))

    def compact(self) -> str:
        """Write the merged table as a new snapshot and switch readers to it.

        Returns the new snapshot's path.
        """
        snap_before, last = self.current()
        batches = self._batches(last)
        last_batch = batches.agg(F.max("batch_id")).first()[0]
        last_batch = last if last_batch is None else max(int(last_batch), last)
        merged = self.read_with_seq()
        snap = f"{self.root}/snapshots/{uuid.uuid4().hex}"
        merged.write.mode("overwrite").parquet(snap)
        self._set_current(snap, last_batch)
        return snap
