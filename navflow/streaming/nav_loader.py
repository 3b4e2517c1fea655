"""Continuous NAV loader and streaming tick decoder.

Both run stateless transforms per micro-batch inside ``foreachBatch`` and
write each batch's output to its own ``batch_id`` folder in overwrite mode:
a batch retried after a failure rewrites the same folder, so every batch
takes effect exactly once even though the sink is plain files.  The stream
checkpoint records which input files each batch consumed, so a restart
processes only new messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from navflow.config import STORED
from navflow.operators import messages
from navflow.operators.nav import KEY, MEASURES, nav_measures_from_valuations, newest_per_key
from navflow.sources.nav_store import NavTable
from navflow.streaming.triggers import triggered


def start_nav_loader(
    stream: DataFrame, shares: DataFrame, table: NavTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load a stream of valuation messages (seq, payload) into a NAV table.

    Each micro-batch is decoded and validated; accepted rows become one
    upsert batch of the table and rejects are quarantined beside it.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        table.write_outcomes(batch_id, messages.classify_valuations(batch, shares))

    writer = stream.select("seq", "payload").writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


def start_tick_decoder(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode a stream of raw tick messages into typed ticks and rejects.

    Each batch is written once to ``<out_root>/outcomes/batch_id=<n>``: typed
    ticks with a NULL reason, and rejected messages with their payload and
    reason (``read_decoded`` separates them).
    """
    def decode(batch: DataFrame, batch_id: int) -> None:
        classified = messages.classify_ticks(batch)
        accepted = F.col("reason").isNull()
        classified.select(
            "seq", "ticker", "as_of", "price", "exchange",
            F.when(~accepted, F.col("payload")).alias("payload"), "reason",
        ).write.mode("overwrite").parquet(f"{out_root}/outcomes/batch_id={batch_id}")

    writer = stream.select("seq", "payload").writeStream.foreachBatch(decode).option("checkpointLocation", checkpoint)
    return triggered(writer, trigger).start()


def read_decoded(spark: SparkSession, out_root: str, what: str = "ticks") -> DataFrame:
    """Typed ticks (``what="ticks"``) or rejects of the tick decoder.

    A seq redelivered in two batches counts once.
    """
    df = spark.read.parquet(f"{out_root}/outcomes")
    if what == "ticks":
        df = df.filter(F.col("reason").isNull()).select("seq", "ticker", "as_of", "price", "exchange")
    else:
        df = df.filter(F.col("reason").isNotNull()).select("seq", "payload", "reason")
    cols = [c for c in df.columns if c != "seq"]
    return df.groupBy("seq").agg(*[F.first(c).alias(c) for c in cols])


REJECTS = ("investor_id string, portfolio_id string, emit_seq long, as_of date, "
           "nav_per_share decimal(18,2), daily_change decimal(18,2), daily_change_pct decimal(18,2)")
REJECT_COLUMNS = [c.split()[0] for c in REJECTS.split(", ")]


def load_valuations(valuations: DataFrame, shares: DataFrame, table: NavTable, batch_id: int) -> None:
    """Upsert emitted valuations into a NAV table as one batch, and quarantine those it can't hold.

    Per portfolio and day the emission with the highest ``emit_seq`` wins.  A rejected one is kept
    with its measures as JSON text.
    """
    measured = nav_measures_from_valuations(valuations, shares)
    text = F.to_json(F.struct(*REJECT_COLUMNS), {"ignoreNullFields": "false"})
    stored = newest_per_key(measured.where("fits").select(*KEY, *[F.col(m).cast(STORED).alias(m) for m in MEASURES], F.col("emit_seq").alias("seq")))
    none = F.lit(None)
    kept = stored.withColumn("payload", none.cast("string")).withColumn("reason", none.cast("string"))
    rejected = measured.where("not fits").select(
        *KEY, *[none.cast(STORED).alias(m) for m in MEASURES], F.col("emit_seq").alias("seq"), text.alias("payload"), F.lit("out_of_range").alias("reason")
    )
    table.write_outcomes(batch_id, kept.unionByName(rejected))
