"""Feeds and tables outside the file system: Kafka topics and JDBC tables.

These are thin, parameterized adapters that produce the same DataFrames the
file-based readers produce, so every operator and service runs unchanged on
them.  They need the Kafka connector or a JDBC driver on the classpath; the
tests of this package run on Parquet only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_feed_kafka(
    spark: SparkSession, bootstrap_servers: str, topic: str, options: dict[str, str] | None = None
) -> DataFrame:
    """A topic as a stream of ``(seq, received_at, payload)`` messages.

    Starts from the earliest offset on first start; afterwards the stream
    checkpoint holds the offsets.  ``seq`` is the offset, which orders a
    single-partition topic; with several partitions the producer must put a
    global sequence number in the message instead.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def write_messages_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish ``(payload)`` messages, keyed by ``seq`` when present."""
    key = F.col("seq").cast("string") if "seq" in messages.columns else F.lit(None).cast("string")
    (messages.select(key.alias("key"), F.col("payload").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def read_nav_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict[str, str],
    num_partitions: int = 1, bounds: tuple[str, str] | None = None,
) -> DataFrame:
    """A NAV table over JDBC, typed like the Parquet history.

    With ``bounds`` (first and last day) the read is split into
    ``num_partitions`` parallel range queries on ``as_of``.  Date filters
    applied afterwards are pushed into the SQL sent to the database.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if bounds and num_partitions > 1:
        reader = (reader.option("partitionColumn", "as_of").option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", str(num_partitions)))
    df = reader.load()
    return df.select(
        F.col("investor_id").cast("string"), F.col("portfolio_id").cast("string"),
        F.to_date("as_of").alias("as_of"),
        *[F.col(c).cast("decimal(10,2)").alias(c) for c in ("nav_per_share", "daily_change", "daily_change_pct")],
    )


def write_staging_jdbc(rows: DataFrame, url: str, staging_table: str, properties: dict[str, str]) -> None:
    """Write one upsert batch to a staging table, replacing its contents.

    The database then merges the staging table into the NAV table with one
    statement (``MERGE`` or ``INSERT ... ON DUPLICATE KEY UPDATE``), so a
    retried batch rewrites the same staging rows and merges to the same end.
    """
    writer = rows.write.format("jdbc").option("url", url).option("dbtable", staging_table).mode("overwrite")
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.option("truncate", "true").save()
