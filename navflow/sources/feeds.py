"""Wire messages: publishing tables as JSON messages.

Messages are written as JSON lines or Parquet ``(seq, payload)`` envelopes to a
folder, which a file-source stream or any consumer reads; a Kafka sink takes
the same ``(key, value)`` columns through ``format("kafka")`` where the
connector is installed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from navflow.operators.audit import distinct_ticks


def tick_payload() -> Column:
    """JSON object with TICK, PRICE (number), DATE (yyyy-mm-dd), EXCHANGE.

    A NULL exchange is written as JSON null; text is kept as is, Unicode
    included.
    """
    body = F.struct(
        F.col("ticker").alias("TICK"),
        F.col("price").alias("PRICE"),
        F.date_format("as_of", "yyyy-MM-dd").alias("DATE"),
        F.col("exchange").alias("EXCHANGE"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def tick_messages_from(ticks: DataFrame) -> DataFrame:
    """One ``(seq, payload)`` message per distinct seq of a tick table."""
    t = distinct_ticks(ticks.select("seq", "ticker", "as_of", "price", "exchange"))
    return t.select("seq", tick_payload().alias("payload"))


def valuation_payload() -> Column:
    """Six-field valuation message; money as JSON numbers with two places."""
    body = F.struct(
        F.col("investor_id"), F.col("portfolio_id"),
        F.date_format("as_of", "yyyy-MM-dd").alias("date"),
        F.col("value"), F.col("change"), F.col("change_pct"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"})


def publish(messages: DataFrame, path: str, fmt: str = "json", options: dict[str, str] | None = None) -> None:
    """Write messages to a folder (``json`` lines or ``parquet``) or a sink format.

    Folder output is overwritten as a whole, so re-publishing is idempotent.
    """
    writer = messages.write.format(fmt).options(**(options or {}))
    if fmt in ("json", "parquet", "text", "orc"):
        writer.mode("overwrite").save(path)
    else:
        writer.save()
