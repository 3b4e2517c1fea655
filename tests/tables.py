"""Writing small hand-built input tables for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from navflow.sources.tables import SCHEMAS

D = dt.date
T0 = dt.datetime(2026, 1, 5, 6, 0, 0)


def write_tables(spark, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder


def tick(seq: int, ticker: str, day: dt.date, price: str, exchange: str | None = "EX1") -> tuple:
    return (seq, ticker, day, Decimal(price), exchange, T0 + dt.timedelta(seconds=seq))
