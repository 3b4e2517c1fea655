"""Schemas and readers of the input tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Reading
with an explicit schema keeps types stable and lets Catalyst prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D102 = T.DecimalType(10, 2)

SCHEMAS: dict[str, T.StructType] = {
    "listings": T.StructType([
        T.StructField("ticker", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]),
    "ticks": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("exchange", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]),
    "tick_messages": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "holdings": T.StructType([
        T.StructField("investor_id", T.StringType()),
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("quantity", T.LongType()),
    ]),
    "shares": T.StructType([
        T.StructField("investor_id", T.StringType()),
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("shares", T.LongType()),
    ]),
    "nav_history": T.StructType([
        T.StructField("investor_id", T.StringType()),
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("nav_per_share", _D102),
        T.StructField("daily_change", _D102),
        T.StructField("daily_change_pct", _D102),
    ]),
    "valuation_messages": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]),
    "investor_updates": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("investor_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "portfolio_updates": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("portfolio_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("cumulative", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]),
    "portfolio_links": T.StructType([
        T.StructField("investor_id", T.StringType()),
        T.StructField("portfolio_id", T.StringType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, path: str, name: str, bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream.

    The file source starts from the earliest file on first start and its
    checkpoint records which files each micro-batch consumed, so a restart
    reads only files that arrived since.  A micro-batch takes whole files, up to ``bytes_per_trigger``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_trigger))
    return reader.parquet(path)


def table_stream(spark: SparkSession, data_dir: str, name: str, bytes_per_trigger: int | None = None) -> DataFrame:
    """An input table's own files as a stream."""
    path = table_path(data_dir, name)
    # A stream reads a folder or a pattern, and a table may be a single file.
    return read_stream(spark, f"{path[:-1]}[{path[-1]}]", name, bytes_per_trigger)
