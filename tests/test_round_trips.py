"""Publishing and decoding are exact inverses; the chained stream matches a model."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from conftest import data_dir
from navflow.operators import messages
from navflow.plans import jobs
from navflow.sources.tables import SCHEMAS, read_table


def test_tick_publish_round_trips(spark, scratch_dir):
    folder = data_dir("sf0.001")
    published = jobs.tick_publish(spark, folder, out_dir=scratch_dir)
    envelopes = published.select("seq", F.current_timestamp().alias("received_at"), "payload")
    decoded = messages.classify_ticks(envelopes)
    assert decoded.filter(F.col("reason").isNotNull()).count() == 0
    ticks = read_table(spark, folder, "ticks").select("seq", "ticker", "as_of", "price", "exchange").distinct()
    back = decoded.select("seq", "ticker", "as_of", "price", "exchange")
    assert ticks.exceptAll(back).count() == 0 and back.exceptAll(ticks).count() == 0


def test_valuation_publish_round_trips(spark, scratch_dir):
    folder = data_dir("sf0.001")
    published = jobs.valuation_publish(spark, folder, out_dir=scratch_dir)
    d = messages.decode_valuations(published.select(F.monotonically_increasing_id().alias("seq"),
                                                    F.current_timestamp().alias("received_at"), "payload"))
    assert d.filter("malformed").count() == 0
    back = d.select("investor_id", "portfolio_id", F.to_date("date").alias("as_of"),
                    F.col("value_x").cast("decimal(18,2)").alias("value"),
                    F.col("change_x").cast("decimal(18,2)").alias("change"),
                    F.col("change_pct_x").cast("decimal(18,2)").alias("change_pct"))
    want = jobs.daily_change(spark, folder)
    assert want.exceptAll(back).count() == 0 and back.exceptAll(want).count() == 0


def test_schemas_are_declared_for_every_input():
    assert set(SCHEMAS) >= {"ticks", "tick_messages", "holdings", "shares", "nav_history", "valuation_messages",
                            "investor_updates", "portfolio_updates", "portfolio_links"}


def test_published_valuations_are_stored_compressed(spark, scratch_dir):
    assert jobs.valuation_publish(spark, data_dir("sf0.001"), out_dir=scratch_dir).count()
    parts = [name for name in os.listdir(scratch_dir) if name.startswith("part-")]
    assert parts and all(name.endswith(".json.gz") for name in parts)
