"""What a load of NAV rows changes in the stored history."""

from __future__ import annotations

from decimal import Decimal

from navflow.operators.nav import MEASURES, load_changes, upsert
from navflow.sources.nav_store import BATCH_SCHEMA, NAV_SCHEMA
from tables import D


def row(day: int, *measures: str | None) -> tuple:
    return ("I", "P", D(2024, 4, day), *[None if m is None else Decimal(m) for m in measures])


def test_inserts_and_updates_with_both_images(spark):
    history = spark.createDataFrame([row(1, "1", "0", None), row(2, "2", "1", "50"), row(3, "3", None, "5")], NAV_SCHEMA)
    batch = spark.createDataFrame([
        (*row(1, "1", "0", None), 7), (*row(2, "9", "9", "9"), 8), (*row(2, "2", None, "50"), 9), (*row(4, "4", "1", "1"), 3),
    ], BATCH_SCHEMA)
    found = {r["as_of"].day: r for r in load_changes(history, batch).collect()}
    assert sorted(found) == [2, 4]
    assert (found[2]["action"], found[2]["old_daily_change"], found[2]["new_daily_change"], found[2]["seq"]) == ("update", Decimal(1), None, 9)
    assert (found[4]["action"], found[4]["old_nav_per_share"], found[4]["new_nav_per_share"]) == ("insert", None, Decimal(4))
    loaded = upsert(history, batch).select("investor_id", "portfolio_id", "as_of", *MEASURES)
    assert load_changes(loaded, batch).count() == 0
