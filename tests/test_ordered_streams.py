"""Services that follow the tick feed, whatever files and micro-batches bring its ticks."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from arrival_model import emissions
from closing_model import closed_day_prices, valuations
from navflow.sources.tables import SCHEMAS
from navflow.streaming.closing import DailyClosing, dropped_ticks
from navflow.streaming.ordered import OrderedFeed
from navflow.streaming.valuation import LiveValuation
from tables import D, tick

HOLDINGS = [("A", "P1", "X", 10), ("A", "P1", "Y", 1), ("A", "P2", "X", 3), ("B", "P1", "Y", 7), ("C", "Q", "X", 10**15), ("C", "Q", "Z", 1)]


def made_up_feed(seed: int, n: int = 400) -> list[tuple]:
    """Ticks of three exchanges that replay days at their own pace, with late ones and copies."""
    rng = random.Random(seed)
    rows = []
    for seq in range(1, n):
        exchange = rng.choice(["E1", "E2", "E2", "E3", None])
        day = min(27, max(1, seq * {"E1": 30, "E2": 25, "E3": 20, None: 22}[exchange] // n - rng.choice([0, 0, 0, 1, 2, 9])))
        rows.append(tick(seq, rng.choice("XXXYYZz"), D(2024, 4, day), f"{rng.randint(0, 900)}.{rng.randint(0, 99):02d}", exchange))
    return rows + rng.sample(rows, 20)


def dicts(rows: list[tuple], table: str) -> list[dict]:
    return [dict(zip(SCHEMAS[table].names, r)) for r in rows]


def in_steps(spark, service, process, rows: list[tuple], sizes: int) -> None:
    """Hands a feed to a service in steps of ``sizes`` seqs."""
    rows = sorted(rows, key=lambda r: r[0])
    for step, first in enumerate(range(0, rows[-1][0] + 1, sizes)):
        part = [r for r in rows if first <= r[0] < first + sizes]
        process(spark.createDataFrame(part, SCHEMAS["ticks"]), 2 * step)


@pytest.mark.parametrize("size", [1000, 150])
def test_live_valuation_is_the_same_in_any_steps(spark, scratch_dir, size):
    rows = made_up_feed(1)
    service = LiveValuation(spark, scratch_dir, spark.createDataFrame(HOLDINGS, SCHEMAS["holdings"]))
    in_steps(spark, service, service.value_ticks, rows, size)
    # Values of more than 18 digits don't fit money columns.
    expected = Counter(r for r in emissions(dicts(rows, "ticks"), dicts(HOLDINGS, "holdings")) if r[0] != "C")
    got = [tuple(r) for r in service.valuations().collect()]
    assert Counter(r for r in got if r[0] != "C") == expected
    assert any(r[0] == "C" for r in got)


@pytest.mark.parametrize("size", [1000, 150])
def test_days_close_once_every_exchange_is_past_them(spark, scratch_dir, size):
    rows = made_up_feed(2)
    holdings = HOLDINGS[:4]
    exchanges = spark.createDataFrame([("E1",), ("E2",), ("E3",), ("E1",)], "exchange string")
    service = DailyClosing(spark, scratch_dir, spark.createDataFrame(holdings, SCHEMAS["holdings"]), exchanges, lateness=3)
    in_steps(spark, service, service.close_days, rows, size)
    service.finish()
    prices, dropped = closed_day_prices(dicts(rows, "ticks"), {"E1", "E2", "E3"}, 3)
    found = service.valuations().collect()
    assert {(r["investor_id"], r["portfolio_id"], r["as_of"]): r["value"] for r in found} == valuations(prices, dicts(holdings, "holdings"))
    assert len(found) == len(valuations(prices, dicts(holdings, "holdings")))
    assert dropped and sorted(r["seq"] for r in service.dropped().collect()) == sorted(dropped)


def test_dropped_ticks_are_found_in_a_whole_feed_with_the_lateness_they_need(spark):
    rows = made_up_feed(2)
    ticks = spark.createDataFrame(rows, SCHEMAS["ticks"])
    exchanges = spark.createDataFrame([("E1",), ("E2",), ("E3",), (None,)], "exchange string")

    def dropped(lateness: int) -> set[int]:
        return set(closed_day_prices(dicts(rows, "ticks"), {"E1", "E2", "E3"}, lateness)[1])

    found = {r["seq"]: r["lateness_needed"] for r in dropped_ticks(ticks, exchanges, 3).collect()}
    assert found and found.keys() == dropped(3)
    for lateness in range(3, max(found.values()) + 1):
        assert {seq for seq, needed in found.items() if needed > lateness} == dropped(lateness)


def test_a_lower_seq_in_a_later_batch_counts_within_the_lag(spark, scratch_dir):
    passed: dict[int, list[int]] = {}
    feed = OrderedFeed(spark, scratch_dir, lambda ticks, step: passed.update({step: sorted(r["seq"] for r in ticks.collect())}), lag=10)
    for n, seqs in enumerate([[1, 12, 15], [3, 14, 20], [21, 2, 11, 30]]):
        feed._take(spark.createDataFrame([tick(s, "X", D(2024, 4, 2), "1.00") for s in seqs], SCHEMAS["ticks"]).drop("received_at"), 2 * n)
    feed.finish()
    feed.finish()
    assert passed == {0: [1], 2: [], 4: [11, 12, 14, 15, 20], 5: [21, 30]}
    assert sorted(r["seq"] for r in feed.late_ticks().collect()) == [2, 3]
