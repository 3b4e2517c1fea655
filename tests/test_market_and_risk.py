"""Portfolios against the market and under past price moves, with the expected figures written out."""

from __future__ import annotations

import pytest

from navflow.plans import jobs
from tables import D, tick, write_tables

DAYS = [D(2024, 4, d) for d in (2, 3, 4, 5)]


def feed(**prices: list[str | None]) -> list[tuple]:
    """A tick for each ticker and day; None where it has no price."""
    return [tick(100 * i + n, t, DAYS[n], p) for i, (t, row) in enumerate(prices.items()) for n, p in enumerate(row) if p]


def test_index_counts_listed_stocks_equally_and_bridges_unvalued_days(spark, scratch_dir):
    listings = [(t, "E1", t, D(2020, 1, 1), None) for t in ("X", "Y")]
    # Growth is 1.5, then 0.8 from X alone, then 1 as no listed stock has a price on both days.
    ticks = feed(X=["10", "10", "8", None], Y=["1", "2", None, "3"], Z=["1", "9", "9", "9"])
    holdings = [("A", "P", "X", 3), ("B", "P", "Y", 1), ("C", "P", "Z", 5), ("D", "P", "none", 1), ("E", "P", "X", 0)]
    folder = write_tables(spark, scratch_dir, {"listings": listings, "holdings": holdings, "ticks": ticks})
    found = {r[0]: [x if x is None else round(x, 6) for x in r[2:]] for r in jobs.market_comparison(spark, folder).collect()}
    assert found == {
        "A": [-20.0, 20.0, round(2 / 7, 6), 1.0],  # changes 0, -20 against 50, -20
        "B": [200.0, 20.0, round(50 / 70, 6), 1.0],  # changes 100, 50 against 50, -20
        "C": [800.0, 20.0, round(320 / 26, 6), 0.960769],  # changes 800, 0, 0 against 50, -20, 0
        "E": [None, 20.0, None, None],
    }


def test_present_positions_replay_past_moves(spark, scratch_dir):
    # X falls by a tenth twice, from different prices; B can't be valued on the third day.
    ticks = feed(X=["10", "9", "20", "18"], Y=["5", "5", None, "5"], Z=["1", "0", "1", "2"])
    holdings = [("A", "P", "X", 10), ("B", "P", "X", 10), ("B", "Q", "Y", 2), ("C", "P", "Z", 3), ("D", "P", "none", 1)]
    folder = write_tables(spark, scratch_dir, {"holdings": holdings, "ticks": ticks})
    found = {(r[0], r[1]): (str(r[2]), *r[3:]) for r in jobs.portfolio_risk(spark, folder).collect()}
    assert found == {
        ("A", "P"): ("180.00", 3, 18.0, 18.0, DAYS[1]),
        ("B", "P"): ("180.00", 2, 18.0, 18.0, DAYS[1]),
        ("B", "Q"): ("10.00", 2, 0.0, 0.0, DAYS[1]),
        ("C", "P"): ("6.00", 1, -6.0, -6.0, DAYS[3]),
    }


def test_the_tail_is_a_twentieth_rounded_up(spark, scratch_dir):
    days = [D(2024, 4, 1 + i) for i in range(30) if D(2024, 4, 1 + i).weekday() < 5]
    prices = ["100"]
    for i in range(1, len(days)):  # every other day falls, by 1 to 11 percent
        prices.append(str(100 - (i + 1) // 2) if i % 2 else "100")
    ticks = [tick(i, "X", d, p) for i, (d, p) in enumerate(zip(days, prices))]
    folder = write_tables(spark, scratch_dir, {"holdings": [("A", "P", "X", 1)], "ticks": ticks})
    row = jobs.portfolio_risk(spark, folder).first()
    now = float(prices[-1])
    assert (row["scenarios"], row["worst_day"]) == (21, days[21])
    assert row["value_at_risk"] == pytest.approx(now * 0.10) and row["expected_shortfall"] == pytest.approx(now * 0.105)
