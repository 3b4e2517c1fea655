"""Monthly attribution and statements of a few holdings, with the expected rows written out."""

from __future__ import annotations

import datetime as dt

from navflow.plans import jobs
from tables import T0, D, tick, write_tables

HOLDINGS = [("A", "P1", "X", 10), ("A", "P1", "Y", 1), ("A", "P2", "X", 3), ("B", "Q", "Z", 1)]
TICKS = [
    tick(1, "X", D(2024, 1, 3), "5.00"), tick(2, "Y", D(2024, 1, 3), "7.00"),
    tick(3, "X", D(2024, 1, 30), "6.00"), tick(4, "Y", D(2024, 1, 30), "7.00"), tick(5, "X", D(2024, 1, 31), "9.00"),  # Y is missing on the 31st
    tick(6, "X", D(2024, 3, 1), "4.00"), tick(7, "Y", D(2024, 3, 1), "9.50"), tick(8, "X", D(2024, 3, 1), "4.50"),
]


def test_contributions_add_up_to_the_change(spark, scratch_dir):
    folder = write_tables(spark, scratch_dir, {"ticks": TICKS, "holdings": HOLDINGS})
    found = {tuple(r)[1:4]: str(r["contribution"]) for r in jobs.change_attribution(spark, folder).collect()}
    jan, mar = D(2024, 1, 1), D(2024, 3, 1)
    assert found == {
        ("P1", jan, "X"): "10.00", ("P1", jan, "Y"): "0.00", ("P2", jan, "X"): "3.00",
        ("P1", mar, "X"): "-15.00", ("P1", mar, "Y"): "2.50", ("P2", mar, "X"): "-4.50",
    }


def test_statements_cover_all_portfolios(spark, scratch_dir):
    updates = [(i, "A", name, city, T0 + dt.timedelta(days=i)) for i, (name, city) in enumerate([("Old", "Here"), (" Ann ", "There"), ("New", None)])]
    folder = write_tables(spark, scratch_dir, {"ticks": TICKS, "holdings": HOLDINGS, "investor_updates": updates})
    found = [tuple(map(str, r)) for r in jobs.investor_statements(spark, folder).orderBy("month").collect()]
    assert found == [
        ("A", "2024-01-01", "2024-01-30", " Ann ", "There", "2", "85.00", "0.00", "0.00"),
        ("A", "2024-03-01", "2024-03-01", " Ann ", "There", "2", "68.00", "-17.00", "-20.00"),
    ]


def test_late_ticks_outdate_live_valuations(spark, scratch_dir):
    # The corrected price of X on March 1 comes after the live valuation of that day.
    folder = write_tables(spark, scratch_dir, {"ticks": TICKS, "holdings": HOLDINGS})
    found = [tuple(map(str, r))[1:] for r in jobs.outdated_valuations(spark, folder).orderBy("portfolio_id").collect()]
    assert found == [
        ("P1", "2024-03-01", "49.50", "-17.50", "-26.12", "54.50", "-12.50", "-18.66"),
        ("P2", "2024-03-01", "12.00", "-6.00", "-33.33", "13.50", "-4.50", "-25.00"),
    ]
