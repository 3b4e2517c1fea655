"""Returns and drawdown of small NAV histories, with the expected figures written out."""

from __future__ import annotations

from decimal import Decimal

import pytest

from navflow.operators.performance import investor_performance, portfolio_performance
from navflow.sources.tables import SCHEMAS
from tables import D


def measured(spark, rows: list[tuple]) -> dict:
    nav = spark.createDataFrame([("I", "P", day, Decimal(v), None, None) for day, v in rows], SCHEMAS["nav_history"])
    return portfolio_performance(nav).first().asDict(recursive=True)


def test_equal_falls_count_from_the_first_and_from_the_last_high(spark):
    # Two falls by half, each from a high that was reached twice; rows come unordered.
    days = [(2, "10"), (3, "20"), (4, "20"), (5, "10"), (8, "40"), (9, "20"), (1, "5")]
    found = measured(spark, [(D(2024, 4, d), v) for d, v in days])
    assert (found["max_drawdown_pct"], found["peak_day"], found["trough_day"]) == (50.0, D(2024, 4, 4), D(2024, 4, 5))
    assert found["total_return_pct"] == 300.0
    assert found["stddev_return_pct"] == pytest.approx(132.916, abs=1e-3)


def test_years_compare_with_the_last_nav_before_them(spark):
    found = measured(spark, [(D(2020, 5, 4), "10"), (D(2020, 12, 30), "12"), (D(2022, 1, 3), "18"), (D(2023, 6, 1), "9")])
    assert found["yearly"] == [{"year": 2020, "return_pct": 20.0}, {"year": 2022, "return_pct": 50.0}, {"year": 2023, "return_pct": -50.0}]


def test_percentages_of_nothing_are_null(spark):
    found = measured(spark, [(D(2024, 4, 2), "0"), (D(2025, 4, 3), "5")])
    assert found["total_return_pct"] is None and found["stddev_return_pct"] is None and found["peak_day"] is None
    assert found["max_drawdown_pct"] == 0.0 and found["yearly"] == [{"year": 2024, "return_pct": None}, {"year": 2025, "return_pct": None}]


def test_statements_measure_all_portfolios_together(spark):
    rows = [("A", D(2023, 11, 30), Decimal("100")), ("A", D(2023, 12, 29), Decimal("80")), ("A", D(2024, 1, 31), Decimal("120")), ("B", D(2024, 1, 31), Decimal("7"))]
    statements = spark.createDataFrame(rows, "investor_id string, statement_day date, value decimal(18,2)")
    found = {r["investor_id"]: r.asDict(recursive=True) for r in investor_performance(statements).collect()}
    assert found["A"]["stddev_return_pct"] == pytest.approx(49.497, abs=1e-3)  # of -20 and 50
    del found["A"]["stddev_return_pct"]
    assert found == {
        "A": {"investor_id": "A", "total_return_pct": 20.0, "max_drawdown_pct": 20.0, "peak_day": D(2023, 11, 30), "trough_day": D(2023, 12, 29),
              "yearly": [{"year": 2023, "return_pct": -20.0}, {"year": 2024, "return_pct": 50.0}]},
        "B": {"investor_id": "B", "total_return_pct": 0.0, "stddev_return_pct": None, "max_drawdown_pct": 0.0, "peak_day": None, "trough_day": None,
              "yearly": [{"year": 2024, "return_pct": 0.0}]},
    }
