"""Physical plans: work stays in the JVM, scans are pruned, state is bounded."""

from __future__ import annotations

import re

import pytest

from conftest import data_dir
from navflow.operators.live import fire_valuations, needed_ticks
from navflow.operators.nav import newest_per_key
from navflow.operators.pricing import latest_values
from navflow.plans import jobs
from navflow.sources.tables import read_table

JVM_ONLY = [
    "daily_change", "nav_from_ticks", "monthly_nav_from_ticks", "complete_days", "portfolio_analysis",
    "report_lines", "valuation_rejects", "tick_decode", "nav_upsert", "integrity_violations",
    "tick_corrections", "blocked_investor_days",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_period_filter_reaches_the_scan(spark):
    plan = _plan(jobs.nav_period_filter(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(as_of), GreaterThanOrEqual(as_of,2020-01-01), LessThanOrEqual(as_of,2024-12-31)]" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.daily_change(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,ticker:string,as_of:date,price:decimal(12,2)>" in plan
    assert "received_at" not in plan


def test_valuation_gate_and_sums_share_one_shuffle(spark):
    plan = _plan(jobs.portfolio_value(spark, data_dir("sf0.001")))
    # Positions are shuffled once by (investor_id, as_of); the per-portfolio
    # sum and the investor-day gate both run on that partitioning.
    assert len(re.findall(r"hashpartitioning\(investor_id#\d+, as_of#\d+,", plan)) == 1
    assert not re.search(r"hashpartitioning\(investor_id#\d+, portfolio_id#\d+, as_of#\d+", plan)


@pytest.mark.parametrize("name", ["daily_change", "monthly_nav_from_ticks", "portfolio_risk"])
def test_days_of_a_portfolio_are_not_shuffled_again(spark, monkeypatch, name):
    job = getattr(jobs, name)
    found = job(spark, data_dir("sf0.001"))
    assert "hashpartitioning(investor_id" in _plan(found)
    assert "Exchange" not in _plan(found).split("Generate explode(arrays_zip(")[0]
    # Investors with too many holdings for one task give the same rows.
    monkeypatch.setattr("navflow.operators.pricing.INVESTOR_HOLDINGS", 1)
    assert sorted(map(str, job(spark, data_dir("sf0.001")).collect())) == sorted(map(str, found.collect()))


@pytest.mark.parametrize("name", ["portfolio_value", "estimated_valuations"])
def test_positions_are_shuffled_as_months(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    # Rows for single days are made from a month's prices after the last shuffle, at the top of the plan.
    assert "Generate explode(arrays_zip(" in plan
    assert "Exchange" not in plan[: plan.index("Generate explode(arrays_zip(")]


def test_no_single_partition_windows_in_batch_jobs(spark):
    for name in ("daily_change", "nav_from_ticks", "ordered_history", "portfolio_analysis"):
        assert "SinglePartition" not in _plan(getattr(jobs, name)(spark, data_dir("sf0.001"))), name


@pytest.mark.parametrize("prices", [20_000, 100])  # a few runs of days, and more than there are partitions
def test_live_valuation_shuffles_no_copies_of_holdings(spark, monkeypatch, prices):
    monkeypatch.setattr("navflow.operators.live.GROUP_PRICES", prices)
    ticks, holdings = (read_table(spark, data_dir("sf0.001"), name) for name in ("ticks", "holdings"))
    plan = _plan(fire_valuations(needed_ticks(ticks, holdings), holdings))
    above_copies = re.search(r"Sort \[bucket#\d+ ASC NULLS FIRST, run#.*?BroadcastHashJoin \[bucket#", plan, re.DOTALL)
    assert above_copies and "Exchange" not in above_copies[0]


def test_latest_values_are_found_without_a_sort(spark):
    rows = [("i", "p", 1, 5.0), ("i", "p", 3, None), ("i", "p", 2, 7.0), ("i", "q", 1, 2.0)]
    found = latest_values(spark.createDataFrame(rows, "investor_id string, portfolio_id string, emit_seq long, value double"), "emit_seq")
    assert sorted(map(tuple, found.collect())) == [("i", "p", 3, None), ("i", "q", 1, 2.0)]
    assert "Sort" not in _plan(found)


def test_nav_rows_are_shuffled_before_they_are_combined(spark):
    history = read_table(spark, data_dir("sf0.001"), "nav_history").selectExpr("*", "1L AS seq")
    assert "Aggregate" not in _plan(newest_per_key(history)).split("Exchange", 1)[1]
