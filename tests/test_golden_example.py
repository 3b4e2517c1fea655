"""A worked example of the valuation rules, checked value by value.

Investor A holds PA1 (X 10, Y 20; 30 shares) and PA2 (Y 5, Z 15; 20 shares);
investor B holds PB1 (X 8; 8 shares).  The feed is made up for the test:

    seq 1-4   2023-12-28  X 10, Y 20, Z 30, W 99   first day; W unheld
    seq 5-6   2023-12-29  X 11, Y 21               Z missing blocks PA1 too
    seq 7-10  2024-01-02  X 12, Y 19, Y 19.50, Z 33  correction before completion
    seq 11-13 2024-01-03  X 9, Y 22, Z 31.50       losses
    seq 14    2023-12-29  Z 32                     late tick
    seq 15    2024-01-03  X 9.50                   correction after completion
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from navflow.plans import jobs
from tables import D, tick, write_tables

HOLDINGS = [("A", "PA1", "X", 10), ("A", "PA1", "Y", 20), ("A", "PA2", "Y", 5), ("A", "PA2", "Z", 15),
            ("B", "PB1", "X", 8)]
SHARES = [("A", "PA1", 30), ("A", "PA2", 20), ("B", "PB1", 8)]
TICKS = [
    tick(1, "X", D(2023, 12, 28), "10.00"), tick(2, "Y", D(2023, 12, 28), "20.00"),
    tick(3, "Z", D(2023, 12, 28), "30.00"), tick(4, "W", D(2023, 12, 28), "99.00"),
    tick(5, "X", D(2023, 12, 29), "11.00"), tick(6, "Y", D(2023, 12, 29), "21.00"),
    tick(7, "X", D(2024, 1, 2), "12.00"), tick(8, "Y", D(2024, 1, 2), "19.00"),
    tick(9, "Y", D(2024, 1, 2), "19.50"), tick(10, "Z", D(2024, 1, 2), "33.00"),
    tick(11, "X", D(2024, 1, 3), "9.00"), tick(12, "Y", D(2024, 1, 3), "22.00"),
    tick(13, "Z", D(2024, 1, 3), "31.50"),
]
LATE = [tick(14, "Z", D(2023, 12, 29), "32.00"), tick(15, "X", D(2024, 1, 3), "9.50")]

FIRST_13 = {
    ("PA1", D(2023, 12, 28)): ("500.00", "0.00", "0.00"),
    ("PA1", D(2024, 1, 2)): ("510.00", "10.00", "2.00"),
    ("PA1", D(2024, 1, 3)): ("530.00", "20.00", "3.92"),
    ("PA2", D(2023, 12, 28)): ("550.00", "0.00", "0.00"),
    ("PA2", D(2024, 1, 2)): ("592.50", "42.50", "7.73"),
    ("PA2", D(2024, 1, 3)): ("582.50", "-10.00", "-1.69"),
    ("PB1", D(2023, 12, 28)): ("80.00", "0.00", "0.00"),
    ("PB1", D(2023, 12, 29)): ("88.00", "8.00", "10.00"),
    ("PB1", D(2024, 1, 2)): ("96.00", "8.00", "9.09"),
    ("PB1", D(2024, 1, 3)): ("72.00", "-24.00", "-25.00"),
}
NAV_13 = {("PA1", D(2023, 12, 28)): "16.67", ("PA1", D(2024, 1, 2)): "17.00", ("PA1", D(2024, 1, 3)): "17.67",
          ("PA2", D(2023, 12, 28)): "27.50", ("PA2", D(2024, 1, 2)): "29.63", ("PA2", D(2024, 1, 3)): "29.13",
          ("PB1", D(2023, 12, 28)): "10.00", ("PB1", D(2023, 12, 29)): "11.00", ("PB1", D(2024, 1, 2)): "12.00",
          ("PB1", D(2024, 1, 3)): "9.00"}


def _as_map(rows):
    return {(r["portfolio_id"], r["as_of"]): (str(r["value"]), str(r["change"]), str(r["change_pct"])) for r in rows}


@pytest.fixture(scope="module")
def folder13(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("g13")),
                        {"ticks": TICKS, "holdings": HOLDINGS, "shares": SHARES})


@pytest.fixture(scope="module")
def folder15(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("g15")),
                        {"ticks": TICKS + LATE, "holdings": HOLDINGS, "shares": SHARES})


def test_batch_valuations_first_13(spark, folder13):
    assert _as_map(jobs.daily_change(spark, folder13).collect()) == FIRST_13


def test_nav_per_share_first_13(spark, folder13):
    got = {(r["portfolio_id"], r["as_of"]): str(r["nav_per_share"]) for r in jobs.nav_from_ticks(spark, folder13).collect()}
    assert got == NAV_13


def test_batch_with_late_ticks_uses_date_order(spark, folder15):
    got = _as_map(jobs.daily_change(spark, folder15).collect())
    expected = dict(FIRST_13)
    expected.update({
        ("PA1", D(2023, 12, 29)): ("530.00", "30.00", "6.00"),
        ("PA1", D(2024, 1, 2)): ("510.00", "-20.00", "-3.77"),
        ("PA1", D(2024, 1, 3)): ("535.00", "25.00", "4.90"),
        ("PA2", D(2023, 12, 29)): ("585.00", "35.00", "6.36"),
        ("PA2", D(2024, 1, 2)): ("592.50", "7.50", "1.28"),
        ("PB1", D(2024, 1, 3)): ("76.00", "-20.00", "-20.83"),
    })
    assert got == expected


def test_statistics_first_13(spark, folder13):
    nav = jobs.nav_from_ticks(spark, folder13)
    ext = {r["portfolio_id"]: r for r in jobs.stats.change_extremes(nav).collect()}
    assert (str(ext["PA2"]["max_change"]), str(ext["PA2"]["min_change"])) == ("42.50", "-10.00")
    assert (str(ext["PB1"]["max_change_pct"]), str(ext["PB1"]["min_change_pct"])) == ("10.00", "-25.00")
    stats = {r["portfolio_id"]: r for r in jobs.stats.nav_stats(nav).collect()}
    assert round(stats["PA1"]["mean_nav"], 6) == 17.113333
    assert round(stats["PA1"]["stddev_nav"], 4) == 0.5095
    assert round(stats["PA2"]["stddev_nav"], 4) == 1.1138
    assert round(stats["PB1"]["stddev_nav"], 4) == 1.2910
    monthly = {(r["portfolio_id"], r["month"]): r["avg_nav"] for r in jobs.stats.monthly_avg_nav(nav).collect()}
    assert round(monthly[("PA1", D(2024, 1, 1))], 6) == 17.335
    assert round(monthly[("PA2", D(2023, 12, 1))], 6) == 27.5


PA1_REPORT = """OVERALL PORTFOLIO STATISTICS
========================================

1. Full History Daily Changes:
   Max Daily Change: 20.00
   Min Daily Change: 0.00
   Max Daily Change %: 3.92%
   Min Daily Change %: 0.00%

2. Yearly Daily Changes:
   Year 2023:
     Max Daily Change: 0.00
     Min Daily Change: 0.00
     Max Daily Change %: 0.00%
     Min Daily Change %: 0.00%

   Year 2024:
     Max Daily Change: 20.00
     Min Daily Change: 10.00
     Max Daily Change %: 3.92%
     Min Daily Change %: 2.00%

3. Evaluation Statistics:
   Average NAV per Share: 17.11
   Standard Deviation: 0.51

4. Period (2020-2024) Statistics:
   Average NAV per Share: 17.11
   Standard Deviation: 0.51

5. Monthly NAV per Share Averages (Most Recent First):
   2024-01-01: 17.34
   2023-12-01: 16.67
"""


def test_report_layout(spark, folder13, scratch_dir):
    lines = jobs.ticks_to_reports(spark, folder13, out_dir=scratch_dir)
    pa1 = [r["line"] for r in lines.filter("portfolio_id = 'PA1'").orderBy("line_no").collect()]
    assert "".join(f"{line}\n" for line in pa1) == PA1_REPORT
    with open(f"{scratch_dir}/reports/A_PA1_stats.txt") as f:
        assert f.read() == PA1_REPORT
    nos = [r["line_no"] for r in lines.filter("portfolio_id = 'PA1'").orderBy("line_no").collect()]
    assert nos == list(range(1, len(pa1) + 1))


def test_expiring_open_days_drops_only_stale_buffers(spark, scratch_dir):
    from navflow.sources.tables import SCHEMAS
    from navflow.streaming.valuation import LiveValuation

    # Z for 2023-12-29 arrives after the feed reached 2024-01-03: with one
    # open day the prices of 12-29 have expired, so the late tick fires nothing.
    holdings = spark.createDataFrame(HOLDINGS, SCHEMAS["holdings"])
    service = LiveValuation(spark, scratch_dir, holdings, open_days=1)
    for step, rows in enumerate([TICKS[:7], TICKS[7:], LATE[:1]]):
        service.value_ticks(spark.createDataFrame(rows, SCHEMAS["ticks"]), 2 * step)
    rows = service.valuations().collect()
    assert all(r["emit_seq"] != 14 for r in rows)
    assert _as_map(rows) == FIRST_13
