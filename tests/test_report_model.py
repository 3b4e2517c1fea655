"""Report lines equal a plain-Python rendering of the same statistics."""

from __future__ import annotations

import os
import statistics
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest

from conftest import data_root
from navflow.plans import jobs
from navflow.sources.tables import read_table

TWO = Decimal("0.01")


def fmt(x) -> str:
    if x is None:
        return "n/a"
    d = Decimal(x) if not isinstance(x, float) else Decimal(repr(x))
    r = d.quantize(TWO, rounding=ROUND_HALF_EVEN)
    return ("-" if d < 0 and r == 0 else "") + f"{r:.2f}"


def mean(xs):
    return (sum(xs) / Decimal(len(xs))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP) if xs else None


def sdev(xs):
    return statistics.stdev([float(x) for x in xs]) if len(xs) > 1 else None


def mx(xs):
    return max(xs) if xs else None


def mn(xs):
    return min(xs) if xs else None


def pct(x):
    return "n/a" if x is None else fmt(x) + "%"


def block(rows, pad):
    ch = [r["daily_change"] for r in rows if r["daily_change"] is not None]
    pc = [r["daily_change_pct"] for r in rows if r["daily_change_pct"] is not None]
    return [f"{pad}Max Daily Change: {fmt(mx(ch))}", f"{pad}Min Daily Change: {fmt(mn(ch))}",
            f"{pad}Max Daily Change %: {pct(mx(pc))}", f"{pad}Min Daily Change %: {pct(mn(pc))}"]


def render(rows):
    lines = ["OVERALL PORTFOLIO STATISTICS", "=" * 40, "", "1. Full History Daily Changes:", *block(rows, "   "), "",
             "2. Yearly Daily Changes:"]
    for y in sorted({r["as_of"].year for r in rows}):
        lines += [f"   Year {y}:", *block([r for r in rows if r["as_of"].year == y], "     "), ""]
    navs = [r["nav_per_share"] for r in rows]
    per = [r["nav_per_share"] for r in rows if 2020 <= r["as_of"].year <= 2024]
    lines += ["3. Evaluation Statistics:", f"   Average NAV per Share: {fmt(mean(navs))}",
              f"   Standard Deviation: {fmt(sdev(navs))}", "", "4. Period (2020-2024) Statistics:",
              f"   Average NAV per Share: {fmt(mean(per))}", f"   Standard Deviation: {fmt(sdev(per))}", "",
              "5. Monthly NAV per Share Averages (Most Recent First):"]
    months = sorted({r["as_of"].replace(day=1) for r in rows}, reverse=True)
    for m in months:
        xs = [r["nav_per_share"] for r in rows if r["as_of"].replace(day=1) == m]
        lines.append(f"   {m.isoformat()}: {fmt(mean(xs))}")
    return lines


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_lines_match_python_rendering(spark, folder):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip("no such tables")
    hist = [r.asDict() for r in read_table(spark, path, "nav_history").collect()]
    by_port: dict[tuple, list] = {}
    for r in hist:
        by_port.setdefault((r["investor_id"], r["portfolio_id"]), []).append(r)
    got: dict[tuple, list] = {}
    for r in jobs.report_lines(spark, path).collect():
        got.setdefault((r["investor_id"], r["portfolio_id"]), []).append((r["line_no"], r["line"]))
    assert set(got) == set(by_port)
    for key, rows in by_port.items():
        lines = [line for _, line in sorted(got[key])]
        assert lines == render(rows), key
