"""A plain-Python model of the arrival-order valuation service.

It walks the whole feed in seq order exactly as the live service would,
one tick at a time, and is the brute-force check of the streaming job.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

HOLIDAYS = {(1, 1), (1, 6), (3, 25), (5, 1), (8, 15), (10, 28), (12, 25), (12, 26)}


def trading(day: dt.date) -> bool:
    return day.weekday() < 5 and (day.month, day.day) not in HOLIDAYS


def emissions(ticks: list[dict], holdings: list[dict]) -> list[tuple]:
    """All (investor, portfolio, as_of, value, change, pct, emit_seq) rows."""
    ports: dict[str, dict[str, dict[str, int]]] = {}
    for h in holdings:
        ports.setdefault(h["investor_id"], {}).setdefault(h["portfolio_id"], {})[h["ticker"]] = h["quantity"]
    needs = {inv: {t for p in ps.values() for t in p} for inv, ps in ports.items()}
    by_ticker: dict[str, list[str]] = {}
    for inv, tickers in needs.items():
        for t in tickers:
            by_ticker.setdefault(t, []).append(inv)
    seen = set()
    buf: dict[tuple, dict[str, int]] = {}
    prev: dict[tuple, int] = {}
    out = []
    for t in sorted(ticks, key=lambda r: r["seq"]):
        if t["seq"] in seen or not trading(t["as_of"]):
            continue
        seen.add(t["seq"])
        cents = int(t["price"] * 100)
        for inv in by_ticker.get(t["ticker"], []):
            b = buf.setdefault((inv, t["as_of"]), {})
            b[t["ticker"]] = cents
            if len(b) == len(needs[inv]):
                for port in sorted(ports[inv]):
                    value = sum(q * b[x] for x, q in ports[inv][port].items())
                    p = prev.get((inv, port), 0)
                    change = value - p if p > 0 else 0
                    if p > 0:
                        q = (2 * abs(change) * 10000 + p) // (2 * p)
                        pct = -q if change < 0 else q
                    else:
                        pct = 0
                    out.append((inv, port, t["as_of"], Decimal(value).scaleb(-2), Decimal(change).scaleb(-2),
                                Decimal(pct).scaleb(-2), t["seq"]))
                    prev[(inv, port)] = value
                del buf[(inv, t["as_of"])]
    return out
