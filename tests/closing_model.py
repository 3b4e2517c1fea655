"""A plain-Python model of days that close once every exchange is past them.

It walks the feed one tick at a time, and is the brute-force check of the streaming job.
"""

from __future__ import annotations

import datetime as dt

from arrival_model import trading


def closed_day_prices(ticks: list[dict], exchanges: set[str], lateness: int) -> tuple[dict, set[int]]:
    """The price that counts for each (day, ticker), and the seqs of the ticks that came too late."""
    newest: dict[str, dt.date] = {}
    prices: dict[tuple, object] = {}
    dropped = set()
    seen = set()
    for t in sorted(ticks, key=lambda r: r["seq"]):
        if t["seq"] in seen or not trading(t["as_of"]):
            continue
        seen.add(t["seq"])
        limit = t["as_of"] + dt.timedelta(days=lateness)
        if exchanges and all(e in newest and newest[e] > limit for e in exchanges):
            dropped.add(t["seq"])
        else:
            prices[t["as_of"], t["ticker"]] = t["price"]
        if t["exchange"] in exchanges:
            newest[t["exchange"]] = max(newest.get(t["exchange"], t["as_of"]), t["as_of"])
    return prices, dropped


def valuations(prices: dict, holdings: list[dict]) -> dict:
    """(investor, portfolio, day) -> value of every portfolio whose whole investor is priced that day."""
    days = {day for day, _ in prices}
    needs: dict[str, set[str]] = {}
    for h in holdings:
        needs.setdefault(h["investor_id"], set()).add(h["ticker"])
    out: dict[tuple, object] = {}
    for h in holdings:
        for day in days:
            if all((day, t) in prices for t in needs[h["investor_id"]]):
                key = (h["investor_id"], h["portfolio_id"], day)
                out[key] = out.get(key, 0) + h["quantity"] * prices[day, h["ticker"]]
    return out
