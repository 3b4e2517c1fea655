"""The streaming valuation service equals a tick-by-tick model of it."""

from __future__ import annotations

import os

import pytest
from navflow.operators.live import groups_of


@pytest.mark.parametrize("times", [1, 10, 60])
def test_holdings_are_not_copied_for_nearly_every_day(times):
    n_ticks, n_days, n_held = 3_000_000 * times, 3650, 18_000 * times
    investors, span = groups_of(n_ticks, n_days, n_held)
    assert n_held * n_days / span < 3 * n_ticks
    assert n_held / investors <= 100_000 and span * n_held / investors <= 1_000_000
