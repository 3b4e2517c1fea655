"""Exact half-away-from-zero rounding of money quotients."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from navflow.functions import div_half_up, money_div_half_up, percent_half_up


def exact(n: Fraction) -> Decimal:
    q = abs(n) * 100
    r = int(q) + (1 if q - int(q) >= Fraction(1, 2) else 0)
    return Decimal(-r if n < 0 else r).scaleb(-2)


cents = st.one_of(st.integers(-10**6, 10**6), st.integers(-10**17, 10**17))
money = cents.map(lambda c: Decimal(c).scaleb(-2))
positive = st.one_of(st.integers(1, 10**5), st.integers(1, 10**18))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(money, positive), min_size=1, max_size=40))
def test_money_divided_by_shares(spark, rows):
    df = spark.createDataFrame(rows, "m decimal(18,2), d long")
    out = df.select(money_div_half_up(F.col("m"), F.col("d")).alias("a"), div_half_up(F.col("m"), F.col("d"), 2).alias("b"))
    for (m, d), r in zip(rows, out.collect()):
        want = exact(Fraction(m) / d)
        assert r["b"] == want
        assert r["a"] == (want if abs(want) < Decimal(10**16) else None)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(money, cents.filter(lambda c: c > 0).map(lambda c: Decimal(c).scaleb(-2))), min_size=1, max_size=40))
def test_percent_change(spark, rows):
    df = spark.createDataFrame(rows, "c decimal(18,2), p decimal(18,2)")
    out = df.select(percent_half_up(F.col("c"), F.col("p")).alias("a"),
                    div_half_up(F.col("c"), F.col("p"), 2, scale_by=100).alias("b"))
    for (c, p), r in zip(rows, out.collect()):
        want = exact(Fraction(c) * 100 / Fraction(p))
        if abs(want) >= Decimal(10**16):
            # Beyond any stored money type: NULL (or exact in the wide form),
            # never wrapped.
            assert r["a"] is None and r["b"] in (None, want)
        else:
            assert r["a"] == want and r["b"] == want


def test_exact_ties(spark):
    rows = [(Decimal("0.05"), 10), (Decimal("-0.05"), 10), (Decimal("2.675"), 1), (Decimal("1.005"), 1)]
    df = spark.createDataFrame(rows, "m decimal(18,3), d long")
    got = [r[0] for r in df.select(div_half_up(F.col("m"), F.col("d"), 2)).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), Decimal("2.68"), Decimal("1.01")]
    assert Decimal("2.675").quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) == Decimal("2.68")


def test_quotients_beyond_long_range_are_null(spark):
    rows = [(Decimal("9223372036854.78"), Decimal("0.01")), (Decimal("-99999999999999.99"), Decimal("0.01"))]
    df = spark.createDataFrame(rows, "c decimal(18,2), p decimal(18,2)")
    got = df.select(percent_half_up(F.col("c"), F.col("p")).alias("a"),
                    div_half_up(F.col("c"), F.col("p"), 2, scale_by=100).alias("b")).collect()
    assert all(r["a"] is None and r["b"] is None for r in got)
