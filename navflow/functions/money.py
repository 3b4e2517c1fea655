"""Exact decimal arithmetic for money.

Spark's decimal division rounds its quotient to a result scale before any
later ``round`` runs, which can move an exact half-cent.  ``div_half_up``
instead rounds the exact quotient once, using integral division (``div``),
which Spark evaluates exactly on decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(x: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals)."""
    return F.round(x, places)


def div_half_up(num: Column, den: Column, places: int = 2, scale_by: int = 1) -> Column:
    """``num * scale_by / den`` rounded half away from zero to ``places``.

    ``num`` and ``den`` are integral columns or decimals of up to four places.  With ``n`` the
    scaled numerator in units of ``10**-places``, the rounded magnitude is
    ``(2|n| + |den|) div (2|den|)``; the sign is that of the quotient.  NULL
    when either input is NULL or ``den`` is zero, and when the rounded
    result has more than about 18 digits in units of ``10**-places`` (it
    fits no stored money type then).  The result is ``decimal(38, places)``.
    """
    factor = F.lit(Decimal(2 * scale_by * 10**places))
    numerator = F.try_add(F.try_multiply(F.abs(num), factor), F.abs(den)).try_cast("decimal(38,4)")
    denominator = (F.abs(den) * 2).try_cast("decimal(38,4)")
    # ``div`` yields a long: take it only when the quotient is well inside
    # the long range, judged from an approximate quotient.
    in_range = F.try_divide(numerator, denominator) < F.lit(Decimal(4 * 10**18))
    magnitude = F.when((den != 0) & in_range, F.call_function("div", numerator, denominator))
    signed = F.when((num < 0) != (den < 0), -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-places))
    return (signed.cast("decimal(38,0)") * unit).cast(f"decimal(38,{places})")


def fits_decimal(x: Column, precision: int = 10, scale: int = 2) -> Column:
    """True when ``x`` (already at ``scale`` places) fits ``decimal(p, s)``.

    NULL inputs count as fitting; callers decide what a NULL means.
    """
    limit = Decimal(10 ** (precision - scale)) - Decimal(1).scaleb(-scale)
    return x.isNull() | (F.abs(x) <= F.lit(limit))


# Magnitudes below which the integer paths cannot overflow a long.
_LONG_SAFE = 2**61
_MONEY18 = "decimal(18,2)"


def _half_up_long(n: Column, d: Column) -> Column:
    """Half-away-from-zero ``n / d`` for longs with ``d > 0`` (no overflow)."""
    q = F.call_function("div", F.abs(n) * 2 + d, d * 2)
    return F.when(n < 0, -q).otherwise(q)


def _cents(money: Column) -> Column:
    """Integer cents of two-place money below 10**12, in long arithmetic.

    Narrowing to ``decimal(14,2)`` first keeps the product at 18 digits, which
    Spark holds in a long instead of a BigDecimal.
    """
    return (money.try_cast("decimal(14,2)") * F.lit(Decimal(100))).try_cast("long")


# Largest money magnitude handled by the integer paths.
_CENTS_SAFE = Decimal(10**12)


def money_div_half_up(money: Column, divisor: Column) -> Column:
    """``money / divisor`` to cents, half away from zero; ``divisor`` a positive long.

    Money at two places is its integer cents; while the money is below 10**12
    and the divisor below 2**61 the rounding is done in long arithmetic
    (``2 * cents + divisor`` cannot overflow), otherwise in
    exact decimals.  Result ``decimal(18,2)``, which Spark keeps in a long
    rather than a BigDecimal; NULL for NULL inputs and for results beyond
    18 digits, which fit no stored money type.
    """
    cents = _cents(money)
    safe = (F.abs(money) < F.lit(_CENTS_SAFE)) & (divisor > 0) & (divisor < F.lit(_LONG_SAFE))
    fast = (_half_up_long(cents, divisor).cast("decimal(38,0)") * F.lit(Decimal("0.01"))).try_cast(_MONEY18)
    return F.when(safe, fast).otherwise(div_half_up(money, divisor, 2).try_cast(_MONEY18))


def percent_half_up(change: Column, base: Column) -> Column:
    """``change / base * 100`` to two places, half away from zero; ``base > 0``.

    Both are money at two places; in cents the percent in hundredths is
    ``change_cents * 10000 / base_cents``, done in longs while both are
    below 10**12 (so ``2 * change_cents * 10000`` stays below 2**63) and in
    exact decimals otherwise.  Result ``decimal(18,2)``,
    NULL beyond 18 digits.
    """
    c = _cents(change)
    b = _cents(base)
    safe = (F.abs(change) < F.lit(_CENTS_SAFE)) & (base > 0) & (base < F.lit(_CENTS_SAFE))
    fast = (_half_up_long(c * 10000, b).cast("decimal(38,0)") * F.lit(Decimal("0.01"))).try_cast(_MONEY18)
    return F.when(safe, fast).otherwise(div_half_up(change, base, 2, scale_by=100).try_cast(_MONEY18))
