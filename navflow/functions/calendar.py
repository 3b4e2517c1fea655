"""Trading-calendar predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from navflow.config import HOLIDAYS


def month_day(day: Column) -> Column:
    """``month * 100 + day`` of a date, e.g. 1225 for Dec 25."""
    return F.month(day) * 100 + F.dayofmonth(day)


def is_trading_day(day: Column | str) -> Column:
    """True for Monday to Friday dates that are not fixed holidays.

    ``weekday`` numbers Monday 0 to Sunday 6.  NULL dates give NULL, which
    ``filter`` treats as false.
    """
    d = F.col(day) if isinstance(day, str) else day
    holidays = [m * 100 + dd for m, dd in HOLIDAYS]
    return (F.weekday(d) < 5) & ~month_day(d).isin(holidays)
