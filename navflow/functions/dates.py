"""Strict parsing of ISO days as the feeds write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four-digit year, then a month and a day of one or two digits, nothing else.
_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def parse_strict_day(text: Column) -> Column:
    """Parse ``yyyy-m-d`` text into a date, NULL unless it is a real day.

    ``2024-1-5`` gives 2024-01-05; ``2024-02-30``, ``2024/01/05``, ``2024``,
    year 0000 and text with blanks give NULL.  The pattern check comes first
    because the datetime parser alone accepts extra digits and bare years.
    """
    day = F.try_to_date(text, "yyyy-M-d")
    return F.when(text.rlike(_YMD) & (F.substring(text, 1, 4) != "0000"), day)
