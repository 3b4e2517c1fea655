"""Column-expression helpers.  All stay JVM-side inside whole-stage codegen."""

from navflow.functions.calendar import is_trading_day, month_day
from navflow.functions.dates import parse_strict_day
from navflow.functions.json_fields import (
    allow_repeated_names,
    field_string,
    field_type,
    is_absent,
    is_json_object,
    is_number_type,
    parse_payload,
)
from navflow.functions.money import (
    div_half_up,
    fits_decimal,
    money_div_half_up,
    percent_half_up,
    round_half_up,
)

__all__ = [
    "allow_repeated_names",
    "div_half_up",
    "field_string",
    "field_type",
    "is_absent",
    "fits_decimal",
    "money_div_half_up",
    "percent_half_up",
    "is_json_object",
    "is_number_type",
    "is_trading_day",
    "month_day",
    "parse_payload",
    "parse_strict_day",
    "round_half_up",
]
