"""Column functions of the fact build: casts, totals, sums, text and time."""

from factline.functions.numeric import (
    is_valid_number,
    money_sum,
    parse_double,
    round_half_up,
    total_value,
)
from factline.functions.text import empty_as_null, normalize_state
from factline.functions.timestamps import parse_iso_timestamp

__all__ = [
    "empty_as_null",
    "is_valid_number",
    "money_sum",
    "normalize_state",
    "parse_double",
    "parse_iso_timestamp",
    "round_half_up",
    "total_value",
]
