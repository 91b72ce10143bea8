"""Column expressions shared by the operators."""

from shelfcast.functions.dates import (
    as_date,
    day_number,
    day_range,
    format_stamp,
    parse_sale_day,
    stored_day_range,
)
from shelfcast.functions.numbers import array_text, dot, double_text, is_finite, round2_exact

__all__ = [
    "array_text",
    "as_date",
    "day_number",
    "day_range",
    "dot",
    "double_text",
    "format_stamp",
    "is_finite",
    "parse_sale_day",
    "round2_exact",
    "stored_day_range",
]
