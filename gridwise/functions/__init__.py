"""Column expressions shared by the operators."""

from gridwise.functions.dates import month_abbrev, month_start, parse_date_text
from gridwise.functions.values import (
    clean_label,
    load_band,
    nan_to_null,
    strip_whitespace,
    usable_value,
)
from gridwise.functions.json_values import prediction_value

__all__ = [
    "clean_label",
    "load_band",
    "month_abbrev",
    "month_start",
    "nan_to_null",
    "parse_date_text",
    "prediction_value",
    "strip_whitespace",
    "usable_value",
]
