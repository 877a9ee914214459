"""Value cleaning and classification expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(value: Column | str) -> Column:
    """Turn NaN into NULL so aggregates skip it, as missing values are skipped.

    One NaN would otherwise make Spark's ``max`` and ``avg`` NaN.
    """
    v = _col(value)
    return F.when(~F.isnan(v), v)


def usable_value(value: Column | str) -> Column:
    """True when a measure is neither NULL nor NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def strip_whitespace(text: Column | str) -> Column:
    """Remove surrounding white space: spaces, tabs and line breaks."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def clean_label(text: Column | str) -> Column:
    """A label with surrounding white space removed (scenario names)."""
    return strip_whitespace(text)


def load_band(load_pct: Column | str) -> Column:
    """Loading band of a plant: above 100 % overloaded, above 85 % warning.

    Exactly 85 % is normal; exactly 100 % is a warning.
    """
    p = _col(load_pct)
    return (F.when(p > 100, F.lit("overloaded"))
             .when(p > 85, F.lit("warning"))
             .otherwise(F.lit("normal")))
