"""Parsing of the raw date texts found in uploads and stored totals.

Raw dates come in two accepted forms once surrounding spaces and tabs are
trimmed, in any letter case:

* ``Www Mon D YYYY`` - a three-letter weekday (ignored, so a wrong weekday
  still parses), a month abbreviation, a one- or two-digit day and a year;
* ``YYYY-MM-DD``.

Anything else - junk, empty text, impossible calendar days such as 30
February - yields NULL.  Spark cannot parse the ``EEE`` weekday field, so the
weekday is cut off before parsing.  Everything is a native expression, so it
runs inside whole-stage codegen at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes accepted after trimming; letter case does not matter.
WEEKDAY_FORM = r"^[A-Za-z]{3} [A-Za-z]{3} [0-9]{1,2} [0-9]{4}$"
ISO_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces_tabs(text: Column | str) -> Column:
    """Remove surrounding spaces and tabs (``trim`` alone keeps tabs)."""
    return F.btrim(_col(text), F.lit(" \t"))


def parse_date_text(text: Column | str) -> Column:
    """Date of a raw date text, or NULL when it cannot be read."""
    t = trim_spaces_tabs(text)
    # Month-name parsing is case-insensitive in Spark, so no case folding is needed.
    return (F.when(t.rlike(WEEKDAY_FORM), F.try_to_date(F.substring(t, 5, 32), "MMM d yyyy"))
             .when(t.rlike(ISO_FORM), F.try_to_date(t, "yyyy-MM-dd")))


def month_start(dt: Column | str) -> Column:
    """First day of the month of ``dt``."""
    return F.trunc(_col(dt), "month")


def month_abbrev(month: Column | str) -> Column:
    """Month number 1-12 to its English abbreviation."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), _col(month))
