"""The date parser against a plain-Python reading of the same rule, on generated texts."""

import calendar
import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from gridwise.functions.dates import parse_date_text

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def expected(text):
    """Independent reading: trim spaces and tabs, then one of the two shapes."""
    if text is None:
        return None
    t = text.strip(" \t")
    m = re.fullmatch(r"([A-Za-z]{3}) ([A-Za-z]{3}) ([0-9]{1,2}) ([0-9]{4})", t)
    if m:
        mon = m.group(2).lower()
        if mon not in MONTHS:
            return None
        year, month, day = int(m.group(4)), MONTHS.index(mon) + 1, int(m.group(3))
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", t)
        if not m:
            return None
        year, month, day = (int(g) for g in m.groups())
        if not 1 <= month <= 12:
            return None
    if year < 1 or not 1 <= day <= calendar.monthrange(year, month)[1]:
        return None
    return dt.date(year, month, day)


def _weekday_text(wd, mon, day, year, pad, upper, pad_day):
    body = f"{wd} {mon} {day:02d} {year:04d}" if pad_day else f"{wd} {mon} {day} {year:04d}"
    return f"{pad}{body.upper() if upper else body}{pad}"


weekday_form = st.builds(
    _weekday_text,
    st.sampled_from(["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun", "Xyz"]),
    st.sampled_from([m.title() for m in MONTHS] + ["Foo"]),
    st.integers(0, 33), st.integers(1990, 2030), st.sampled_from(["", " ", "\t", "  "]),
    st.booleans(), st.booleans())
iso_form = st.builds(lambda y, m, d, pad: f"{pad}{y:04d}-{m:02d}-{d:02d}{pad}",
                     st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32),
                     st.sampled_from(["", " ", "\t"]))
junk = st.one_of(st.none(), st.sampled_from(["", "n/a", "#VALUE!", "TBD", "Jan 01 2000",
                                              "Sat  Jan 01 2000", "2000-1-01", "Sat Jan 01 200"]),
                 st.text(max_size=20))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(weekday_form, iso_form, junk), min_size=1, max_size=60))
def test_parser_matches_plain_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_date_text("t")).collect()]
    assert got == [expected(t) for t in texts]
