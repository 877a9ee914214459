"""Date text parsing: weekday form, ISO form, case, white space, bad days."""

import datetime as dt

from gridwise.functions.dates import month_abbrev, parse_date_text


def _parse(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(parse_date_text("t")).collect()]


def test_weekday_form_any_case_and_padding(spark):
    got = _parse(spark, ["Mon Jan 01 2001", "MON JAN 1 2001", "\tmon jan 01 2001",
                         "  Mon Jan 01 2001 ", "Fri Jan 01 2001"])
    assert got == [dt.date(2001, 1, 1)] * 5  # a wrong weekday still parses


def test_iso_form(spark):
    assert _parse(spark, ["2000-02-29", " 2016-10-01\t"]) == [dt.date(2000, 2, 29),
                                                              dt.date(2016, 10, 1)]


def test_impossible_and_junk_give_null(spark):
    got = _parse(spark, ["Fri Feb 30 2001", "2001-02-29", "n/a", "", "#VALUE!", "TBD", None,
                         "2000-1-01", "Sat Jan 01 200", "Jan 01 2000", "Sat  Jan 01 2000"])
    assert got == [None] * 11


def test_mid_month_day_is_kept(spark):
    assert _parse(spark, ["Tue Jan 15 2002"]) == [dt.date(2002, 1, 15)]


def test_month_abbrev(spark):
    df = spark.range(1, 13).selectExpr("cast(id as int) as m")
    assert [r[0] for r in df.select(month_abbrev("m")).collect()] == [
        "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
