"""Small tables with results worked out by hand, for queries that mostly count, match and join.

All rows, names and secrets are made up for the tests.
"""

import datetime as dt

import pytest

from gridwise.operators import access, generation, readings
from gridwise.plans import queries as q
from gridwise.sources.tables import TABLE_SCHEMAS

D, MAY, JUNE = dt.date, dt.datetime(2021, 5, 1), dt.datetime(2021, 6, 1)
NAN = float("nan")
#: SHA-256 of "abc".
ABC = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"

PLANTS = [(1, 1, " North ", 60.0, 1.0, 2.0, None), (2, 1, "South", 30.0, None, None, None),
          (3, 1, "West", 10.0, 3.0, 3.0, None), (4, 2, "Alone", 50.0, 4.0, 4.0, None)]
READINGS = [
    (1, 1, 10, 1, "Fri Jan 01 2021", 5.0, MAY, "a.csv"), (1, 1, 10, 1, "Fri Jan 01 2021", 5.0, MAY, "a.csv"),
    (1, 1, 10, 2, "2021-02-01", -1.0, MAY, "a.csv"), (1, 1, 10, 3, "soon", 7.0, MAY, "a.csv"),
    (1, 1, 11, 1, "2021-01-09", 6.0, JUNE, "b.csv"), (1, 1, 11, 2, "2020-12-01", None, JUNE, "b.csv"),
    (2, 1, 12, 6, "2021-03-01", NAN, JUNE, "c.csv"), (4, 2, 13, 1, "2020-03-01", 8.0, JUNE, "d.csv"),
]


@pytest.fixture(scope="module")
def tables(spark):
    rows = {
        "plants": PLANTS, "plant_readings": READINGS,
        # Outage 5 lists a plant twice and one that its grid does not have; 6 takes a grid's only plant.
        "outage_sets": [(5, 1, 1, "x"), (5, 1, 1, "x"), (5, 1, 4, "x"), (6, 2, 4, "y")],
        "user_registry": [("ann", ABC, "admin"), ("bob", ABC, "guest")],
        "access_requests": [(1, " ann\t", "abc", MAY), (2, "Ann", "abc", MAY), (3, "bob", "abc ", MAY), (4, "bob", None, MAY),
                            (5, "", "abc", MAY), (6, "eve", "abc", MAY), (7, "bob", "abc", MAY)],
    }
    return {name: spark.createDataFrame(x, TABLE_SCHEMAS[name]) for name, x in rows.items()}


def _rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=str)


def test_only_the_right_name_with_the_right_secret_matches(tables):
    assert _rows(access.match_digests(tables["access_requests"], tables["user_registry"])) == [
        (1, "ann", "admin"), (7, "bob", "guest")]


def test_snapshot_has_every_plant_once(spark, tables, scratch):
    for name in ("plants", "plant_readings"):
        tables[name].write.parquet(f"{scratch}/{name}.parquet")
    assert _rows(q.plant_snapshot(spark, scratch), "plant_id", "plant_name", "latest_mwh", "latest_dt") == [
        (1, "North", -1.0, D(2021, 2, 1)), (2, "South", 0.0, None), (3, "West", 0.0, None), (4, "Alone", 8.0, D(2020, 3, 1))]


def test_headline_figures(spark):
    history = spark.createDataFrame([(1, D(2020, 1, 1), 2.0), (1, D(2020, 2, 1), 7.0), (2, D(2020, 1, 1), 0.0)],
                                    "grid_id bigint, dt date, total_mwh double")
    assert _rows(generation.generation_summary(history)) == [(1, 2, 2.0, 7.0, 4.5), (2, 1, 0.0, 0.0, 0.0)]


def test_months_of_two_uploads_are_listed(tables):
    assert _rows(readings.reimported_months(tables["plant_readings"])) == [(1, 1, D(2021, 1, 1), 2, 2, MAY, JUNE)]


def test_preview_shows_first_lines_as_received(tables):
    got = readings.upload_preview(tables["plant_readings"], n=2)
    assert _rows(got, "batch_id", "row_num", "date_text", "row_count") == [
        (10, 1, "Fri Jan 01 2021", 3), (10, 2, "2021-02-01", 3), (11, 1, "2021-01-09", 2), (11, 2, "2020-12-01", 2),
        (13, 1, "2020-03-01", 1)]


def test_defects_are_counted_once_a_line(tables):
    # rows, lines, repeated, bad date, null, NaN, negative, uploads
    assert _rows(readings.reading_quality_profile(tables["plant_readings"])) == [
        (1, 7, 6, 1, 1, 1, 1, 1, 3), (2, 1, 1, 0, 0, 0, 0, 0, 1)]


def test_yearly_totals_of_plants(tables):
    assert _rows(readings.plant_yearly_totals(tables["plant_readings"])) == [(1, 1, 2021, 10.0, 2), (2, 4, 2020, 8.0, 1)]
