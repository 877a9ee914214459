"""CSV uploads: columns bound by name, bad files rejected, good lines imported once.  All uploads are made up."""

import datetime as dt
import os

import pytest

from gridwise.plans import jobs
from gridwise.sources.store import TableStore
from gridwise.sources.tables import TABLE_SCHEMAS


@pytest.fixture()
def folder(scratch):
    files = {
        "plant_id=1/a.csv": "﻿DATE,Net Generation (MWh)\r\nMon Jan 01 2001,10.5\r\n\r\nThu Feb 01 2001,n/a\r\n",
        "plant_id=2/b.csv": 'note,Net Generation (MWh),DATE\n"x, ""y""\nDATE, z",7, 2001-03-01\t\nz,8,Fri Feb 30 2001\nz,NaN,2001-04-01\n',
        "plant_id=2/c.csv": "DATE,Output\nMon Jan 01 2001,1\n",
        "plant_id=3/d.csv": "DATE,Net Generation (MWh)\n",
        "plant_id=4/e.csv": "DATE,Net Generation (MWh)\n,\n" + "".join(f"2001-01-01,{k}\n" for k in range(5000)),
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/up/{name}"), exist_ok=True)
        with open(f"{scratch}/up/{name}", "w", newline="") as f:
            f.write(text)
    return f"{scratch}/up"


def _plants(spark):
    return spark.createDataFrame([(1, 70), (2, 70), (4, 80)], "plant_id long, grid_id long")


def test_import_reports_each_file_and_appends_once(spark, folder, scratch):
    store = TableStore(spark, f"{scratch}/store")
    want = {"a.csv": (1, "imported", 2, 2, 0, 10.5), "b.csv": (2, "imported", 3, 2, 1, 7.0), "c.csv": (2, "rejected", 1, 0, 1, None),
            "d.csv": (3, "empty", 0, 0, 0, None), "e.csv": (4, "imported", 5001, 5000, 1, 12497500.0)}
    for _ in range(2):
        report = jobs.import_csv_uploads(folder, _plants(spark), store).collect()
        assert {r.source_file.rsplit("/", 1)[1]: tuple(r)[1:] for r in report} == want
        assert store.read(jobs.READINGS).count() == 5004
        assert sorted((r.plant_id, r.date_text or "", r.reason) for r in store.read(jobs.QUARANTINE).collect()) == [
            (2, "Fri Feb 30 2001", "bad_date"), (4, "", "missing_date")]
    lines = jobs.imported_readings(store).where("plant_id < 3").collect()
    assert sorted((r.grid_id, r.plant_id, r.row_num, r.dt, r.mwh) for r in lines if r.mwh) == [
        (70, 1, 1, dt.date(2001, 1, 1), 10.5), (70, 2, 1, dt.date(2001, 3, 1), 7.0)]


def test_tables_without_a_required_column_are_rejected(spark, scratch):
    lines = spark.createDataFrame([], TABLE_SCHEMAS["plant_readings"]).drop("date_text")
    with pytest.raises(ValueError, match="date_text"):
        jobs.import_readings(lines, TableStore(spark, scratch))


def test_rescoring_leaves_the_saved_model_alone(spark, scratch):
    def lines(grid, year, value):
        return [(grid * 10, grid, grid, k, f"{2015 + k // 12}-{k % 12 + 1:02}-01", value + k % 12,
                 dt.datetime(year, 1, 1), "f.csv") for k in range(48)]

    def files():
        return {p: os.path.getmtime(f"{d}/{p}") for d, _, names in os.walk(f"{scratch}/{jobs.MODEL}") for p in names}

    store = TableStore(spark, scratch)
    old = spark.createDataFrame(lines(1, 2019, 100.0) + lines(2, 2019, 900.0), TABLE_SCHEMAS["plant_readings"])
    jobs.import_and_refresh(old, store)
    before, results = files(), []
    for value in (5000.0, 5000.0, -7.0):
        new = spark.createDataFrame(lines(3, 2020, value), TABLE_SCHEMAS["plant_readings"])
        results.append(sorted(map(tuple, jobs.import_and_rescore(new, store).collect())))
    assert results[0] == results[1] == results[2] and files() == before
    assert len(results[0]) == 3 * 24 and all(100 <= r[2] <= 911 for r in results[0])
    assert jobs.imported_readings(store).count() == 3 * 48
