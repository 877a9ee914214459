"""Table store writes are rerunnable; CSV exports read back exactly."""

import datetime as dt
import os
import pathlib

from pyspark.sql import functions as F

from gridwise.operators import generation
from gridwise.operators import readings as rd
from gridwise.plans import jobs
from gridwise.sources.store import TableStore, with_load_month
from gridwise.sources.tables import TABLE_SCHEMAS, load_table


def test_append_new_skips_present_keys(spark, scratch):
    store = TableStore(spark, f"{scratch}/s")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    store.append_new(df, "t", ["k"])
    store.append_new(df, "t", ["k"])  # a rerun appends nothing
    more = spark.createDataFrame([(2, "b"), (3, "c")], "k bigint, v string")
    store.append_new(more, "t", ["k"])
    assert sorted(r.k for r in store.read("t").collect()) == [1, 2, 3]


def test_replace_publishes_new_snapshot_from_old(spark, scratch):
    store = TableStore(spark, f"{scratch}/s")
    store.replace(spark.createDataFrame([(1,)], "k bigint"), "t")
    store.replace(store.read("t").selectExpr("k + 1 as k"), "t")
    assert [r.k for r in store.read("t").collect()] == [2]


def test_import_is_rerunnable(spark, scratch):
    store = TableStore(spark, f"{scratch}/s")
    t = dt.datetime(2021, 3, 4, 5, 6, 7)
    rows = [(1, 1, 9, 1, "Fri Jan 01 2021", 1.0, t, "f.csv"),
            (1, 1, 9, 1, "Fri Jan 01 2021", 1.0, t, "f.csv"),
            (1, 1, 9, 2, "n/a", 2.0, t, "f.csv")]
    uploads = spark.createDataFrame(rows, TABLE_SCHEMAS["plant_readings"])
    jobs.import_readings(uploads, store)
    report = jobs.import_readings(uploads, store).collect()
    assert [(r.batch_id, r.accepted, r.rejected) for r in report] == [(9, 1, 1)]
    assert store.read(jobs.READINGS).count() == 1
    assert [r.load_month for r in store.read(jobs.READINGS).collect()] == ["2021-03"]
    assert with_load_month(uploads).first().load_month == "2021-03"


def test_csv_export_round_trip(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    history = generation.baseline_series(load_table(spark, folder, "baseline_totals"))
    fc = load_table(spark, folder, "forecast_points").withColumnRenamed("pred_mean", "predicted_mwh")
    store = TableStore(spark, f"{scratch}/s")
    back = jobs.csv_export(history, fc, store)
    assert back.count() == history.count() + fc.count()
    h = store.read_csv("history_csv", "grid_id bigint, dt date, total_mwh double")
    assert sorted(map(tuple, h.collect())) == sorted(map(tuple, history.collect()))
    f = store.read_csv("forecast_csv", "grid_id bigint, dt date, predicted_mwh double")
    assert sorted(map(tuple, f.collect()), key=str) == sorted(map(tuple, fc.collect()), key=str)


def test_incremental_refresh_rewrites_only_touched_months(spark, scratch):
    store = TableStore(spark, f"{scratch}/s")
    old, new = dt.datetime(2019, 6, 1), dt.datetime(2020, 2, 1)
    rows = [(1, 1, 1, 1, "Fri Jan 01 2016", 10.0, old, "a.csv"),
            (1, 1, 1, 2, "Mon Feb 01 2016", 20.0, old, "a.csv"),
            (2, 9, 1, 3, "Mon Feb 01 2016", 7.0, old, "a.csv"),
            (1, 1, 2, 1, "2016-02-01", 5.0, new, "b.csv")]
    lines = spark.createDataFrame(rows, TABLE_SCHEMAS["plant_readings"])
    cutoff = "2020-01-01 00:00:00"
    jobs.write_baseline(rd.rollup_baseline(lines.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp"))), store)
    files = _files(store.path(jobs.BASELINE))
    changed = jobs.incremental_baseline_refresh(lines, store, cutoff).collect()
    assert [(r.dt, r.total_mwh, r.previous_mwh, r.new_lines) for r in changed] == [
        (dt.date(2016, 2, 1), 25.0, 20.0, 1)]
    table = sorted(map(tuple, jobs.baseline_totals(store).collect()))
    assert table == [(1, dt.date(2016, 1, 1), 10.0, 1), (1, dt.date(2016, 2, 1), 25.0, 2), (9, dt.date(2016, 2, 1), 7.0, 1)]
    assert table == sorted(map(tuple, rd.rollup_baseline(lines).select("grid_id", "dt", "total_mwh", "n_lines").collect()))
    # Files of the month that no new line touches are the same ones as before.
    stayed = files & _files(store.path(jobs.BASELINE))
    assert stayed and {path.split("/")[-2] for path in stayed} == {"dt=2016-01-01"}


def test_merge_uploads_in_parts_and_any_order(spark, scratch):
    def line(plant, text, value, batch, row, loaded):
        return (plant, 1, batch, row, text, value, loaded, "f.csv")

    t0, t1, t2 = (dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1))
    parts = [
        [line(1, "Fri Jan 01 2016", 1.0, 1, 1, t0), line(2, "Fri Jan 01 2016", 2.0, 1, 2, t0),
         line(1, "Tue Mar 01 2005", 9.0, 1, 3, t0)],
        [line(1, "2016-01-20", None, 2, 1, t1)],                     # later load wins, even NULL
        [line(2, "Fri Jan 01 2016", 3.0, 3, 1, t2), line(2, "junk", 4.0, 3, 2, t2)],
    ]
    frames = [spark.createDataFrame(p, TABLE_SCHEMAS["plant_readings"]) for p in parts]
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])

    def table(store):
        return sorted((r.plant_id, r.dt, r.mwh, r.batch_id) for r in store.read(jobs.CURRENT)
                      .collect())

    one_go = TableStore(spark, f"{scratch}/one")
    jobs.merge_uploads(everything, one_go)
    forward, backward = TableStore(spark, f"{scratch}/fw"), TableStore(spark, f"{scratch}/bw")
    for f in frames:
        jobs.merge_uploads(f, forward)
    for f in reversed(frames):
        jobs.merge_uploads(f, backward)
    jobs.merge_uploads(frames[1], backward)  # a rerun changes nothing
    want = [(1, dt.date(2005, 3, 1), 9.0, 1), (1, dt.date(2016, 1, 1), None, 2),
            (2, dt.date(2016, 1, 1), 3.0, 3)]
    assert table(one_go) == table(forward) == table(backward) == want


def test_jobs_rerun_after_a_stopped_first_write(spark, scratch):
    """A stopped first write leaves a folder that holds only a temporary one."""
    store = TableStore(spark, f"{scratch}/stopped")
    for name in (jobs.READINGS, jobs.QUARANTINE, jobs.CURRENT, jobs.BASELINE):
        os.makedirs(f"{store.path(name)}/_temporary/0")
    bad = _uploads(spark, [(1, 1, "no date", 1.0)])
    jobs.import_readings(bad, store)
    assert jobs.imported_readings(store).count() == 0
    assert jobs.merge_uploads(bad, store).count() == 0
    good = _uploads(spark, [(2, 1, "Fri Jan 01 2021", 5.0)])
    for _ in range(2):
        jobs.import_readings(good, store)
        assert [r.mwh for r in jobs.imported_readings(store).collect()] == [5.0]
        assert [r.mwh for r in jobs.merge_uploads(good, store).collect()] == [5.0]
        assert [r.total_mwh for r in jobs.rebuild_baseline(store).collect()] == [5.0]
    assert jobs.incremental_baseline_refresh(good, store, "2000-01-01 00:00:00Z").count() == 1


def _files(folder):
    return {str(path) for path in pathlib.Path(folder).glob("*/part-*")}


def _uploads(spark, rows):
    loaded = dt.datetime(2021, 2, 1)
    return spark.createDataFrame([(1, 1, b, r, text, value, loaded, "made-up.csv") for b, r, text, value in rows],
                                 TABLE_SCHEMAS["plant_readings"])


def test_import_keeps_date_texts_of_unreadable_dates_only(spark, scratch):
    """The lines are made up; one date does not exist."""
    store = TableStore(spark, scratch)
    when = dt.datetime(2024, 3, 1)
    rows = [(7, 1, 5, 1, "2024-01-01", 2.5, when, "a.csv"), (7, 1, 5, 1, "2024-01-01", 2.5, when, "a.csv"),
            (7, 1, 5, 2, "2024-02-31", 3.5, when, "a.csv"), (7, 1, 5, 3, "2024-02-01", float("nan"), when, "a.csv")]
    jobs.import_readings(spark.createDataFrame(rows, TABLE_SCHEMAS["plant_readings"]), store)
    kept = store.read(jobs.INCOMING).select("row_num", "date_text").collect()
    assert sorted(map(tuple, kept)) == [(1, None), (2, "2024-02-31"), (3, None)]
    assert sorted((r.row_num, r.mwh) for r in jobs.imported_readings(store).collect()) == [(1, 2.5), (3, None)]
    assert [(r.row_num, r.date_text, r.reason) for r in store.read(jobs.QUARANTINE).collect()] == [(2, "2024-02-31", "bad_date")]
