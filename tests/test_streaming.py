"""Streaming import: copies across micro-batches, late months, restarts."""

import datetime as dt

from gridwise.operators import readings
from gridwise.plans import jobs
from gridwise.sources.store import TableStore
from gridwise.sources.tables import TABLE_SCHEMAS
from gridwise.streaming import readings_stream as st


def _lines(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["plant_readings"])


def _row(batch, row, text, value, loaded, plant=1, grid=1):
    return (plant, grid, batch, row, text, value, loaded, "upload.csv")


T1, T2, T3 = dt.datetime(2021, 1, 1), dt.datetime(2021, 1, 2), dt.datetime(2024, 6, 1)


def _land(spark, folder, name, rows):
    _lines(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_stream_matches_batch_across_restarts(spark, scratch):
    landing = f"{scratch}/landing"
    store = TableStore(spark, f"{scratch}/store")
    first = [_row(1, 1, "Fri Jan 01 2021", 10.0, T1), _row(1, 2, "junk", 1.0, T1),
             _row(2, 1, "Mon Feb 01 2021", 5.0, T2)]
    # A retried append repeats line (2, 1) in a later file; an old month arrives late.
    second = [_row(2, 1, "Mon Feb 01 2021", 5.0, T2), _row(3, 1, "Sat Jan 01 2000", 7.0, T3)]
    _land(spark, landing, "a", first)
    stream = st.read_uploads(spark, landing, pattern="*.parquet", max_files_per_trigger=1)
    st.run_import_stream(stream, store)
    totals_store = TableStore(spark, f"{scratch}/totals")
    st.run_totals_stream(st.read_uploads(spark, landing, pattern="*.parquet", max_files_per_trigger=1),
                         totals_store, "totals")
    _land(spark, landing, "b", second)
    # Restart both queries from their checkpoints.
    st.run_import_stream(st.read_uploads(spark, landing, pattern="*.parquet"), store)
    st.run_totals_stream(st.read_uploads(spark, landing, pattern="*.parquet"), totals_store, "totals")

    everything = _lines(spark, first + second)
    got = sorted(tuple(r) for r in jobs.imported_readings(store).select(
        "batch_id", "row_num", "dt", "mwh").collect())
    want = sorted(tuple(r) for r in readings.import_lines(everything).select(
        "batch_id", "row_num", "dt", "mwh").collect())
    assert got == want and len(got) == 3
    quarantined = spark.read.parquet(store.path("quarantine")).collect()
    assert [(r.batch_id, r.row_num, r.reason) for r in quarantined] == [(1, 2, "bad_date")]
    totals = sorted(tuple(r) for r in st.current_rows(totals_store, "totals", ["grid_id", "dt"])
                    .select("dt", "total_mwh", "n_lines").collect())
    assert totals == [(dt.date(2000, 1, 1), 7.0, 1), (dt.date(2021, 1, 1), 10.0, 1),
                      (dt.date(2021, 2, 1), 5.0, 1)]


def test_latest_stream_never_moves_back_in_time(spark, scratch):
    landing = f"{scratch}/landing"
    store = TableStore(spark, f"{scratch}/store")
    _land(spark, landing, "a", [_row(1, 1, "Mon Feb 01 2021", 5.0, T1)])
    st.run_update_stream(st.latest_reading_stream(st.read_uploads(spark, landing, "*.parquet")),
                         store, "latest")
    _land(spark, landing, "b", [_row(2, 1, "Fri Jan 01 2021", 9.0, T3)])
    st.run_update_stream(st.latest_reading_stream(st.read_uploads(spark, landing, "*.parquet")),
                         store, "latest")
    got = st.current_rows(store, "latest", ["plant_id"]).collect()
    assert [(r.dt, r.mwh) for r in got] == [(dt.date(2021, 2, 1), 5.0)]


def test_compaction_keeps_current_rows(spark, scratch):
    landing = f"{scratch}/landing"
    store = TableStore(spark, f"{scratch}/store")
    batches = [[_row(1, 1, "Fri Jan 01 2021", 1.0, T1)],
               [_row(2, 1, "Fri Jan 01 2021", 2.0, T2)],
               [_row(3, 1, "Mon Feb 01 2021", 4.0, T3)]]

    def run():
        st.run_totals_stream(st.read_uploads(spark, landing, "*.parquet"), store, "totals")

    def totals():
        return sorted(tuple(r) for r in st.current_rows(store, "totals", ["grid_id", "dt"])
                      .select("dt", "total_mwh", "n_lines").collect())

    _land(spark, landing, "a", batches[0])
    run()
    _land(spark, landing, "b", batches[1])
    run()
    before = totals()
    st.compact(store, "totals", ["grid_id", "dt"])
    assert totals() == before == [(dt.date(2021, 1, 1), 3.0, 2)]
    _land(spark, landing, "c", batches[2])
    run()
    assert totals() == [(dt.date(2021, 1, 1), 3.0, 2), (dt.date(2021, 2, 1), 4.0, 1)]


def test_uploads_landing_out_of_order_are_all_imported(spark, scratch):
    landing, store = f"{scratch}/landing", TableStore(spark, f"{scratch}/store")
    for name, row in (("a", _row(1, 1, "Fri Jan 01 2021", 1.0, T2)), ("b", _row(2, 1, "Fri Jan 01 2021", 2.0, T3)),
                      ("c", _row(3, 1, "junk", 4.0, T1)), ("d", _row(4, 1, "Fri Jan 01 2021", 8.0, T1))):
        _land(spark, landing, name, [row])
        st.run_import_stream(st.read_uploads(spark, landing, "*.parquet"), store)
    assert sorted(r.mwh for r in jobs.imported_readings(store).collect()) == [1.0, 2.0, 8.0]
    assert store.read(jobs.QUARANTINE).count() == 1


def test_table_may_be_a_folder_of_files(spark, scratch):
    _lines(spark, [_row(k, 1, "Fri Jan 01 2021", 1.0, T1) for k in range(3)]).repartition(3).write.parquet(
        f"{scratch}/plant_readings.parquet")
    assert st.stream_import_readings(spark, scratch).count() == 3
    assert [r.total_mwh for r in st.stream_monthly_totals(spark, scratch).collect()] == [3.0]
    assert st.stream_latest_reading(spark, scratch).count() == 1


def test_many_small_files_are_one_micro_batch(spark, scratch):
    _lines(spark, [_row(k, 1, "Fri Jan 01 2021", 1.0, T1) for k in range(70)]).repartitionByRange(70, "batch_id").write.parquet(f"{scratch}/in")
    store = TableStore(spark, f"{scratch}/store")
    st.run_totals_stream(st.read_uploads(spark, f"{scratch}/in", "*.parquet"), store, "totals")
    written = spark.read.parquet(store.path("totals"))
    assert [(r.epoch, r.total_mwh, r.n_lines) for r in written.collect()] == [(0, 70.0, 70)]
