"""Hourly grid output while meter files stream in: revisions, restarts, replays."""

import datetime as dt
import itertools

from gridwise.sources.store import TableStore
from gridwise.sources.tables import TABLE_SCHEMAS
from gridwise.streaming import meter_stream as ms
from gridwise.streaming import readings_stream as st

H1, H2 = dt.datetime(2024, 3, 1, 5), dt.datetime(2024, 3, 2, 0)
NAN = float("nan")
PLANTS = [(1, 10), (2, 10), (3, 20)]


def _received(day):
    return dt.datetime(2024, 3, day)


# Made up: (plant, hour, value, received). Plant 9 is not in the plants table.
FILES = [
    [(1, H1, 5.0, _received(3)), (2, H1, 2.0, _received(3)), (3, H1, 4.0, _received(3)), (9, H1, 1.0, _received(3))],
    [(1, H1, 7.0, _received(5)), (1, H1, 5.0, _received(3)), (3, H2, -1.0, _received(4))],
    [(1, H1, 6.0, _received(4)), (3, H1, None, _received(6)), (2, H2, NAN, _received(4))],
]
EXPECTED = [(10, H1, 9.0, 2), (20, H2, -1.0, 1)]


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS["hourly_output"]).coalesce(1).write.parquet(f"{folder}/{name}")


def _run(spark, folder, store, files=1):
    plants = spark.createDataFrame(PLANTS, "plant_id bigint, grid_id bigint")
    ms.run_grid_output_stream(st.read_uploads(spark, folder, "*.parquet", files, "hourly_output"), plants, store)


def _totals(store):
    return sorted(tuple(row) for row in ms.grid_output(store).collect())


def test_order_and_split_of_files_do_not_matter(spark, scratch):
    for k, order in enumerate(itertools.permutations(range(3))):
        folder, store = f"{scratch}/{k}", TableStore(spark, f"{scratch}/store{k}")
        for place, number in enumerate(order):
            _land(spark, folder, f"{place}", FILES[number])
            if k % 2:
                # A stop and a restart after every file.
                _run(spark, folder, store)
        _run(spark, folder, store, files=1 + k % 3)
        assert _totals(store) == EXPECTED


def test_revision_takes_back_the_only_reading_of_an_hour(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    _land(spark, f"{scratch}/in", "a", [(3, H1, 4.0, _received(3))])
    _run(spark, f"{scratch}/in", store)
    assert _totals(store) == [(20, H1, 4.0, 1)]
    _land(spark, f"{scratch}/in", "b", [(3, H1, None, _received(4))])
    _run(spark, f"{scratch}/in", store)
    assert _totals(store) == []


def test_replayed_batch_changes_nothing(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    _land(spark, f"{scratch}/in", "a", FILES[0])
    _run(spark, f"{scratch}/in", store)
    before = _totals(store)
    # A new checkpoint starts again with batch 0, as a stop before its commit does.
    plants = spark.createDataFrame(PLANTS, "plant_id bigint, grid_id bigint")
    readings = st.read_uploads(spark, f"{scratch}/in", "*.parquet", table="hourly_output")
    ms.run_grid_output_stream(readings, plants, store, f"{scratch}/again")
    assert _totals(store) == before
    assert spark.read.parquet(store.path(ms.READINGS)).count() == len(FILES[0])


def test_only_dates_of_the_batch_are_read(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    days = [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    rows = spark.createDataFrame([(1, days[0]), (2, days[1])], "k bigint, day date")
    st.add_batch(rows, store, "rows", "day", 0, ("k",))
    stored = st.add_batch(rows.where("k = 2"), store, "rows", "day", 1, ("k",))
    assert sorted((r.k, r.day, r.epoch) for r in stored.collect()) == [(2, days[1], 0), (2, days[1], 1)]
    assert all("day=2024-03-02" in name for name in stored.inputFiles())


def test_no_readings_give_no_totals(spark, scratch):
    _land(spark, f"{scratch}/in", "a", [])
    store = TableStore(spark, f"{scratch}/store")
    _run(spark, f"{scratch}/in", store)
    assert _totals(store) == []
