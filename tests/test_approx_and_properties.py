"""Approximate queries against brute force, and laws of the outage analysis."""

import math

import pytest
from pyspark.sql import functions as F

from gridwise.operators.readings import reporting_plants, upload_preview
from gridwise.plans import queries as q
from gridwise.sources.tables import TABLE_SCHEMAS


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_percentiles_within_rank_tolerance(spark, folder):
    got = {r.grid_id: r for r in q.approx_generation_percentiles(spark, folder).collect()}
    values = {}
    for r in q.baseline_series(spark, folder).collect():
        values.setdefault(r.grid_id, []).append(r.total_mwh)
    assert got.keys() == values.keys()
    for grid, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[grid].n == n
        for p, col in ((0.5, "p50_mwh"), (0.9, "p90_mwh")):
            exact = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[grid][col]]
            assert ranks and min(abs(k - exact) for k in ranks) <= 0.01 * n + 1e-9


def test_reporting_plants_within_five_percent(spark, folder):
    got = {(r.grid_id, r.dt): r.n_plants for r in q.approx_reporting_plants(spark, folder).collect()}
    exact_df = (q.stack_plants(spark, folder)
                .groupBy("grid_id", F.trunc("dt", "month").alias("dt"))
                .agg(F.countDistinct("plant_id").alias("n")))
    exact = {(r.grid_id, r.dt): r.n for r in exact_df.collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_stack_and_history_row_counts(spark, folder):
    h = q.baseline_series(spark, folder).count()
    f = q.forecast_series(spark, folder).count()
    assert q.history_with_forecast(spark, folder).count() == h + f


def test_reporting_plants_at_the_ends_of_years(spark):
    texts = ["1999-12-31", "2000-01-01", "2004-12-01", "2005-01-31", "2004-12-30", "junk"]
    rows = [(plant, 1, plant, k, text, 1.0, None, "made-up.csv") for plant in (1, 2) for k, text in enumerate(texts) if plant == 1 or k < 2]
    lines = spark.createDataFrame(rows + rows[:1], TABLE_SCHEMAS["plant_readings"])
    got = {str(r.dt): r.n_plants for r in reporting_plants(lines).collect()}
    assert got == {"1999-12-01": 2, "2000-01-01": 2, "2004-12-01": 1, "2005-01-01": 1}


def test_preview_counts_every_line_of_long_uploads_once(spark):
    rows = [(1, 1, batch, k, "2020-01-01", 1.0, None, "made-up.csv") for batch, n in ((1, 3), (2, 130)) for k in range(1, n + 1)]
    got = upload_preview(spark.createDataFrame(rows + rows[:70], TABLE_SCHEMAS["plant_readings"])).collect()
    assert sorted((r.batch_id, r.row_num, r.row_count) for r in got) == [(1, k, 3) for k in (1, 2, 3)] + [(2, k, 130) for k in range(1, 6)]
