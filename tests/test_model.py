"""The forest: determinism, save and reload, range of predictions, horizons."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridwise.operators import forecast, generation, model
from gridwise.sources.tables import load_table


@pytest.fixture(scope="module")
def history(spark, data_root):
    return generation.baseline_series(load_table(spark, f"{data_root}/sf0.001", "baseline_totals"))


@pytest.fixture(scope="module")
def fitted(history):
    return model.fit_forecaster(history, num_trees=8, max_depth=6)


def _scores(forecaster, dates):
    return sorted((r.grid_id, r.dt, r.predicted_mwh)
                  for r in model.score_future(dates, forecaster).collect())


def test_refit_gives_same_model(history, fitted):
    again = model.fit_forecaster(history, num_trees=8, max_depth=6)
    dates = forecast.future_dates(history)
    assert _scores(fitted, dates) == _scores(again, dates)


def test_refit_does_not_depend_on_how_the_history_is_split(history, fitted):
    dates = forecast.future_dates(history)
    for parts in (1, 7):
        again = model.fit_forecaster(history.repartition(parts), num_trees=8, max_depth=6)
        assert _scores(fitted, dates) == _scores(again, dates)


def test_reloaded_model_scores_the_same(spark, history, fitted, scratch):
    fitted.save(f"{scratch}/model")
    loaded = model.Forecaster.load(spark, f"{scratch}/model")
    dates = forecast.future_dates(history)
    assert _scores(fitted, dates) == _scores(loaded, dates)


def test_future_has_24_months_per_grid_within_training_range(history, fitted):
    lo, hi = history.agg(F.min("total_mwh"), F.max("total_mwh")).first()
    dates = forecast.future_dates(history)
    out = model.score_future(dates, fitted)
    per_grid = {r.grid_id: r[1] for r in out.groupBy("grid_id").count().collect()}
    assert set(per_grid.values()) == {24}
    assert per_grid.keys() == {r.grid_id for r in history.select("grid_id").distinct().collect()}
    vals = [r.predicted_mwh for r in out.collect()]
    assert all(v is not None and lo <= v <= hi for v in vals)


def test_future_dates_follow_last_month(spark):
    s = spark.createDataFrame([(1, dt.date(2025, 11, 17), None)],
                              "grid_id bigint, dt date, total_mwh double")
    rows = forecast.future_dates(s).orderBy("dt").collect()
    assert rows[0].dt == dt.date(2025, 12, 1) and rows[-1].dt == dt.date(2027, 11, 1)
    assert {r.day for r in rows} == {1}


def test_score_history_keeps_null_targets_and_struct(spark, history, fitted):
    series = spark.createDataFrame(
        [(1, dt.date(2000 + m // 12, m % 12 + 1, 1), None if m == 13 else float(m))
         for m in range(15)], "grid_id bigint, dt date, total_mwh double")
    out = model.score_history(forecast.build_features(series), fitted).orderBy("dt").collect()
    assert len(out) == 3 and out[1].actual_mwh is None
    assert all(r.prediction.output_feature_0 == r.predicted_mwh for r in out)


def test_training_fit_reports_rows_per_grid(history, fitted):
    got = {r.grid_id: (r.n_train, r.train_mae) for r in model.training_fit(history, fitted).collect()}
    counts = {r.grid_id: r[1] for r in history.groupBy("grid_id").count().collect()}
    assert {g: n for g, (n, _) in got.items()} == counts
    assert all(mae >= 0 for _, mae in got.values())


def test_backtest_skips_years_without_earlier_history(spark):
    rows = [(1, dt.date(2022, m, 1), 100.0 + m) for m in range(1, 13)] + \
           [(1, dt.date(2023, m, 1), 110.0 + m) for m in range(1, 13)]
    h = spark.createDataFrame(rows, "grid_id bigint, dt date, total_mwh double")
    got = model.forecast_backtest(h, years=[2021, 2022, 2023]).collect()
    assert sorted(r.cutoff_year for r in got) == [2023]
    assert got[0].n_scored == 12 and got[0].mae >= 0
