"""Forecast ranges hold the actual totals they promise; a model is only replaced by a better one."""

from pyspark.sql import functions as F

from gridwise.operators import generation, model
from gridwise.operators.forecast import future_dates
from gridwise.plans import jobs
from gridwise.plans import queries as q
from gridwise.sources.store import TableStore
from gridwise.sources.tables import load_table


def test_ranges_hold_nine_of_ten_totals(spark, data_root):
    rows = q.forecast_ranges(spark, f"{data_root}/sf0.1").collect()
    assert all(r.low_mwh <= r.predicted_mwh <= r.high_mwh for r in rows)
    series = generation.parsed_totals(load_table(spark, f"{data_root}/sf0.1", "baseline_totals"))
    ahead = {(r.grid_id, r.dt) for r in future_dates(series).collect()}
    assert {(r.grid_id, r.dt) for r in rows if r.run == "forecast"} == ahead
    means = {r[0]: r[1] for r in series.where("not isnan(total_mwh)").groupBy("grid_id").agg(F.avg("total_mwh")).collect()}
    small = set(sorted(means, key=means.get)[:len(means) // 2])
    check = [r for r in rows if r.run == "check" and r.actual_mwh is not None]
    for part, low, high in ((check, 0.85, 0.95), ([r for r in check if r.grid_id in small], 0.80, 0.98)):
        assert len(part) >= 400 and low <= sum(r.low_mwh <= r.actual_mwh <= r.high_mwh for r in part) / len(part) <= high


def test_only_a_better_model_is_promoted(spark, data_root, scratch):
    totals = load_table(spark, f"{data_root}/sf0.01", "baseline_totals")
    history, series = generation.baseline_series(totals), generation.parsed_totals(totals)
    store = TableStore(spark, scratch)
    model.fit_forecaster(history.where("dt < '2005-01-01'")).save(store.path(jobs.MODEL))
    for expected in (True, False):  # the second candidate equals the model then in use
        rows = jobs.promote_forecaster(history, series, 2025, store).collect()
        assert {r.promoted for r in rows} == {expected} and len(rows) == history.where("year(dt) = 2025").select("grid_id").distinct().count()
        assert (sum(r.n_scored * r.mae_candidate for r in rows) < sum(r.n_scored * r.mae_current for r in rows)) == expected
    used = model.score_future(future_dates(series), model.Forecaster.load(spark, store.path(jobs.MODEL)))
    assert sorted(map(tuple, store.read(jobs.FORECAST).collect())) == sorted(map(tuple, used.collect()))
