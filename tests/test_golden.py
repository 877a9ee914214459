"""Hand-worked cases for the semantics that are easy to get wrong.

All rows here are built by the tests; names and numbers are made up.
"""

import datetime as dt

import pytest

from gridwise.operators import disruption, forecast, generation, readings
from gridwise.sources.tables import TABLE_SCHEMAS

D = dt.date
TS = dt.datetime(2021, 1, 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[name])


def reading(plant, text, value, batch=1, row=1, grid=1, loaded=TS):
    return (plant, grid, batch, row, text, value, loaded, "upload.csv")


def test_latest_reading_skips_nulls_and_breaks_ties_by_value(spark):
    rows = [reading(1, "Fri Jan 01 2021", 10.0, row=1), reading(1, "Mon Feb 01 2021", 20.0, row=2),
            reading(1, "Mon Mar 01 2021", None, row=3), reading(2, "Fri Jan 01 2021", None, row=4),
            reading(3, "Fri Jan 01 2021", 5.0, row=5), reading(3, "2021-01-01", 7.0, row=6),
            reading(3, "Fri Jan 01 2021", float("nan"), row=7)]
    got = {r.plant_id: (r.dt, r.mwh) for r in
           readings.latest_reading(table(spark, "plant_readings", rows)).collect()}
    assert got == {1: (D(2021, 2, 1), 20.0), 3: (D(2021, 1, 1), 7.0)}


def _history(spark, rows):
    return spark.createDataFrame(rows, "grid_id bigint, dt date, total_mwh double")


def test_partial_last_year_growth(spark):
    h = _history(spark, [(1, D(2020, 1, 1), 100.0), (1, D(2020, 2, 1), 100.0),
                         (1, D(2021, 1, 1), 150.0)])
    got = generation.yoy_growth(generation.yearly_totals(h)).collect()
    assert [(r.last_year, r.growth_pct) for r in got] == [(2021, -25.0)]


def test_empty_previous_year_is_zero_and_growth_null(spark):
    h = _history(spark, [(1, D(2019, 1, 1), 100.0), (1, D(2021, 1, 1), 150.0)])
    yearly = generation.yearly_totals(h)
    assert sorted((r.year, r.total_mwh) for r in yearly.collect()) == [
        (2019, 100.0), (2020, 0.0), (2021, 150.0)]
    assert [r.growth_pct for r in generation.yoy_growth(yearly).collect()] == [None]


def test_single_year_has_no_growth_row(spark):
    h = _history(spark, [(1, D(2019, 1, 1), 100.0)])
    assert generation.yoy_growth(generation.yearly_totals(h)).count() == 0
    report = generation.generation_report(h).collect()
    assert report[0].growth_pct is None and report[0].peak_month == "Jan"


def test_peak_month_tie_goes_to_earliest(spark):
    h = _history(spark, [(1, D(2020, 1, 1), 10.0), (1, D(2021, 1, 1), 30.0),
                         (1, D(2020, 3, 1), 20.0)])
    got = generation.peak_month(generation.monthly_profile(h)).collect()
    assert [(r.month, r.month_name, r.avg_mwh) for r in got] == [(1, "Jan", 20.0)]


def test_pivot_averages_duplicates_and_keeps_missing_null(spark):
    plants = table(spark, "plants", [(1, 1, "A", 10.0, None, None, D(2000, 1, 1)),
                                     (2, 1, "B", 10.0, None, None, D(2000, 1, 1))])
    rows = [reading(1, "Fri Jan 01 2021", 10.0, row=1), reading(1, "Fri Jan 01 2021", 30.0, row=2),
            reading(2, "Mon Feb 01 2021", 5.0, row=3),
            reading(2, "Mon Feb 01 2021", 5.0, row=3)]  # a retried copy counts once
    got = {r.dt: (r.p1, r.p2, r.p3) for r in
           readings.plant_pivot(table(spark, "plant_readings", rows), plants).collect()}
    assert got == {D(2021, 1, 1): (20.0, None, None), D(2021, 2, 1): (None, 5.0, None)}


def test_lags_count_rows_not_months(spark):
    s = _history(spark, [(1, D(2021, 1, 1), 1.0), (1, D(2021, 2, 1), None),
                         (1, D(2021, 4, 1), 4.0), (1, D(2021, 5, 1), 5.0)])
    got = forecast.build_features(s).orderBy("dt").collect()
    assert [r.lag_1 for r in got] == [None, 1.0, None, 4.0]
    assert [r.lag_2 for r in got] == [None, None, 1.0, None]


def test_metrics_skip_missing_values_per_sum(spark):
    scored = spark.createDataFrame(
        [(1, D(2021, m, 1), a, None if p is None else f'{{"output_feature_0": {p}}}')
         for m, (a, p) in enumerate([(10.0, 12.0), (20.0, 18.0), (30.0, None), (None, 5.0)], 1)],
        TABLE_SCHEMAS["scored_history"])
    points = spark.createDataFrame([], TABLE_SCHEMAS["forecast_points"])
    r = forecast.model_metrics(scored, points).collect()[0]
    assert r.n_both == 2 and r.mae == pytest.approx(2.0) and r.r2 == pytest.approx(0.96)
    assert r.horizon_months == 0


def _grid(spark):
    caps = [400.0, 300.0, 200.0, 250.0, 150.0, 200.0]
    return table(spark, "plants", [(i + 1, 1, f"P{i + 1}", c, float(i), float(i), D(2000, 1, 1))
                                   for i, c in enumerate(caps)])


def _scen(spark, pairs):
    return spark.createDataFrame(pairs, TABLE_SCHEMAS["scenarios"])


def _outages(spark, plant_ids, outage_id=7):
    return spark.createDataFrame([(outage_id, 1, p, "case") for p in plant_ids],
                                 TABLE_SCHEMAS["outage_sets"])


def _events(spark):
    rows = [(1, 1, D(2020, 1, 1), "Flood", 100.0, 80.0, 0.2, None),
            (2, 1, D(2020, 1, 1), "flood ", 100.0, 60.0, 0.4, None),
            (3, 1, D(2020, 2, 1), "Fire", 100.0, 90.0, 0.1, None),
            (4, 1, D(2020, 3, 1), None, 100.0, 50.0, 0.5, None),
            (5, 1, D(2020, 4, 1), "Fire", 100.0, 100.0, 0.0, None),
            (6, 1, D(2020, 5, 1), "Fire", 100.0, 100.0, None, None),
            (7, 1, D(2020, 6, 1), "Fire", 100.0, 101.0, -0.01, None)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["disruption_results"])


def test_incident_impact(spark):
    got = disruption.incident_impact(_events(spark)).orderBy("total_deviation_mwh").collect()
    assert [(r.incident_type, r.avg_disruption, r.total_deviation_mwh, r.event_count)
            for r in got] == [("fire", pytest.approx(0.1), 10.0, 1),
                              ("flood", pytest.approx(0.3), 60.0, 1)]


def test_windows_keep_overlaps(spark):
    got = disruption.disruption_windows(_events(spark)).orderBy("dt").collect()
    assert [(r.window_start, r.window_end) for r in got] == [
        (D(2019, 12, 17), D(2020, 1, 16)), (D(2020, 1, 17), D(2020, 2, 16)),
        (D(2020, 2, 15), D(2020, 3, 16))]
    dates = disruption.disrupted_dates(_events(spark)).orderBy("dt").collect()
    assert [r.n_events for r in dates] == [2, 1, 1]


def test_history_with_forecast_keeps_both_rows(spark):
    h = _history(spark, [(1, D(2021, 1, 1), 10.0), (1, D(2021, 2, 1), 20.0)])
    f = spark.createDataFrame([(1, D(2021, 2, 1), 21.0), (1, D(2021, 3, 1), 30.0)],
                              "grid_id bigint, dt date, predicted_mwh double")
    rows = forecast.history_with_forecast(h, f).collect()
    assert len(rows) == 4 and sum(r.dt == D(2021, 2, 1) for r in rows) == 2


def test_quarantine_and_import_split_lines(spark):
    rows = [reading(1, "Fri Jan 01 2021", 1.0, row=1), reading(1, "  ", 2.0, row=2),
            reading(1, None, 3.0, row=3), reading(1, "Sat Feb 30 2021", 4.0, row=4),
            reading(1, "junk", float("nan"), row=5), reading(1, "junk", float("nan"), row=5)]
    df = table(spark, "plant_readings", rows)
    bad = {r.row_num: r.reason for r in readings.quarantine_lines(df).collect()}
    assert bad == {2: "missing_date", 3: "missing_date", 4: "bad_date", 5: "bad_date"}
    assert [r.row_num for r in readings.import_lines(df).collect()] == [1]


def test_merge_latest_load_wins_in_any_order(spark):
    t0, t1 = dt.datetime(2021, 1, 1), dt.datetime(2022, 1, 1)
    first = table(spark, "plant_readings", [reading(1, "Fri Jan 01 2021", 1.0, batch=1, loaded=t0)])
    second = table(spark, "plant_readings", [reading(1, "2021-01-15", None, batch=2, loaded=t1)])
    merged = readings.merge_readings(second, readings.merge_readings(first))
    again = readings.merge_readings(first, readings.merge_readings(second))
    for m in (merged, again):
        got = m.collect()
        assert [(r.dt, r.mwh, r.batch_id) for r in got] == [(D(2021, 1, 1), None, 2)]


def test_rollup_counts_reimports_and_not_retries(spark):
    rows = [reading(1, "Fri Jan 01 2021", 1.0, batch=1, row=1),
            reading(1, "Fri Jan 01 2021", 1.0, batch=1, row=1),     # retried append
            reading(1, "Fri Jan 01 2021", 1.0, batch=2, row=1),     # re-import
            reading(2, "Fri Jan 15 2021", -0.5, batch=3, row=1),
            reading(2, "Fri Jan 15 2021", None, batch=3, row=2)]
    got = readings.rollup_baseline(table(spark, "plant_readings", rows)).collect()
    assert [(r.dt, r.total_mwh, r.n_lines) for r in got] == [(D(2021, 1, 1), 1.5, 4)]
