"""Simulated yearly lows against the exact distribution.  All values are made up."""

import datetime as dt
import itertools

import pytest

from gridwise.operators.disruption import disruption_risk


def test_low_level_is_undercut_in_one_year_of_twenty(spark):
    events = spark.createDataFrame(
        [(1, dt.date(2020, 1, 5), 0.5), (1, dt.date(2020, 1, 9), 0.3), (1, dt.date(2020, 4, 1), 0.1), (1, dt.date(2020, 3, 1), float("nan")),
         (1, dt.date(2020, 2, 1), None), (2, dt.date(2020, 1, 1), 0.7), (2, dt.date(2020, 1, 2), 0.7)],
        "grid_id long, dt date, disruption_pct double")
    planned = [100.0, 70.0, 30.0]
    forecast = spark.createDataFrame(
        [(1, dt.date(2026, k + 1, 1), v) for k, v in enumerate(planned)] + [(1, dt.date(2026, 5, 1), None), (2, dt.date(2027, 1, 1), 10.0),
                                                                          (3, dt.date(2027, 1, 1), 10.0)],
        "grid_id long, dt date, predicted_mwh double")
    rows = {r.grid_id: r for r in disruption_risk(forecast, events).collect()}
    losses = [0.8, 0.0, 0.0, 0.1]
    years = [sum(v * (1 - x) for v, x in zip(planned, drawn)) for drawn in itertools.product(losses, repeat=3)]
    low = rows[1].low_mwh
    assert sum(y < low - 1e-9 for y in years) <= 0.06 * len(years) and sum(y <= low + 1e-9 for y in years) >= 0.04 * len(years)
    assert rows[1].planned_mwh == 200 and rows[1].expected_mwh == pytest.approx(200 * (1 - 0.225))
    assert (rows[2].year, rows[2].low_mwh) == (2027, 0.0) and set(rows) == {1, 2}
    assert sorted(rows.values()) == sorted(disruption_risk(forecast, events).collect())
