"""Disruption recovery against a brute-force reading of the same rule."""

import datetime as dt

import pytest

from gridwise.operators import disruption
from gridwise.plans import queries as q
from gridwise.sources.tables import TABLE_SCHEMAS, load_table

D = dt.date


def test_small_case(spark):
    history = spark.createDataFrame(
        [(1, D(2020, m, 1), v) for m, v in [(1, 100.0), (2, 60.0), (3, 90.0), (4, 100.0),
                                             (5, 50.0), (6, 40.0)]],
        "grid_id bigint, dt date, total_mwh double")
    events = spark.createDataFrame([
        (1, 1, D(2020, 2, 3), "Flood", 100.0, 60.0, 0.4, None),
        (2, 1, D(2020, 2, 20), "flood ", 100.0, 60.0, 0.4, None),   # same month, same type
        (3, 1, D(2020, 5, 1), "Fire", 100.0, 50.0, 0.5, None),      # never recovers
        (4, 1, D(2020, 1, 1), "Fire", 100.0, 50.0, 0.5, None),      # no month before it
        (5, 1, D(2020, 3, 1), "Fire", 100.0, 90.0, 0.0, None)],     # not disrupted
        TABLE_SCHEMAS["disruption_results"])
    got = {r.incident_type: (r.n_events, r.n_measured, r.n_recovered, r.avg_months_to_recover,
                             r.max_months_to_recover)
           for r in disruption.disruption_recovery(events, history).collect()}
    assert got == {"flood": (2, 2, 2, 2.0, 2), "fire": (2, 1, 0, None, None)}


def _brute_force(events, history):
    series = {}
    for g, d, v in history:
        series.setdefault(g, {}).setdefault(d.replace(day=1), 0.0)
        series[g][d.replace(day=1)] += v
    out = {}
    for g, d, kind, frac in events:
        if frac is None or frac != frac or frac <= 0 or kind is None:
            continue
        key = (g, kind.strip().lower())
        m = d.replace(day=1)
        months = sorted(series.get(g, {}).items())
        prior = [v for mm, v in months if mm < m]
        rec = None
        if prior:
            later = [mm for mm, v in months if mm > m and v >= prior[-1]]
            if later:
                rec = (later[0].year - m.year) * 12 + later[0].month - m.month
        n, meas, recs = out.get(key, (0, 0, []))
        out[key] = (n + 1, meas + (1 if prior else 0), recs + ([rec] if rec is not None else []))
    return {k: (n, meas, len(r), (sum(r) / len(r)) if r else None, max(r) if r else None)
            for k, (n, meas, r) in out.items()}


def test_matches_brute_force(spark, data_root):
    folder = f"{data_root}/sf0.01"
    history = [(r.grid_id, r.dt, r.total_mwh) for r in q.baseline_series(spark, folder).collect()]
    events = [(r.grid_id, r.dt, r.incident_type, r.disruption_pct) for r in
              load_table(spark, folder, "disruption_results").collect()]
    want = _brute_force(events, history)
    got = {(r.grid_id, r.incident_type): (r.n_events, r.n_measured, r.n_recovered,
                                          r.avg_months_to_recover, r.max_months_to_recover)
           for r in q.disruption_recovery(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:3] == v[:3] and got[k][4] == v[4]
        assert got[k][3] == pytest.approx(v[3]) if v[3] is not None else got[k][3] is None
