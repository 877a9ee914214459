"""Stretches against trying every way to cut.  All values are made up."""

import datetime as dt

import numpy as np
import pytest

from gridwise.operators.level_shifts import best_stretches, level_shifts


def plain_stretches(x, shortest, price):
    def ways(start):
        if start == len(x):
            yield []
        for stop in range(start + shortest, len(x) + 1):
            yield from ([start, *rest] for rest in ways(stop))

    def total(starts):
        return round(sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + price for a, b in zip(starts, [*starts[1:], len(x)])), 9)
    return min(ways(0), key=lambda s: (total(s), len(s), s))


@pytest.mark.parametrize("seed", range(25))
def test_stretches_are_the_best_of_all(seed):
    random = np.random.default_rng(seed)
    x = random.normal(0, 0.3, 14) + np.repeat(random.integers(0, 3, 7), 2)
    assert best_stretches([x], 3, 0.5) == [plain_stretches(x, 3, 0.5)]
    assert best_stretches([np.round(x)], 2, 1.0) == [plain_stretches(np.round(x), 2, 1.0)]
    # Series of several lengths at once.
    several = [x, x[:9], np.round(x[3:]), x[5:]]
    assert best_stretches(several, 3, 0.5) == [plain_stretches(y, 3, 0.5) for y in several]


def test_planted_shifts_are_found_and_steady_plants_stay_clear(spark):
    months = [dt.date(2015 + k // 12, k % 12 + 1, 1) for k in range(72)]
    factor = {1: [1.0] * 72, 2: [1.0] * 30 + [0.5] * 42, 3: [1.0] * 24 + [0.6] * 24 + [1.0] * 24, 4: [1.0] * 72, 5: [1.0] * 20}
    rows = [(p, m, 400.0 * f * (1.02 if k % 2 else 0.98)) for p, fs in factor.items() for k, (m, f) in enumerate(zip(months, fs))]
    rows += [(1, dt.date(2021, k, 1), v) for k, v in ((1, None), (2, float("nan")), (3, -4.0), (4, 1e9), (5, 0.0))]
    plants = spark.createDataFrame([(p, 70, 10.0) for p in (1, 2, 3, 5)], "plant_id long, grid_id long, capacity_mw double")
    got = level_shifts(spark.createDataFrame(rows, "plant_id long, dt date, mwh double").repartition(5), plants).collect()
    assert sorted((r.grid_id, r.plant_id, r.dt, round(r.change_pct)) for r in got) == [
        (70, 2, months[30], -50), (70, 3, months[24], -40), (70, 3, months[48], 67)]
    assert all(r.before_mwh == pytest.approx(400 * (0.6 if r.change_pct > 0 else 1), rel=0.001) for r in got)
