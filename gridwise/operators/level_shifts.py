"""Months in which a plant's generation moved to a lasting new level.

A derating, a repair or a changed meter shifts all months after it by the
same factor.  Each plant's months are cut into stretches around a mean of
their own, on a logarithmic scale, so that the squared deviations plus a
fixed price per stretch are smallest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

# Months of the shortest stretch, and what each further stretch must save in squared deviations.
SHORTEST = 12
PRICE = 1.0
_TIE = 1e-9


# Series that are cut at the same time.
_TOGETHER = 256


def best_stretches(series: list[np.ndarray], shortest: int = SHORTEST, price: float = PRICE) -> list[list[int]]:
    """For each series the first positions of the stretches with the smallest total; of equal ones the fewest, then the earliest cuts.

    All series are worked on at once, aligned at their ends: a step looks at
    the stretches that start at one position, in every series.
    """
    lengths = np.array([len(x) for x in series])
    n, rows = int(lengths.max()), np.arange(len(series))
    sums, squares = np.zeros((len(series), n + 1)), np.zeros((len(series), n + 1))
    for row, x in enumerate(series):
        centred = x - x.mean()
        np.cumsum(centred, out=sums[row, n - len(x) + 1:])
        np.cumsum(centred * centred, out=squares[row, n - len(x) + 1:])
    total, count, after = np.full(sums.shape, np.inf), np.zeros(sums.shape, int), np.full(sums.shape, n)
    total[:, n] = 0
    for start in range(n - shortest, -1, -1):
        stop = slice(start + shortest, n + 1)
        inside = squares[:, stop] - squares[:, start, None] - (sums[:, stop] - sums[:, start, None]) ** 2 / np.arange(shortest, n + 1 - start)
        whole = np.maximum(inside, 0) + price + total[:, stop]
        good = whole <= whole.min(axis=1, keepdims=True) + _TIE
        pick = np.where(good, count[:, stop], n + 1).argmin(axis=1)
        best = pick + start + shortest
        total[:, start], count[:, start], after[:, start] = whole[rows, pick], count[rows, best] + 1, best
    found = []
    for row, first in enumerate(n - lengths):
        starts, at = [], int(first)
        while at < n:
            starts.append(at - int(first))
            at = int(after[row, at])
        found.append(starts)
    return found


@F.pandas_udf(ArrayType(IntegerType()))
def _stretch_starts(values: pd.Series) -> pd.Series:
    starts = pd.Series([[0]] * len(values), dtype=object)
    # Series of like length go together, which leaves little empty space before the shorter ones.
    lengths = values.map(len).to_numpy()
    long = [k for k in np.argsort(lengths, kind="stable") if lengths[k] >= 2 * SHORTEST]
    for at in range(0, len(long), _TOGETHER):
        some = long[at:at + _TOGETHER]
        for k, found in zip(some, best_stretches([np.asarray(values.iloc[k]) for k in some])):
            starts.iat[k] = found
    return starts


def level_shifts(monthly: DataFrame, plants: DataFrame) -> DataFrame:
    """Each lasting shift of a plant: its first month, and the typical output before and after.

    ``monthly`` holds one value per plant and month, ``(plant_id, dt, mwh)``.
    Values that are not above 0 or exceed what the plant's capacity allows
    are left out, and so are plants without a row in ``plants``.  A plant has
    one row per calendar month, so its months fit one array.
    """
    ceiling = F.col("capacity_mw") * 24 * F.dayofmonth(F.last_day("dt"))
    kept = (monthly.join(plants.select("plant_id", F.col("grid_id").alias("_grid"), "capacity_mw"), "plant_id")
            .where((F.col("mwh") > 0) & (F.col("mwh") <= ceiling)))
    months = (kept.groupBy("plant_id").agg(F.first("_grid").alias("grid_id"),
                                           F.array_sort(F.collect_list(F.struct("dt", F.log("mwh").alias("x")))).alias("m"))
              .withColumn("starts", _stretch_starts(F.col("m.x"))).where(F.size("starts") > 1))
    level = ("exp(aggregate(slice(m.x, {0} + 1, {1} - {0}), 0d, (a, v) -> a + v) / ({1} - {0}))")
    shifts = months.selectExpr("grid_id", "plant_id", "m", "starts", "explode(sequence(1, size(starts) - 1)) k").selectExpr(
        "grid_id", "plant_id", "m", "starts[k - 1] a", "starts[k] b", "coalesce(get(starts, k + 1), size(m)) c")
    return shifts.selectExpr("grid_id", "plant_id", "m[b].dt dt", f"{level.format('a', 'b')} before_mwh",
                             f"{level.format('b', 'c')} after_mwh").withColumn(
        "change_pct", 100 * (F.col("after_mwh") / F.col("before_mwh") - 1))
