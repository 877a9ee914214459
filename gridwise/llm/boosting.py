"""Small boosted trees over counted feature values, compiled to SQL.

Features are small whole numbers, so all examples fit one table with a row
for each combination of values and counts beside it.  Spark makes that table
from every example; its size is bounded by the number of combinations, never
by the data.
"""

from __future__ import annotations

import numpy as np

ROUNDS = 12
DEPTH = 3
RATE = 0.4
#: Examples on either side of a split, at least: a few odd ones make no rule.
SMALLEST = 10
_PRIOR = 1.0


def _grow(x: np.ndarray, n: np.ndarray, slope: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int) -> tuple | float:
    """A tree ``(feature, limit, below, above)`` down to its leaf values."""
    total, mass = slope[rows].sum(), weight[rows].sum()
    best = (1e-6, None, None)
    for feature in range(x.shape[1] if depth else 0):
        for limit in np.unique(x[rows, feature])[1:].tolist():
            low = rows[x[rows, feature] < limit]
            if not SMALLEST <= n[low].sum() <= n[rows].sum() - SMALLEST:
                continue
            s, m = slope[low].sum(), weight[low].sum()
            gain = s * s / (m + _PRIOR) + (total - s) ** 2 / (mass - m + _PRIOR) - total * total / (mass + _PRIOR)
            if gain > best[0]:
                best = (gain, feature, limit)
    _, feature, limit = best
    if feature is None:
        return float(RATE * total / (mass + _PRIOR))
    below = x[rows, feature] < limit
    return (feature, limit, _grow(x, n, slope, weight, rows[below], depth - 1),
            _grow(x, n, slope, weight, rows[~below], depth - 1))


def tree_value(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, limit, below, above = tree
    return np.where(x[:, feature] < limit, tree_value(below, x), tree_value(above, x))


def fit_trees(x: np.ndarray, n: np.ndarray, positive: np.ndarray) -> list[tuple | float]:
    """Trees whose summed values are the log-odds of being positive; row k stands for ``n[k]`` examples."""
    trees: list[tuple | float] = []
    margin = np.zeros(len(x))
    for _ in range(ROUNDS):
        chance = 1 / (1 + np.exp(-margin))
        trees.append(_grow(x, n, positive - n * chance, n * chance * (1 - chance), np.arange(len(x)), DEPTH))
        margin += tree_value(trees[-1], x)
    return trees


def calibrated_threshold(score: np.ndarray, n: np.ndarray, positive: np.ndarray, share: float) -> float:
    """The smallest score from which on at least ``share`` of the examples are positive.

    Shares are made to rise with the score (pool adjacent violators); infinite if none is high enough.
    """
    pools: list[list[float]] = []
    for k in np.argsort(score, kind="stable"):
        if n[k]:
            pools.append([score[k], n[k], positive[k]])
        # Equal scores share a pool, and so do neighbours whose shares fall.
        while len(pools) > 1 and (pools[-2][0] == pools[-1][0] or pools[-2][2] * pools[-1][1] > pools[-1][2] * pools[-2][1]):
            _, m, p = pools.pop()
            pools[-1][1] += m
            pools[-1][2] += p
    return next((float(low) for low, m, p in pools if p >= share * m), float("inf"))


def trees_sql(trees: list[tuple | float], features: list[str]) -> str:
    """The summed value of all trees as one SQL expression over the named features."""
    def one(tree: tuple | float) -> str:
        if not isinstance(tree, tuple):
            return f"{tree!r}d"
        feature, limit, below, above = tree
        return f"case when {features[feature]} < {limit} then {one(below)} else {one(above)} end"
    return " + ".join(one(tree) for tree in trees)
