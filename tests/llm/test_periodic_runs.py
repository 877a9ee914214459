"""Periodic runs against brute force.  The texts are made up for the tests."""

import hashlib
import random

import pytest

from gridwise.llm.periodic_runs import collapse_runs, periodic_runs, run_report


def plain_runs(words, shortest=12):
    """Every run by trying all periods at all places."""
    found, n = [], len(words)
    for period in range(1, n // 2 + 1):
        k = period
        while k < n:
            if words[k] != words[k - period]:
                k += 1
                continue
            start = k - period
            while k < n and words[k] == words[k - period]:
                k += 1
            if k - start >= max(shortest, 2 * period) and not any(
                    period % p == 0 and words[start + p:k] == words[start:k - p] for p in range(1, period)):
                found.append((start, k - start, period))
    return sorted(found)


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
@pytest.mark.parametrize("shortest", [2, 12])
def test_runs_equal_brute_force(letters, shortest):
    rnd = random.Random(letters)
    for _ in range(150):
        words = rnd.choices(range(letters), k=rnd.randrange(1, 60))
        if rnd.random() < 0.5:
            at = rnd.randrange(len(words))
            words = words[:at] + words[at:] * rnd.randrange(2, 5)
        assert periodic_runs(words, shortest) == plain_runs(words, shortest)


_random = random.Random(8)
_PROSE = [f"w{k}" for k in _random.choices(range(900), k=500)]
TEXTS = [
    None, "", " \n\t ", "a " * 11, "a " * 12, "x y\tz\n" * 4, "  é b " * 7,
    " ".join(_PROSE), " ".join(_PROSE[:40] + _PROSE[10:40] * 3 + _PROSE[:200]),
    " ".join(_PROSE * 2), " ".join(_PROSE[:7] * 2 + ["end"]), " ".join(["A"] * 9 + ["a"] * 9),
    " ".join([*_PROSE, *"ababab" * 3, *_PROSE]), " ".join(_PROSE * 400),
]


def test_documents(spark):
    rows = [(None if k == 5 else k // 2 * 2, text, 1, "x") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, start string").repartition(3)
    got = sorted((r.n_words, r.collapsed, [tuple(x) for x in r.runs]) for r in collapse_runs(docs).collect())
    want = []
    for text in TEXTS:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [(0, 200_000, 500)] if len(words) == 200_000 else plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((len(words), " ".join(w for k, w in enumerate(words) if k not in gone), runs))
    assert got == sorted(want)


def test_report(spark):
    docs = spark.createDataFrame([(1, "b b " + "a " * 12 + "c d " * 6), (2, "x"), (2, None)], "doc_id long, text string")
    rows = sorted(run_report(docs).collect(), key=lambda r: (r.doc_id, r.n_runs, r.collapsed_sha256))
    assert tuple(rows[0])[:6] == (1, 2, 2, 12, 1, 12_000)
    assert rows[0].runs_sha256 == hashlib.sha256(b"2,12,1\n14,12,2\n").hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"b b a c d").hexdigest()
    assert rows[1][1:6] == (0, None, None, None, None) and rows[1].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_report(docs.limit(0)).count() == 0
