"""Phrases against plain counting.  The texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from gridwise.llm import phrases as module
from gridwise.llm.double_array import DoubleArray
from gridwise.llm.phrases import mine_phrases


def plain_phrases(rows, least, top):
    total, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            f.update((lang, *w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    often = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    gone = {p[:1] + p[i:j] for p, a in often.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) - 1 and f[p[:1] + p[i:j]] <= a}
    rows = []
    for p, a in often.items():
        if p not in gone:
            score, _, left, right = min((1000 * a * total[p[0]] // (f[p[:k]] * f[p[:1] + p[k:]]), k, f[p[:k]], f[p[:1] + p[k:]])
                                        for k in range(2, len(p)))
            rows.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right, total[p[0]]))
    found, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(rows):
        rank[lang] += 1
        if rank[lang] <= top:
            found.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return found


def _rows():
    rnd = random.Random(3)
    words = ["the", "The", "of", "é", "a", "b-c", "x", "漢字", "new", "york", "\x0b", "\xa0"]
    rows = []
    for _ in range(300):
        text = "".join(rnd.choice(words) + rnd.choice([" ", " ", " ", "\t ", ", ", "\n", "!"]) for _ in range(rnd.randrange(40)))
        rows.append((rnd.choice(["en", "fr", None]), text + rnd.choice(["in new york city hall", "", "on the other hand side"])))
    return rows + [("en", None), ("de", ""), ("de", "einmal"), ("en", "new york " * 70_000)]


def test_phrases_equal_plain_counting(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string").repartition(4)
    assert sorted(map(tuple, mine_phrases(docs, 5, 60).collect())) == plain_phrases(rows, 5, 60)
    # Small parts and short counting rounds give the same result.
    monkeypatch.setattr(module, "WORDS_PER_PART", 4)
    monkeypatch.setattr(module, "PHRASES_PER_PART", 7)
    monkeypatch.setattr(module, "_GATHERED", 100)
    assert sorted(map(tuple, mine_phrases(docs, 5, 60).collect())) == plain_phrases(rows, 5, 60)


def test_no_texts_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert mine_phrases(spark.createDataFrame([("en", "a b")], "lang string, text string")).count() == 0


def test_double_array_finds_exactly_its_phrases():
    random_ = np.random.default_rng(2)
    words = random_.integers(0, 9000, 5000) * random_.integers(0, 2, 5000)
    for length in (2, 3, 4):
        held = np.unique(np.lib.stride_tricks.sliding_window_view(words, length)[::3], axis=0)
        states = DoubleArray(held, 9000).states(words.astype(np.int32), length)
        known = {tuple(p) for p in held.tolist()}
        at = [tuple(words[i:i + length].tolist()) in known for i in range(len(words))]
        assert ((states > 0) == at).all() and len(set(states[states > 0].tolist())) == len(held)
