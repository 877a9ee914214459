"""Stages of the corpus pipeline on small rows.  The texts are made up for the tests."""

import random

import corpus_pipeline as pipeline

_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(n, seed):
    return " ".join("".join(random.Random(seed * 10_000 + k).choices("abcdefgh", k=7)) for k in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, source, len(text)) for i, text, lang, source in rows], _SCHEMA)


def test_near_copies_of_four_fifths_are_one_document(spark):
    words = _prose(200, 1).split()
    edited = [f"new{k}" if k in (40, 80, 120, 160) else w for k, w in enumerate(words)]  # 176 of 216 shingles: 0.815
    other = [f"new{k}" if k in (30, 60, 90, 120, 150, 180) else w for k, w in enumerate(_prose(200, 1).split())]  # 0.73
    docs = _docs(spark, [(1, " ".join(words), "en", "s"), (2, " ".join(edited), "en", "s"), (3, " ".join(other), "en", "s")])
    assert {r.doc_id for r in pipeline.one_of_each_group(spark, docs, "").collect()} == {1, 3}


def test_repeated_and_missing_ids_lose_no_document(spark):
    long, short = _prose(120, 2), _prose(20, 3)
    rows = [(1, long, "en", "s"), (1, long, "en", "s"), (2, short, "de", "t"), (2, short, "de", "t"),
            (3, _prose(90, 4), "en", "s"), (3, _prose(90, 5), "fr", "t"),
            (None, _prose(90, 6), "en", "s"), (None, _prose(30, 7), "fr", None), (None, long, "en", "s")]
    docs = _docs(spark, rows)
    want = sorted(set(rows[:-1]), key=repr)
    for stage in (pipeline.one_of_each_group, pipeline.without_repeated_passages):
        docs = stage(spark, docs, "").localCheckpoint()
        assert sorted(((r.doc_id, r.text, r.lang, r.source) for r in docs.collect()), key=repr) == want
    mixed = pipeline.mixed_to_weights(spark, docs, "").collect()
    copies = [(r.doc_id, r.lang, r.source) for r in mixed]
    assert {i for i, *_ in copies} >= {None} and all(copies.count(x) <= 3 for x in copies)
    size = sum(len(text.split()) for _, text, *_ in want)
    assert abs(sum(len(r.text.split()) for r in mixed) - size) <= 3


def test_shared_passages_of_fifty_short_words_go(spark):
    short = [w[:4] for w in _prose(110, 8).split()]
    passage, too_short = " ".join(short[:55]), " ".join(short[55:104])
    own = [" ".join(w[:4] for w in _prose(60, seed).split()) for seed in range(9, 15)]
    assert len(passage) < 400
    # The second copy is wrapped and stands at the end.
    docs = _docs(spark, [(1, f"{own[0]} {passage} {own[1]}", "en", "s"), (2, own[2] + "\n" + passage.replace(" ", "\n", 9), "en", "s"),
                         (3, f"{own[3]} {too_short} {own[4]}", "en", "s"), (4, f"{too_short} {own[5]}", "en", "s")])
    got = {r.doc_id: r.text for r in pipeline.without_repeated_passages(spark, docs, "").collect()}
    assert got == {1: f"{own[0]} {own[1]}", 2: own[2] + "\n", 3: f"{own[3]} {too_short} {own[4]}", 4: f"{too_short} {own[5]}"}
