"""Personal data in texts.  All addresses and numbers are made up for the tests."""

import hashlib
import random
import re

import numpy as np

from gridwise.llm.boosting import calibrated_threshold, fit_trees, tree_value
from gridwise.llm.personal_data import KINDS, find_personal_data, personal_data_report


def _luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _card(rnd):
    start = "".join(rnd.choices("0123456789", k=15))
    return next(start + d for d in "0123456789" if _luhn(start + d))


def plain_spans(text):
    found = []
    for k, (kind, pattern) in enumerate({
            "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) < 256 for x in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((m.start(), k, m.end()))
    return sorted(found)


def _rows():
    rnd = random.Random(5)
    pieces = ["a.b@c.de", "x@y", "é@e.fr_g@h.ij", "😀 ", "1.2.3.4", "256.1.1.1", "001.02.3.255.9", "1.2.3", "+1 (407) 555-7710", "+49 30",
              "+1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6", "4111 1111 1111 1111", "4111-1111-1111-1112", " ", ", ", "word ", "\n", ".", "-", "7", "+"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randrange(1, 14))) for _ in range(300)]
    texts += [None, "", "x" * 100_000 + "@" + "y" * 10 + ".z", "1" * 9_000, "1 " * 5_000, "+1" * 20_000]
    return list(enumerate(texts))


def test_proven_spans_equal_plain_patterns(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in _rows()], "doc_id long, text string, proven string, kind int").repartition(3)
    got = {r.doc_id: [tuple(s) for s in r.proven] for r in find_personal_data(docs).select("doc_id", "proven").collect()}
    assert got == {i: plain_spans(text or "") for i, text in _rows()}


def test_other_forms_are_learnt_from_proven_ones(spark):
    rnd = random.Random(6)
    rows = []
    for k in range(400):
        n = "".join(rnd.choices("0123456789", k=10))
        card = re.sub("(....)", r"\1 ", _card(rnd)).strip() if k % 2 else _card(rnd)
        rows.append((k, f"Call +1 ({n[:3]}) {n[3:6]}-{n[6:]} or pay by card {card} now, order {n}99, host 10.0.{k % 250}.7"))
    card = _card(rnd)
    rows += [(1000, "Call 1 (407) 555-7710 today"), (1001, f"é {card[:4]}.{card[4:8]}.{card[8:12]}.{card[12:]}!"),
             (1002, "order 123456789099 of 2024-01-01"), (1003, "host 10[.]0[.]3[.]7"), (1003, "host 10[.]0[.]3[.]7")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id >= 1000").collect()
    assert sorted((r.doc_id, r.redacted) for r in found) == [
        (1000, "Call [phone] today"), (1001, "é [card]!"), (1002, rows[402][1]), (1003, "host [ip]"), (1003, "host [ip]")]


def test_report(spark):
    text = "😀 a@b.cd, +1 (407) 555-7710"
    docs = spark.createDataFrame([(None, text), (2, None)], "doc_id long, text string")
    row, empty = sorted(personal_data_report(docs).collect(), key=lambda r: r.doc_id or 0)
    assert row[1:] == (1, 0, 0, 1, hashlib.sha256(b"email:2:8,phone:10:27").hexdigest(), "email:2:8,phone:10:27")
    assert empty[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "") and len(KINDS) == 4
    assert personal_data_report(docs.limit(0)).count() == 0


def test_trees_and_threshold():
    x = np.array([[a, b] for a in range(6) for b in range(6)])
    n = np.full(36, 10)
    positive = np.where((x[:, 0] > 2) & (x[:, 1] < 4), 9, 1)
    score = sum(tree_value(tree, x) for tree in fit_trees(x, n, positive))
    limit = calibrated_threshold(score, n, positive, 0.5)
    assert ((score >= limit) == (positive == 9)).all()
    assert calibrated_threshold(score, n, positive * 0, 0.5) == float("inf")
