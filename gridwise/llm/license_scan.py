"""Licence notices in texts, found through a positional index of rare words.

Licence wordings are indexed by word and position.  In a file, only the
word with the highest inverse document frequency of each wording is looked
up; every place where it stands fixes where the whole wording would start,
and the other words are compared there by relative position.  A wording
counts if enough of its words are in place and its key phrase is complete.
A licence has several wordings; its full name is one that needs no others.
All of it is SQL expressions within a row: no shuffle and no Python.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Wording:
    """``key`` must stand complete at its place; of all words, ``share`` at least."""
    label: str
    text: str
    key: str = ""
    share: float = 0.8


#: Phrases that count wherever all of their words stand in a row.
PHRASES = (
    Wording("cc-by", "cc by", share=1.0),
    Wording("gpl", "general public license", share=1.0),
    Wording("reserved", "all rights reserved", share=1.0),
)
#: Names of one licence, which count wherever they are complete, and openings of notices and licence texts.
NOTICES = (
    *(Wording(label, text, share=1.0) for label, text in (
        ("cc-by-nc", "cc by nc"),
        ("cc-by-nc", "creative commons attribution noncommercial"),
        ("cc-by-sa", "cc by sa"),
        ("cc-by-sa", "creative commons attribution sharealike"),
        # With "gnu" right before it, the name is not that of the lesser or the Affero licence.
        ("gpl-3.0", "gnu general public license version 3"),
        ("gpl-3.0", "gnu general public license v3"),
        ("gpl-3.0", "gnu general public license as published by the free software foundation either version 3"),
        ("gpl-3.0", "gnu general public license as published by the free software foundation version 3"),
        ("gpl-2.0", "gnu general public license version 2"),
        ("gpl-2.0", "gnu general public license v2"),
        ("gpl-2.0", "gnu general public license as published by the free software foundation either version 2"),
        ("gpl-2.0", "gnu general public license as published by the free software foundation version 2"),
        ("apache-2.0", "apache license version 2"),
        ("apache-2.0", "apache license 2 0"),
        ("mit", "mit license"),
        ("bsd", "bsd license"),
        ("bsd", "bsd 2 clause"),
        ("bsd", "bsd 3 clause"),
        ("mpl-2.0", "mozilla public license version 2"),
        ("mpl-2.0", "mozilla public license v 2 0"),
        ("mpl-2.0", "mozilla public license 2 0"),
        ("agpl-3.0", "gnu affero general public license version 3"),
        ("agpl-3.0", "gnu affero general public license v3"),
        ("agpl-3.0", "gnu affero general public license as published by the free software foundation either version 3"),
        ("lgpl-3.0", "gnu lesser general public license version 3"),
        ("lgpl-3.0", "gnu lesser general public license as published by the free software foundation either version 3"),
        ("lgpl-2.1", "gnu lesser general public license version 2 1"),
        ("lgpl-2.1", "gnu lesser general public license as published by the free software foundation either version 2 1"),
        ("epl-2.0", "eclipse public license version 2"),
        ("epl-2.0", "eclipse public license v 2 0"),
        ("epl-2.0", "eclipse public license 2 0"),
        ("isc", "isc license"),
        ("cc0-1.0", "cc0 1 0"),
    )),
    Wording("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Wording("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Wording("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    Wording("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
            "source and binary forms"),
    Wording("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
            "with or without fee is hereby granted"),
    Wording("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Wording("mpl-2.0", "subject to the terms of the mozilla public license", "mozilla public license"),
)

_WORD = r"[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rare_words(wordings: tuple[Wording, ...]) -> list[tuple[str, int]]:
    """The word to look up for each wording, and its position: highest IDF among the wordings, then longest.

    Single characters, such as version numbers, are too common in texts to be looked up.
    """
    held = Counter(w for x in wordings for w in set(x.text.split()))
    idf = {w: math.log(len(wordings) / n) for w, n in held.items()}
    picked = []
    for x in wordings:
        words = x.text.split()
        inside = words if not x.key else x.key.split()
        word = max(inside, key=lambda w: (len(w) > 1, idf[w], len(w)))
        picked.append((word, _place(words, inside) + inside.index(word)))
    return picked


def _place(words: list[str], key: list[str]) -> int:
    return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


def _starts(x: Wording, word: str, at: int) -> str:
    """SQL for the starts of a wording, given the places of the looked-up words in ``_rare``."""
    words = x.text.split()
    key = _place(words, x.key.split()) if x.key else 0
    must = range(key, key + len(x.key.split())) if x.key else range(len(words))
    same = {j: f"coalesce(get(_words, p.at - {at} + {j}) = '{w}', false)" for j, w in enumerate(words)}
    test = " and ".join([f"p.word = '{word}'", *(same[j] for j in must if j != at)])
    if x.share < 1:
        test += f" and {' + '.join(f'int({s})' for s in same.values())} >= {x.share * len(words)}"
    return f"transform(filter(_rare, p -> {test}), p -> p.at - {at})"


def license_notices(docs: DataFrame, phrases: tuple[Wording, ...] = PHRASES,
                    notices: tuple[Wording, ...] = NOTICES) -> DataFrame:
    """Licence labels of every row of ``docs (doc_id, text)``.

    Returns ``n_words``, ``n_base`` (places of the fixed phrases),
    ``first_word`` and ``last_word`` (smallest and largest start of those,
    counted in words from 0, else null), ``base_labels`` and ``labels``
    (with the longer notices; distinct, sorted, joined by commas) and
    ``score``: 1 for a fixed phrase, 0.9 for a notice alone, 0 for neither.

    Null and empty texts have no words and no labels.  Rows are scanned one
    by one, so repeated rows give repeated results; other columns are
    ignored; an empty table gives an empty result.
    """
    wordings = phrases + notices
    looked_up = rare_words(wordings)
    rare = sorted({word for word, _ in looked_up})
    hit = "|".join(rare)
    body = "coalesce(text, '')"
    # Texts without any looked-up word, nearly all, are never split into words.
    steps = [
        {"_words": f"case when {body} rlike '(?i)(?<![a-z0-9])(?:{hit})(?![a-z0-9])' then transform("
                   f"regexp_extract_all({body}, '{_WORD}', 0), w -> translate(w, '{_UPPER}', '{_LOWER}')) end"},
        {"_rare": "filter(transform(_words, (word, at) -> struct(word, at)), "
                  f"p -> p.word in ({', '.join(repr(w) for w in rare)}))"},
        {f"_at{k}": f"coalesce({_starts(x, *looked_up[k])}, array())" for k, x in enumerate(wordings)},
        {"_all": f"concat({', '.join(f'_at{k}' for k in range(len(phrases)))})"},
    ]
    found = docs.select("doc_id", "text")
    for step in steps:
        found = found.withColumns({k: F.expr(v) for k, v in step.items()})
    label = [f"case when size(_at{k}) > 0 then '{x.label}' end" for k, x in enumerate(wordings)]
    joined = "array_join(array_sort(array_distinct(filter(array({}), x -> x is not null))), ',')"
    return found.selectExpr(
        "doc_id", f"cast(regexp_count({body}, '{_WORD}') as long) n_words", "cast(size(_all) as long) n_base",
        "cast(array_min(_all) as long) first_word", "cast(array_max(_all) as long) last_word",
        joined.format(", ".join(label[:len(phrases)])) + " base_labels", joined.format(", ".join(label)) + " labels",
        f"case when size(_all) > 0 then 1.0d when {' or '.join(f'size(_at{k}) > 0' for k in range(len(wordings)))} "
        "then 0.9d else 0.0d end score")
