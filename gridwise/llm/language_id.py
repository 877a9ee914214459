"""Language identification by cross-parsing against sample texts.

Each language has a suffix automaton of a sample of its text: it follows a
text for as long as what was read stands somewhere in the sample.  Parsing a
text means taking the longest match again and again; the language in which
it falls into the fewest phrases wins, after allowing for sample sizes.
The automata are tables, and many stretches of text are parsed in step, one
character of each at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.llm.samples import held_out, labelled_sample

#: Documents sampled for each language, and the letters that they have together in its automaton.
SAMPLE_DOCUMENTS = 40
SAMPLE_CHARACTERS = 16_000
#: Codes for letters.  Samples with more letters than that have a code each for the most frequent, and two for any other.
_LETTERS = 61
_SINGLE = 30
_SPACE, _OTHER, _END = 0, _LETTERS + 1, _LETTERS + 2
_WIDTH = _LETTERS + 3
#: Texts are parsed in stretches of this many characters.
_STRETCH = 512
_FRESH = np.int32(1 << 30)


def codes(text: str, first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
    """Letters of a text as one or two small numbers; runs of anything else become one space."""
    points = np.minimum(np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32), len(first) - 1)
    found = first[points]
    keep = found != _SPACE
    keep[1:] |= found[:-1] != _SPACE
    if second is None:
        return found[keep]
    both = np.stack([found[keep], second[points][keep]], axis=1)
    return both[np.stack([np.ones(len(both), bool), both[:, 1] > 0], axis=1)]


def equal_parts(texts: list[np.ndarray], room: int) -> np.ndarray:
    """The starts of all texts, equally long except where a text is shorter, with spaces between."""
    parts = []
    for k, text in enumerate(sorted(texts, key=len)):
        parts += [text[:room // (len(texts) - k)], np.array([_SPACE], np.uint8)]
        room -= len(parts[-2])
    return np.concatenate(parts)


def suffix_automaton(text: np.ndarray) -> np.ndarray:
    """The automaton of all substrings of ``text`` as a table: state x code -> state.

    Where a match ends, the entry leads to the state after the code alone
    and carries a flag: a new phrase begins.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        now = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = now
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[at] + 1 == length[to]:
                link[now] = to
            else:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
                link[to] = link[now] = copy
        last = now
    table = np.empty((len(moves), _WIDTH), np.int32)
    start = np.zeros(_WIDTH, np.int32)
    start[list(moves[0])] = list(moves[0].values())
    table[:] = start | _FRESH
    for state, to in enumerate(moves):
        table[state, list(to)] = list(to.values())
    table[:, _END] = np.arange(len(moves))
    return table


class PhraseCounter:
    """Sample texts by language -> phrases that other texts fall into."""

    def __init__(self, samples: dict[str, list[str]], characters: int = SAMPLE_CHARACTERS):
        self.languages = sorted(samples)
        seen = Counter(c for texts in samples.values() for text in texts for c in text.lower()
                       if c.isalpha() and ord(c) < 0x10000)
        ranked = sorted(seen, key=lambda c: (-seen[c], c))
        self.letters = np.full(0x10001, _SPACE, np.uint8)
        self.letters[[i for i in range(0x10000) if chr(i).isalpha()]] = _OTHER
        self.letters[0x10000] = _OTHER
        self.second = np.zeros(0x10001, np.uint8) if len(ranked) > _LETTERS else None
        single = _LETTERS if self.second is None else _SINGLE
        for k, letter in enumerate(ranked[:single]):
            self.letters[ord(letter)] = k + 1
        for k, letter in enumerate(ranked[single:]):
            # 1,891 pairs of codes; the rarest letters beyond them share one.
            self.letters[ord(letter)] = single + 1 + k // _LETTERS % (_LETTERS - single)
            self.second[ord(letter)] = 1 + k % _LETTERS
        texts = [equal_parts([codes(t, self.letters, self.second) for t in samples[x]], characters) for x in self.languages]
        tables = [suffix_automaton(x) for x in texts]
        self.roots = np.cumsum([0, *map(len, tables)])[:-1].astype(np.int32)
        self.table = np.concatenate([t + root for t, root in zip(tables, self.roots)]).ravel() if tables else None
        # A match in a sample of n characters is about log n long.
        self.norm = np.log([max(3, len(x)) for x in texts])

    def count(self, texts: list[str]) -> np.ndarray:
        """Normalised phrases of each text (row) in each language (column)."""
        found = [codes(x, self.letters, self.second) for x in texts]
        parts = [-(-len(x) // _STRETCH) for x in found]
        grid = np.full((sum(parts), _STRETCH), _END, np.uint8)
        at = 0
        for x, n in zip(found, parts):
            grid[at:at + n].ravel()[:len(x)] = x
            at += n
        # Long stretches first, so that ended ones drop out at the end of the array.
        used = (grid != _END).sum(axis=1)
        order = np.argsort(-used, kind="stable")
        steps, used = np.ascontiguousarray(grid[order].T), used[order]
        state = np.repeat(self.roots[:, None], len(grid), axis=1)
        phrases = np.ones(state.shape, np.int32)
        for k in range(int(used.max(initial=0))):
            n = int(np.searchsorted(-used, -k, "left"))
            to = self.table[state[:, :n] * _WIDTH + steps[k, :n]]
            phrases[:, :n] += to >> 30
            state[:, :n] = to & (_FRESH - 1)
        owner = np.repeat(np.arange(len(texts)), parts)[order]
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, owner, phrases.T)
        return total * self.norm


def identify_languages(docs: DataFrame, per_language: int = SAMPLE_DOCUMENTS,
                       characters: int = SAMPLE_CHARACTERS) -> DataFrame:
    """The language of every row of ``docs (doc_id, text, lang)``.

    Samples come from documents with a known ``lang`` that are not held out,
    at most ``per_language`` for each language, which have equal parts of its
    ``characters``; no other use is made of ``lang``.  Returns ``doc_id, held_out, lang_pred, score``; the score is
    the runner-up's share of the phrases of the two best languages, from 0.5
    (no difference) towards 1.

    Texts that are null or have no letter are ``und`` with score 0, as is
    every text if no language is known.  Of equally good languages the first
    by name is taken.  Rows are judged one by one, repeated ones alike;
    other columns are ignored; an empty table gives an empty result.
    """
    sample = (labelled_sample(docs, docs.select("doc_id", "lang"), "lang", per_language)
              .withColumn("text", F.substring("text", 1, characters)))
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect()):
        texts.setdefault(row["label"], []).append(row["text"])
    counter = PhraseCounter(texts, characters)
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            names, scores = [], []
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                has_letter = np.array(part.column(3).to_pylist(), bool)
                phrases = known.count([x or "" for x in part.column(2).to_pylist()]) if known.languages else None
                for k, letters in enumerate(has_letter.tolist()):
                    if not letters or phrases is None:
                        names.append("und")
                        scores.append(0.0)
                        continue
                    best, *rest = np.sort(phrases[k])
                    names.append(known.languages[int(phrases[k].argmin())])
                    scores.append(float(rest[0] / (best + rest[0])) if rest else 1.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(names, pa.string()),
                                              pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), "text",
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
            .mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double"))
