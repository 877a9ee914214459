"""Passages that repeat back to back: periodic runs of words, and texts without the repeats.

A run is a stretch of words in which every word equals the one ``period``
words before it, over two periods at least.  Each text is first narrowed
down: words of a run of twelve or more lie in six-word windows that the text
holds twice, and only stretches of such words go on.  A stretch becomes a
suffix automaton.  Its words are then appended one by one: the new prefix
recolours its path to the root with its own end, and every segment of one
old colour on that path is a suffix whose last occurrence ended there.  If
the distance between the two ends is within the segment's length, the text
repeats with that distance as its smallest period, and the segment's length
says how far back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.llm.words import BYTE_VALUES, NOT_SPACE, blocks, mix, utf8, word_hashes, word_spans

#: Words of the shortest run that counts.
SHORTEST = 12
SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of every state, and the state of every prefix."""
    link, length, steps, ends = [-1], [0], [{}], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        steps.append({})
        link.append(0)
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at >= 0:
            old = steps[at][word]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(length)
                length.append(length[at] + 1)
                steps.append(steps[old].copy())
                link.append(link[old])
                link[old] = link[new] = copy
                while at >= 0 and steps[at].get(word) == old:
                    steps[at][word] = copy
                    at = link[at]
        last = new
        ends.append(new)
    return link, length, ends


def _path_tops(link: list[int], length: list[int]) -> list[int]:
    """For every state the top of its preferred path: each state prefers its largest subtree."""
    order = np.argsort(length, kind="stable").tolist()
    size = [1] * len(link)
    best = [0] * len(link)
    for state in reversed(order[1:]):
        above = link[state]
        size[above] += size[state]
        if best[above] == 0 or size[state] > size[best[above]]:
            best[above] = state
    top = list(range(len(link)))
    for state in order[1:]:
        above = link[state]
        if above and best[above] == state:
            top[state] = top[above]
    return top


def periodic_runs(words: list[int], shortest: int = SHORTEST) -> list[tuple[int, int, int]]:
    """``(start, length, smallest period)`` of every run, by start and period.

    Runs reach as far as their period does on both sides.
    """
    link, length, ends = suffix_automaton(words)
    top = _path_tops(link, length)
    # Per preferred path, from deep to shallow: how deep a colour reaches, and the colour.
    colours: list[list[tuple[int, int]]] = [[] for _ in link]
    found: dict[tuple[int, int], int] = {}
    for now, state in enumerate(ends):
        below = -1
        while state > 0:
            head = top[state]
            own = colours[head]
            reach = length[state]
            deep, shallow = 0, -1
            while own and own[-1][0] <= reach:
                deep, end = own.pop()
                if shallow < 0:
                    shallow = end
                if end != below and deep >= now - end:
                    found[now + 1 - deep - (now - end), now - end] = now
            if own and deep < reach:
                end = own[-1][1]
                if shallow < 0:
                    shallow = end
                if end != below and reach >= now - end:
                    found[now + 1 - reach - (now - end), now - end] = now
            own.append((reach, now))
            # The same colour may go on in the path above; what it holds there is shorter.
            below = shallow if shallow >= 0 else below
            state = link[head]
    return sorted((start, end + 1 - start, period) for (start, period), end in found.items() if end + 1 - start >= shortest)


def _stretches(hashes: np.ndarray, starts: np.ndarray, window: int) -> Iterator[tuple[int, int, int]]:
    """Text, first word and end of all stretches covered by windows that a text holds twice."""
    n = len(hashes) - window + 1
    if n < 2:
        return
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    keys = mix(text[:n].astype(np.uint64))
    for k in range(window):
        keys = mix(keys ^ hashes[k:k + n])
    whole = text[:n] == text[window - 1:]
    ordered = np.sort(keys[whole])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    at = np.flatnonzero(whole & (twice[at] == keys))
    change = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + window, -1)
    covered = np.cumsum(change[:-1]) > 0
    border = np.ones(len(hashes) + 1, bool)
    border[1:-1] = (covered[1:] != covered[:-1]) | (text[1:] != text[:-1])
    border = np.flatnonzero(border)
    for a, b in zip(border[:-1].tolist(), border[1:].tolist()):
        if covered[a]:
            yield int(text[a]), a, b


def _runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, ends = utf8(batch.column(1))
        for row, part, offsets in blocks(data, ends):
            first, last, starts = word_spans(part, offsets, NOT_SPACE)
            hashes = word_hashes(part, first, last, BYTE_VALUES)
            runs: list[list[dict]] = [[] for _ in range(len(offsets) - 1)]
            for text, a, b in _stretches(hashes, starts, SHORTEST // 2):
                if b - a >= SHORTEST:
                    words = np.unique(hashes[a:b], return_inverse=True)[1].tolist()
                    runs[text] += [{"start": a - int(starts[text]) + start, "length": length, "period": period}
                                   for start, length, period in periodic_runs(words)]
            raw = part.tobytes()
            collapsed = []
            for text, own in enumerate(runs):
                words = raw[offsets[text]:offsets[text + 1]].split()
                if own:
                    kept = np.ones(len(words), bool)
                    for run in own:
                        kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
                    words = [words[k] for k in np.flatnonzero(kept)]
                collapsed.append(b" ".join(words))
            ids = batch.column(0).slice(row, len(runs))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(starts)), pa.array(runs, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every row of ``docs (doc_id, text)`` with its runs and its text without the repeats.

    Words are what white space separates, numbered from 0.  ``runs`` holds
    all runs of at least twelve words.  ``collapsed`` joins the words by one
    space and leaves out those that any run contains after its first period.

    Null, empty and blank texts have no words, no runs and an empty
    ``collapsed``.  Rows are handled one by one, so repeated rows give
    repeated results and a missing ``doc_id`` stays missing; other columns
    are ignored; an empty table gives an empty result.  Memory grows with
    the longest single stretch of repeated words, about a kilobyte a word.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_runs_of_texts, SCHEMA)


def run_report(docs: DataFrame) -> DataFrame:
    """The longest run of every document, with digests of all its runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller
    period; documents without runs have nulls there.
    """
    longest = F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))")
    lines = "array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), '')"
    return collapse_runs(docs).withColumn("longest", longest).selectExpr(
        "doc_id", "cast(size(runs) as bigint) n_runs", "-longest.start start", "longest.length length",
        "-longest.period period", "1000 * longest.length div -longest.period exponent_milli",
        f"sha2({lines}, 256) runs_sha256", "sha2(collapsed, 256) collapsed_sha256")
