"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Labelled examples are indexed by the words that tell the two labels apart.
The index is cut into blocks of examples and knows the largest weight of
every word in each block.  A query gets an upper bound for every block and
reads them from the highest bound down, until no unread block can hold a
nearer example than those found: the result is exact.  The neighbours vote
with their similarity.  All words that are not indexed share one component,
so a single telling word weighs less in a long text than in a short one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.llm.near_duplicates import min_max_signature, shingle_sets
from gridwise.llm.samples import held_out, labelled_sample
from gridwise.llm.words import ALPHANUMERIC, blocks, utf8, word_hashes, word_spans

#: Labelled examples of each label that the index is built from.
EXAMPLES_PER_LABEL = 2000
INDEX_WORDS = 512
NEIGHBOURS = 15
BLOCK = 32
#: Standard errors by which a word's share must differ between the labels.
_CLEAR = 4.5
#: Least share of a label's examples that must hold an indexed word.
_SUPPORT = 0.01
#: Weight, per natural logarithm of their number, of the words that are not indexed.
_BACKGROUND = 1.0


def known_words(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: the words of each text, then text, vocabulary entry and count of every known word."""
    for _, data, ends in blocks(*utf8(column)):
        first, last, texts = word_spans(data, ends, ALPHANUMERIC)
        words = word_hashes(data, first, last)
        at = np.minimum(np.searchsorted(vocabulary, words), max(0, len(vocabulary) - 1))
        hit = np.flatnonzero(vocabulary[at] == words) if len(vocabulary) else np.zeros(0, np.int64)
        text = np.searchsorted(texts, hit, "right") - 1
        pairs, counts = np.unique(text * len(vocabulary) + at[hit], return_counts=True)
        yield np.diff(texts), pairs // max(1, len(vocabulary)), pairs % max(1, len(vocabulary)), counts


def first_of_copies(texts: pa.Array) -> np.ndarray:
    """Which texts are no near copies of an earlier one; a group of copies is one piece of evidence."""
    seen: set[tuple[int, int]] = set()
    fresh = []
    for shingles in shingle_sets(texts):
        values = {*enumerate(min_max_signature(shingles, 8).tolist())} if len(shingles) else set()
        fresh.append(len(values & seen) < 3)
        seen |= values
    return np.array(fresh, bool)


def telling_words(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Sorted hashes of the words whose document share differs clearly between the labels."""
    held: tuple[Counter, Counter] = Counter(), Counter()
    row = 0
    for _, data, ends in blocks(*utf8(texts)):
        first, last, bounds = word_spans(data, ends, ALPHANUMERIC)
        words = word_hashes(data, first, last)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            held[int(labels[row])].update(np.unique(words[a:b]).tolist())
            row += 1
    n = np.maximum(1, np.bincount(labels, minlength=2)[:2])
    words = np.array([*(held[0] | held[1])], np.uint64)
    share = np.array([[held[k][w] / n[k] for w in words.tolist()] for k in (0, 1)]).reshape(2, -1)
    both = (share * n[:, None]).sum(axis=0) / n.sum()
    clear = np.abs(share[1] - share[0]) / np.sqrt(np.maximum(both * (1 - both), 1e-4) * (1 / n).sum())
    best = np.lexsort((words, -clear))[:INDEX_WORDS]
    return np.sort(words[best[(clear[best] >= _CLEAR) & (share.max(axis=0)[best] >= _SUPPORT)]])


class BlockMaxIndex:
    """Examples as unit vectors, in blocks with the largest weight of each word."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray):
        # Examples with the same strongest word share blocks, which keeps the bounds tight.
        order = np.lexsort((ids, vectors[:, :-1].argmax(axis=1), vectors[:, :-1].any(axis=1)))
        self.ids, self.vectors, self.labels = ids[order], vectors[order], labels[order]
        starts = np.arange(0, len(order), BLOCK)
        self.most = np.maximum.reduceat(self.vectors, starts) if len(order) else np.zeros((0, vectors.shape[1]), np.float32)

    def nearest(self, query: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` most similar examples and their similarities, nearest first; of equal ones, any."""
        words = np.flatnonzero(query)
        weights, bounds = query[words], self.most[:, words] @ query[words]
        near, at = np.zeros(0, np.float32), np.zeros(0, np.int64)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if len(near) == k and bounds[block] <= near[-1]:
                break
            low = block * BLOCK
            found = self.vectors[low:low + BLOCK, words] @ weights
            near, at = np.concatenate([near, found]), np.concatenate([at, np.arange(low, low + len(found))])
            best = np.argsort(-near, kind="stable")[:k]
            near, at = near[best], at[best]
        return at, near

    def vote(self, query: np.ndarray) -> tuple[float, list[int]]:
        """The similarity-weighted share of label 1 among the neighbours, and the ids of the nearest three."""
        at, near = self.nearest(query)
        weight = near ** 4
        score = float(weight @ self.labels[at] / weight.sum()) if weight.any() else 0.0
        return min(1.0, score), self.ids[at[:3]].tolist()


def _weigh(n_words: np.ndarray, text: np.ndarray, word: np.ndarray, count: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit TF-IDF vectors of a block of texts; words that are not indexed share the last component."""
    vectors = np.zeros((len(n_words), len(idf) + 1), np.float32)
    vectors[text, word] = (1 + np.log(count)) * idf[word]
    vectors[:, -1] = 1e-3 + _BACKGROUND * np.log1p(n_words - np.bincount(text, count, len(n_words)))
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def score_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = EXAMPLES_PER_LABEL) -> DataFrame:
    """``(doc_id, held_out, score, predicted, evidence)`` for every row of ``docs (doc_id, text)``.

    Learns from ``labels (doc_id, toxic)`` of documents that are not held
    out, at most ``per_label`` of each label; document frequencies are
    counted over all documents.  ``evidence`` lists the nearest examples.

    A text without any indexed word, null and empty ones included, is as near
    to every example without one.  Without examples all scores are 0.  Null labels are left out;
    rows are scored one by one, repeated ones alike; other columns are
    ignored; an empty table gives an empty result.
    """
    context = docs.sparkSession.sparkContext
    sample = labelled_sample(docs, labels.where("toxic in (0, 1)"), "toxic", per_label).orderBy("doc_id").toArrow()
    sample = sample.filter(pa.array(first_of_copies(sample.column("text").combine_chunks())))
    texts = sample.column("text").combine_chunks()
    known = np.array(sample.column("label").to_pylist(), np.int64)
    vocabulary = telling_words(texts, known)
    words = context.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = np.zeros(len(words.value), np.int64), 0
        for batch in batches:
            for n_words, _, word, _ in known_words(batch.column(0), words.value):
                held += np.bincount(word, minlength=len(held))
                n += len(n_words)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(held))), pa.array([n, *held.tolist()], pa.int64())], ["word", "held"])

    # One row per indexed word, at most INDEX_WORDS and one.
    totals = dict(docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, held long")
                  .groupBy("word").agg(F.sum("held")).collect())
    idf = np.array([np.log((1 + totals.get(-1, 0)) / (1 + totals.get(k, 0))) + 1 for k in range(max(1, len(vocabulary)))], np.float32)
    parts = [_weigh(n, *found, idf) for n, *found in known_words(texts, vocabulary)]
    vectors = np.concatenate(parts) if parts else np.zeros((0, len(idf) + 1), np.float32)
    shared = context.broadcast(BlockMaxIndex(np.array(sample.column("doc_id").to_pylist(), np.int64), vectors, known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        plain = index.vote(np.eye(len(idf) + 1, dtype=np.float32)[-1])
        for batch in batches:
            scores: list[float] = []
            evidence: list[list[int]] = []
            for n_words, *found in known_words(batch.column(2), words.value):
                some = np.zeros(len(n_words), bool)
                some[found[0]] = True
                vectors = _weigh(n_words, *found, idf)
                for k, has_words in enumerate(some.tolist()):
                    score, near = index.vote(vectors[k]) if has_words else plain
                    scores.append(score)
                    evidence.append(near)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(scores, pa.float64()),
                 pa.array([int(x >= 0.5) for x in scores], pa.int32()), pa.array(evidence, pa.list_(pa.int64()))],
                ["doc_id", "held_out", "score", "predicted", "evidence"])

    return (docs.select(F.col("doc_id").cast("long"), held_out().alias("held_out"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int, evidence array<long>"))
