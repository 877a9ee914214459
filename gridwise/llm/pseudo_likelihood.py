"""Document scores from a masked language model: how well both sides predict every word.

A small network sees the words around a position, two on each side, and
predicts the hidden one.  Frequent words are predicted themselves, all others
as one of some classes; a word's probability within its class follows from
its count, so the model knows every word of the corpus and grows with it.

Training masks every position of the corpus once: each task takes gradient
steps over its own documents, and the tasks' weights are averaged after each
round.  A document scores the sum of the conditional log-probabilities of
all its words, its pseudo-log-likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.llm.components import settle
from gridwise.llm.words import NOT_SPACE, blocks, mix, utf8, word_hashes, word_spans

#: Frequent words are tokens; all others share hashed ones, their classes.
FREQUENT, SHARED = 191, 64
TOKENS = FREQUENT + SHARED + 1
_OUTSIDE = TOKENS - 1
HIDDEN = 16
WINDOW = (-2, -1, 1, 2)
#: Each round masks an equal share of the positions; together they mask all.
ROUNDS = 2
_STEP, _BATCH = 0.5, 256
#: Weights from the words around to the hidden values, and from those and a bias to the tokens.
_SHAPES = ((len(WINDOW), TOKENS, HIDDEN), (HIDDEN + 1, TOKENS))
_PLACES, _ONES = np.arange(len(WINDOW))[:, None] * TOKENS, np.ones(TOKENS, np.float32)
_PIECE = 4096
#: Occurrences of rarer words that are counted in one task, and that are gathered before they are sent.
_COUNTED, _GATHERED = 4_000_000, 1_000_000


class WindowNetwork:
    """Words around a position -> log-probabilities of the token in it."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        around, out = np.split(weights, [int(np.prod(_SHAPES[0]))])
        self.around, self.out = around.reshape(_SHAPES[0]), out.reshape(_SHAPES[1])

    def hidden(self, context: np.ndarray) -> np.ndarray:
        """Hidden values, and a one for the bias."""
        values = np.ones((context.shape[1], HIDDEN + 1), self.weights.dtype)
        rows = (context + _PLACES).ravel()
        sums = self.around.reshape(-1, HIDDEN).take(rows, axis=0).reshape(len(WINDOW), -1, HIDDEN).sum(axis=0)
        np.tanh(sums, out=values[:, :HIDDEN])
        return values

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        logits = self.hidden(context) @ self.out
        own = logits[np.arange(len(target)), target]
        return own - np.log(np.exp(logits, out=logits) @ _ONES)

    def learn(self, context: np.ndarray, target: np.ndarray) -> None:
        """One gradient step."""
        hidden = self.hidden(context)
        error = hidden @ self.out
        np.exp(np.minimum(error, 50, out=error), out=error)
        total = error @ _ONES
        error[np.arange(len(target)), target] -= total
        # Dividing the narrow side of the products by the totals spares a pass over all errors.
        scale = (_STEP / len(target) / total)[:, None]
        back = (error @ self.out[:HIDDEN].T) * scale * (1 - hidden[:, :HIDDEN] ** 2)
        self.out -= (hidden * scale).T @ error
        cells = (context + _PLACES)[:, :, None] * HIDDEN + np.arange(HIDDEN)
        moved = np.bincount(cells.ravel(), np.broadcast_to(back * 4, cells.shape).ravel(), self.around.size)
        self.around -= moved.reshape(self.around.shape).astype(self.around.dtype)


def first_weights(token_counts: np.ndarray) -> np.ndarray:
    """Small random weights around a network that predicts every token by its frequency."""
    random = np.random.default_rng(3)
    weights = random.standard_normal(sum(int(np.prod(s)) for s in _SHAPES)) * 0.1
    weights[-TOKENS:] = np.log((token_counts + 0.5) / (token_counts + 0.5).sum())
    return weights.astype(np.float32)


def tokens(column: pa.Array, frequent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: the tokens, each text's first (one more at the end), what stands around every token, and the words."""
    for _, data, ends in blocks(*utf8(column)):
        first, last, texts = word_spans(data, ends, NOT_SPACE)
        words = word_hashes(data, first, last)
        at = np.minimum(np.searchsorted(frequent, words), max(0, len(frequent) - 1))
        found = FREQUENT + (words % np.uint64(SHARED)).astype(np.int64)
        if len(frequent):
            found = np.where(frequent[at] == words, at, found)
        owner = np.repeat(np.arange(len(ends) - 1), np.diff(texts))
        context = np.full((len(WINDOW), len(found)), _OUTSIDE)
        for k, offset in enumerate(WINDOW):
            a, b = (slice(-offset, None), slice(None, offset)) if offset < 0 else (slice(None, -offset), slice(offset, None))
            context[k, a] = np.where(owner[a] == owner[b], found[b], _OUTSIDE)
        yield found, texts, context, words


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` for the hash of every word of ``docs (text)``; tasks count their own words first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0, np.uint64)]
            for _, data, ends in blocks(*utf8(batch.column(0))):
                first, last, _ = word_spans(data, ends, NOT_SPACE)
                parts.append(word_hashes(data, first, last))
            words, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n, pa.int64())], ["word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vocabulary(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the frequent words of ``docs (text)``, and how often each token occurs."""
    words = settle(word_counts(docs))
    top = sorted((np.uint64(r["word"] % (1 << 64)), r["n"]) for r in words.orderBy(F.desc("n"), "word").limit(FREQUENT).collect())
    counts = np.zeros(TOKENS)
    for token, n in words.groupBy(F.expr(f"pmod(word, {SHARED})")).agg(F.sum("n")).collect():
        counts[FREQUENT + token] = n
    for token, (word, n) in enumerate(top):
        counts[token] = n
        counts[FREQUENT + int(word % np.uint64(SHARED))] -= n
    return np.array([word for word, _ in top], np.uint64), counts


def train(docs: DataFrame, frequent: np.ndarray, token_counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the network after every position of ``docs (text)`` was masked once, in ``rounds`` shares."""
    weights, context = first_weights(token_counts), docs.sparkSession.sparkContext
    for number in range(rounds):
        shared = context.broadcast((weights, frequent))

        def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, known = shared.value
            network, seen = WindowNetwork(start.copy()), 0
            for batch in batches:
                for found, _, around, _ in tokens(batch.column(0), known):
                    # A random order, the same in all rounds, so that one step sees many texts.
                    masked = np.argsort(mix(np.arange(len(found), dtype=np.uint64)))[number::rounds]
                    for at in range(0, len(masked), _BATCH):
                        part = masked[at:at + _BATCH]
                        network.learn(around[:, part], found[part])
                    seen += len(masked)
            if seen:
                # The mean is weighted by what each task has seen; pieces let several tasks add it up.
                pieces = [network.weights[k:k + _PIECE].astype(np.float64) * seen for k in range(0, len(start), _PIECE)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(pieces)), pa.int32()), pa.array([float(seen)] * len(pieces)),
                     pa.array([p.tobytes() for p in pieces], pa.binary())], ["piece", "seen", "weights"])

        def add(table: pa.Table) -> pa.Table:
            order = np.argsort(np.array(table.column("weights").to_pylist(), object), kind="stable")
            parts = table.column("weights").take(pa.array(order)).to_pylist()
            total = np.zeros(len(parts[0]) // 8)
            for part in parts:
                total += np.frombuffer(part)
            total /= sum(table.column("seen").to_pylist())
            return pa.table({"piece": table.column("piece")[:1], "weights": pa.array([total.tobytes()], pa.binary())})

        learnt = (docs.select(F.col("text").cast("string")).mapInArrow(steps, "piece int, seen double, weights binary")
                  .groupBy("piece").applyInArrow(add, "piece int, weights binary").collect())
        for piece, values in learnt:
            weights[piece * _PIECE:piece * _PIECE + len(values) // 8] = np.frombuffer(values)
    return weights


def _by_word(words: np.ndarray, rows: np.ndarray, parts: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Occurrences of words in rows, for each part of the words: distinct words, how often each occurs, and the rows."""
    order = np.lexsort((words, words % np.uint64(parts)))
    words, rows = words[order], rows[order].astype(np.int32)
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(words)), bool), words[1:] != words[:-1]]))
    distinct, n = words[first], np.diff(first, append=len(words)).astype(np.int32)
    part = (distinct % np.uint64(parts)).astype(np.int64)
    cut = np.flatnonzero(np.diff(part, prepend=-1))
    for a, b in zip(cut.tolist(), [*cut[1:].tolist(), len(part)]):
        stop = first[b] if b < len(first) else len(rows)
        yield int(part[a]), distinct[a:b].tobytes(), n[a:b].tobytes(), rows[first[a]:stop].tobytes()


_SCORED = ["doc_id", "n_tokens", "log_probability"]
_SCORED_TYPES = "doc_id long, n_tokens long, log_probability double"
_SCORED_LIST = f"array<struct<{_SCORED_TYPES}>>"
_LIST = pa.list_(pa.struct([(_SCORED[0], pa.int64()), (_SCORED[1], pa.int64()), (_SCORED[2], pa.float64())]))


def _add_counts(table: pa.Table) -> pa.Table:
    """For each chunk of documents, those that hold words of this part and the sums of the logarithms of their counts."""
    held = [(np.frombuffer(words, np.uint64), np.frombuffer(n, np.int32), np.frombuffer(rows, np.int32))
            for words, n, rows in zip(*(table.column(k).to_pylist() for k in ("words", "n", "rows")))]
    known, which = np.unique(np.concatenate([x[0] for x in held]), return_inverse=True)
    logs = np.log(np.maximum(1, np.bincount(which, np.concatenate([x[1] for x in held]), len(known))))[which]
    packed_rows, packed_sums, at = [], [], 0
    for words, n, rows in held:
        found, place = np.unique(rows, return_inverse=True)
        packed_rows.append(found.tobytes())
        packed_sums.append(np.bincount(place, np.repeat(logs[at:at + len(words)], n), len(found)).tobytes())
        at += len(words)
    return pa.table({"base": table.column("base"), "rows": pa.array(packed_rows, pa.binary()),
                     "sums": pa.array(packed_sums, pa.binary()), "scored": table.column("scored")})


def _finish_chunk(table: pa.Table) -> pa.Table:
    """The documents of a chunk with all parts of their sums."""
    doc_id, n_tokens, total = pc.list_flatten(table.column("scored").combine_chunks()).flatten()
    total = total.to_numpy(zero_copy_only=False).copy()
    # In a fixed order, so that a rerun adds up to the same bits.
    for rows, sums in sorted(zip(table.column("rows").to_pylist(), table.column("sums").to_pylist())):
        total[np.frombuffer(rows, np.int32)] += np.frombuffer(sums)
    return pa.table([doc_id, n_tokens, pa.array(total)], names=_SCORED)


def score_documents(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(doc_id, n_tokens, log_probability, per_token)`` for every row of ``docs (doc_id, text)``.

    ``log_probability`` sums the natural logarithms over all words of the
    text, ``per_token`` is their mean.  A word outside the frequent ones has
    the probability of its class, given the words around, times its share of
    the class's occurrences.  Word counts and network come from the same
    documents; the counts stay distributed.  Texts that are null, empty or
    blank have no tokens, probability 0 (in logarithms) and no mean.  Rows
    are scored one by one, repeated ones alike; other columns are ignored; an
    empty table gives an empty result.
    """
    frequent, token_counts = vocabulary(docs)
    class_logs = np.log(np.maximum(1, token_counts))
    class_logs[:FREQUENT] = 0
    parts = 1 + int(token_counts[FREQUENT:].sum()) // _COUNTED
    shared = docs.sparkSession.sparkContext.broadcast((train(docs, frequent, token_counts, rounds), frequent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known = shared.value
        network, task = WindowNetwork(weights), TaskContext.get().partitionId()
        base = task << 40  # chunks are numbered within their task
        scored, rare, owners = [], [], []

        def send() -> pa.RecordBatch:
            rows = [(part, base, *packed, []) for part, *packed in _by_word(np.concatenate(rare), np.concatenate(owners), parts)]
            rows.append((task % parts, base, b"", b"", b"", scored))
            kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), _LIST]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
                                              ["part", "base", "words", "n", "rows", "scored"])

        for batch in batches:
            ids, row = batch.column(0).to_pylist(), 0
            for found, texts, around, words in tokens(batch.column(1), known):
                total = np.zeros(len(found) + 1)
                for at in range(0, len(found), _BATCH):
                    part = slice(at, at + _BATCH)
                    total[1:][part] = network.log_probabilities(around[:, part], found[part])
                total[1:] -= class_logs[found]
                total = np.cumsum(total)
                n, sums = np.diff(texts), total[texts[1:]] - total[texts[:-1]]
                outside = found >= FREQUENT
                rare.append(words[outside])
                owners.append(np.repeat(np.arange(len(n)) + len(scored), n)[outside])
                scored += zip(ids[row:row + len(n)], n.tolist(), sums.tolist())
                row += len(n)
                if sum(map(len, rare)) >= _GATHERED:
                    yield send()
                    base += 1
                    scored, rare, owners = [], [], []
        if scored:
            yield send()

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, f"part int, base long, words binary, n binary, rows binary, scored {_SCORED_LIST}")
            .groupBy("part").applyInArrow(_add_counts, f"base long, rows binary, sums binary, scored {_SCORED_LIST}")
            .groupBy("base").applyInArrow(_finish_chunk, _SCORED_TYPES)
            .withColumn("per_token", F.expr("case when n_tokens > 0 then log_probability / n_tokens end")))
