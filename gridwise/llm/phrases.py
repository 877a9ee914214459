"""Frequent phrases whose words belong together, per language.

Texts are counted in levels.  First all words; frequent ones get numbers, and
the texts are stored once more as runs of those numbers.  A phrase can only
be frequent if the phrases without its first and without its last word are.
So each further level takes the frequent phrases of the level before as
double-array tries, moves all positions of a run through them at once, and
counts only places where two such phrases overlap.  Counts are added up
within a task, then over all tasks.

Tries and word lists are broadcast in parts of bounded size.  A larger corpus
has more parts, which tasks go through one after the other.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.llm.double_array import DoubleArray
from gridwise.llm.words import blocks, mix, utf8, word_hashes, word_spans
from gridwise.sources.store import TableStore, default_store

LEAST = 100
LONGEST = 5
TOP = 2000
#: Words of one broadcast list and phrases of one broadcast trie: some 16 and 50 MB at most.
WORDS_PER_PART = 2_000_000
PHRASES_PER_PART = 500_000
#: Places that a task gathers before it counts them.
_GATHERED = 4_000_000

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_IN_WORD = ~_BREAKS
_IN_WORD[[0x20, 0x09]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _keyed_words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Blocks of ``batch (lang, text)``: bytes, starts and ends of words, their text, their keys, and where phrases break."""
    data, ends = utf8(batch.column(1))
    langs = batch.column(0).dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                      for x in langs.dictionary.to_pylist()], np.uint64)
    codes = np.asarray(langs.indices)
    for row, part, offsets in blocks(data, ends):
        first, last, starts = word_spans(part, offsets, _IN_WORD)
        text = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(starts))
        keys = mix(word_hashes(part, first, last) + salts[codes[text]]).view(np.int64)
        piece = np.cumsum(_BREAKS[part])[first] if len(part) else first
        breaks = (text[1:] != text[:-1]) | (piece[1:] != piece[:-1])
        yield part, first, last, langs.dictionary.take(pa.array(codes[text])) if len(text) else None, keys, breaks


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, first, last, langs, keys, _ in _keyed_words(batch):
            if langs is None:
                continue
            found, at, n = np.unique(keys, return_index=True, return_counts=True)
            low = _LOWER[part].tobytes()
            words = [low[a:b] for a, b in zip(first[at].tolist(), last[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [langs.take(pa.array(at)), pa.array(words, pa.binary()).cast(pa.string()), pa.array(found), pa.array(n)],
                ["lang", "word", "key", "n"])


def word_counts(docs: DataFrame, least: int) -> DataFrame:
    """``(lang, word, key, n)`` of every word that occurs ``least`` times; ``word`` is null for all others together."""
    counts = (docs.select(F.coalesce("lang", F.lit("und")), "text").mapInArrow(_count_words, "lang string, word string, key bigint, n bigint")
              .groupBy("lang", "word", "key").agg(F.sum("n").alias("n")))
    often = F.col("n") >= least
    return (counts.groupBy("lang", F.when(often, F.col("word")).alias("word"), F.when(often, F.col("key")).alias("key"))
            .agg(F.sum("n").alias("n")))


def _in_parts(rows: DataFrame, column: str, most: int) -> Iterator[list]:
    """The values of a column, fetched in parts of about ``most``."""
    parts = rows.count() // most + 1
    for part in range(parts):
        yield [r[0] for r in rows.where(F.pmod(F.xxhash64(column), F.lit(parts)) == part).select(column).collect()]


class _Numbers:
    """Numbers of the frequent words, from 1; 0 for any other."""

    def __init__(self, words: DataFrame):
        spark = words.sparkSession.sparkContext
        self.lists: list[Broadcast] = []
        self.first, n = [], 1
        for keys in _in_parts(words, "key", WORDS_PER_PART):
            self.lists.append(spark.broadcast(np.sort(np.array(keys, np.int64))))
            self.first.append(n)
            n += len(keys)
        self.n = n

    def of(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.zeros(len(keys), np.int32)
        for known, first in zip(self.lists, self.first):
            if len(known.value):
                at = np.minimum(np.searchsorted(known.value, keys), len(known.value) - 1)
                numbers += np.where(known.value[at] == keys, first + at, 0).astype(np.int32)
        return numbers


def _packed(rows: np.ndarray) -> pa.Array:
    """Each row of word numbers as a binary value of four bytes a word."""
    data = np.ascontiguousarray(rows, ">i4")
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * rows.shape[1]), len(rows), [None, pa.py_buffer(data)]).cast(pa.binary())


def _number_texts(numbers: _Numbers):
    """Texts as runs of word numbers, with single zeros where no phrase can go on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, keys, breaks in _keyed_words(batch):
                words = np.insert(numbers.of(keys), np.flatnonzero(breaks) + 1, 0)
                words = words[(words > 0) | np.append(words[1:] > 0, False)]
                if len(words):
                    yield pa.RecordBatch.from_arrays([pa.array([words.tobytes()], pa.binary())], ["words"])
    return run


def _count_phrases(tries: list[Broadcast], length: int):
    """Phrases of ``length`` words whose shorter parts are all frequent, with their counts."""
    def summed(places: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        codes = np.concatenate([code for code, _ in places])
        _, at, n = np.unique(codes, return_index=True, return_counts=True)
        rows = np.concatenate([row for _, row in places])[at]
        return pa.RecordBatch.from_arrays([_packed(rows), pa.array(n)], ["phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, held = [], 0
        for batch in batches:
            for value in batch.column(0):
                words = np.frombuffer(value.as_buffer(), np.int32)
                if len(words) < length:
                    continue
                if length == 2:
                    states = words.astype(np.int64)
                else:
                    states, before = np.zeros(len(words), np.int64), 0
                    for trie in tries:
                        own = trie.value.states(words, length - 1)
                        states += np.where(own > 0, own + before, 0)
                        before += trie.value.size
                at = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
                places.append((states[at] << 32 | states[at + 1], np.lib.stride_tricks.sliding_window_view(words, length)[at]))
                held += len(at)
                if held > _GATHERED:
                    yield summed(places)
                    places, held = [], 0
        if held:
            yield summed(places)
    return run


def _tries(phrases: DataFrame, length: int, n_words: int) -> list[Broadcast]:
    spark = phrases.sparkSession.sparkContext
    return [spark.broadcast(DoubleArray(np.frombuffer(b"".join(part), ">i4").astype(np.int64).reshape(-1, length), n_words))
            for part in _in_parts(phrases, "phrase", PHRASES_PER_PART) if part]


def _numbered(numbers: _Numbers):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = numbers.of(np.asarray(batch.column("key")))
            yield pa.RecordBatch.from_arrays([_packed(own[:, None]), *[batch.column(c) for c in ("n", "lang", "word")]],
                                             ["phrase", "n", "lang", "word"])
    return run


def frequent_phrases(docs: DataFrame, store: TableStore, least: int = LEAST) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words ``(phrase, n, lang, word)``, phrases of two words and more ``(phrase, n)``, and words per language.

    ``phrase`` packs word numbers, four bytes each, so its parts are substrings.
    """
    name = f"phrases-{uuid.uuid4().hex[:8]}"
    store.overwrite(word_counts(docs, least), f"{name}-counts")
    counts = store.read(f"{name}-counts")
    words = counts.where("word is not null")
    numbers = _Numbers(words)
    store.overwrite(words.select("key", "n", "lang", "word").mapInArrow(
        _numbered(numbers), "phrase binary, n bigint, lang string, word string"), f"{name}-words")
    texts = docs.select(F.coalesce("lang", F.lit("und")), "text").mapInArrow(_number_texts(numbers), "words binary")
    store.overwrite(texts, f"{name}-texts")
    texts = store.read(f"{name}-texts")
    levels: list[DataFrame] = []
    for length in range(2, LONGEST + 1):
        tries = _tries(levels[-1], length - 1, numbers.n) if levels else []
        if levels and not tries:
            break
        found = (texts.mapInArrow(_count_phrases(tries, length), "phrase binary, n bigint")
                 .groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
        store.overwrite(found, f"{name}-{length}")
        levels.append(store.read(f"{name}-{length}"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    return store.read(f"{name}-words"), phrases, counts.groupBy("lang").agg(F.sum("n").alias("total"))


def _scored(words: DataFrame, phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with its language and its lowest-scoring cut."""
    part = words.select("phrase", "n").union(phrases)
    first = words.select(F.col("phrase").alias("first"), "lang")
    cuts = (phrases.withColumn("first", F.expr("substring(phrase, 1, 4)")).join(first, "first").join(totals, "lang")
            .selectExpr("lang", "total", "phrase", "n a", "explode(sequence(1, octet_length(phrase) div 4 - 1)) k")
            .selectExpr("*", "substring(phrase, 1, 4 * k) left_part", "substring(phrase, 4 * k + 1) right_part")
            .join(part.selectExpr("phrase left_part", "n l"), "left_part")
            .join(part.selectExpr("phrase right_part", "n r"), "right_part"))
    wide = "cast({} as decimal(19, 0))"
    score = f"(1000 * {wide.format('a')} * {wide.format('total')}) div ({wide.format('l')} * {wide.format('r')})"
    return (cuts.selectExpr("lang", "total", "phrase", "a", f"struct({score} as score, k, l, r) cut")
            .groupBy("lang", "total", "phrase", "a").agg(F.min("cut").alias("cut"))
            .selectExpr("lang", "phrase", "a", "cut.l", "cut.r", "total n", "cut.score"))


def mine_phrases(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language in ``docs (lang, text)`` by how far their words belong together.

    Texts are split into pieces at ``. , ; : ! ?`` and line breaks, and those
    at spaces and tabs into words; A-Z count as a-z.  Phrases have two to
    five words of one piece and occur ``least`` times or more.  ``score`` is
    1000 times the phrase's count over what chance would give its two
    parts, for the cut where that is lowest.  A phrase that only ever occurs
    inside a longer one is left out.

    A missing language is ``und``; null and empty texts hold no words;
    repeated rows count each time; other columns are ignored; an empty table
    gives an empty result.  Ties are ranked by count, then by the phrase.
    """
    words, phrases, totals = frequent_phrases(docs, default_store(docs.sparkSession), least)
    inner = phrases.where("octet_length(phrase) > 8").selectExpr(
        "n as longer", "explode(array(substring(phrase, 1, octet_length(phrase) - 4), substring(phrase, 5))) phrase")
    inner = inner.groupBy("phrase").agg(F.max("longer").alias("longer"))
    scored = _scored(words, phrases, totals).join(inner, "phrase", "left").where("longer is null or longer < a").drop("longer")
    # Texts of phrases are put together only for those that may be listed; equal ones all stay for the final order.
    best = scored.selectExpr("*", "rank() over (partition by lang order by score desc, a desc) as place").where(F.col("place") <= top)
    spelled = (best.selectExpr("*", "posexplode(transform(sequence(1, octet_length(phrase) div 4), k -> substring(phrase, 4 * k - 3, 4))) (at, one)")
               .join(words.selectExpr("phrase one", "word"), "one")
               .groupBy("lang", "phrase", "a", "l", "r", "n", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
               .selectExpr("lang", "array_join(words.word, ' ') phrase", "a", "l", "r", "n", "score"))
    return (spelled.selectExpr("lang", "row_number() over (partition by lang order by score desc, a desc, phrase) as rank",
                               "phrase", "a", "l", "r", "n", "score")
            .where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("bigint")))
