"""Removal of long passages that occur anywhere else, by a distributed suffix sort.

Any two equal passages of ``LENGTH`` bytes hold the same anchor: the stretch
of ``ANCHOR`` bytes with the smallest hash.  Only suffixes that start at
anchors are sorted.  Every task sorts its own, sends them front-coded by key
range, and loser trees merge the runs; neighbours that share a whole anchor
mark the places where passages may repeat.

The exact borders follow from the texts around those places.  Windows of
``LENGTH`` bytes with the same anchor stand next to each other; if the whole
stretch that they cover occurs twice, all of them repeat.  Only where
stretches differ are single windows compared.

Passages can also be measured in words.  A text then stands for the hashes of
its words, eight bytes each, so that ``LENGTH`` bytes are ``PASSAGE_WORDS`` words.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwise.llm.components import settle, stored
from gridwise.llm.suffix_runs import front_code, repeated_strings
from gridwise.llm.words import _INVERSE, _PRIME, BYTE_VALUES, NOT_SPACE, mix, powers, utf8, word_hashes, word_spans

LENGTH = 400
PASSAGE_WORDS = LENGTH // 8
ANCHOR = 100
#: Anchors of this length bound the stretches whose borders are compared; longer ones leave fewer single windows.
BORDER_ANCHOR = 200
#: Suffixes gathered before a task sends a run, and bytes of stretches before it sends them.
_RUN, _BLOCK = 50_000, 8_000_000
_FILTER_BITS = 1 << 27
_SPLIT_SAMPLE = 2_000


def _slide(x: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """The smallest or largest value of every ``width`` neighbours."""
    n = len(x) - width + 1
    rows = np.concatenate([x, np.full(-len(x) % width, fill, np.uint64)]).reshape(-1, width)
    after = pick.accumulate(rows, axis=1).ravel()
    before = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(before[:n], after[width - 1:width - 1 + n])


class Hashed:
    """Hashes of all stretches of a text."""

    def __init__(self, data: np.ndarray):
        self.data, self.total = data, np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(_PRIME, len(data)), out=self.total[1:])
        self.back = powers(_INVERSE, len(data) + 1)

    def stretches(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.total[stop] - self.total[start]) * self.back[start])

    def grams(self, size: int) -> np.ndarray:
        return mix((self.total[size:] - self.total[:-size]) * self.back[:len(self.data) - size + 1])

    def anchors(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The anchor hash of every window of LENGTH bytes, and places and hashes of all anchors.

        Every place counts at which the smallest hash of some window stands.
        """
        grams = mix((self.total[size:] - self.total[:-size]) * self.back[:len(self.data) - size + 1])
        width = LENGTH - size + 1
        least = _slide(grams, width, np.minimum, (1 << 64) - 1)
        around = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        places = np.flatnonzero(grams == _slide(around, width, np.maximum, 0))
        return least, places, grams[places]


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and bytes of every text that is long enough."""
    data, ends = utf8(batch.column(column))
    for k in np.flatnonzero(np.diff(ends) >= LENGTH).tolist():
        yield k, data[ends[k]:ends[k + 1]]


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word of a text."""
    return word_spans(data, np.array([0, len(data)]), NOT_SPACE)[:2]


def _worded(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and word hashes, as bytes, of every text that has enough words."""
    data, ends = utf8(batch.column(column))
    for k in np.flatnonzero(np.diff(ends) >= 2 * PASSAGE_WORDS - 1).tolist():
        text = data[ends[k]:ends[k + 1]]
        first, last = _words(text)
        if len(first) >= PASSAGE_WORDS:
            yield k, word_hashes(text, first, last, BYTE_VALUES).view(np.uint8)


#: How the texts of a batch are read: as they are, or as the hashes of their words.
_Reader = Callable[[pa.RecordBatch, int], Iterator[tuple[int, np.ndarray]]]


def _anchor_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[Counter]:
    """The anchors of a task's texts with their counts, some hundred thousand at a time."""
    held: Counter = Counter()
    for batch in batches:
        for _, data in _texts(batch, 0):
            raw = data.tobytes()
            held.update([raw[p:p + ANCHOR] for p in Hashed(data).anchors(ANCHOR)[1].tolist()])
            if len(held) >= _RUN:
                yield held
                held = Counter()
    if held:
        yield held


def repeated_anchors(docs: DataFrame) -> DataFrame:
    """``(anchor)``: hashes of the anchors that occur twice or more in ``docs (text)``."""
    spark = docs.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("text")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _anchor_strings(batches):
            yield pa.RecordBatch.from_arrays([pa.array([x[:16] for x in sorted(held)[::16]], pa.binary())], ["key"])

    # Some thousand keys that cut the key space evenly; they affect the balance, not the result.
    share = min(1.0, _SPLIT_SAMPLE / max(1, docs.count()))
    keys = sorted(bytes(r[0]) for r in texts.sample(share, 5).mapInArrow(sample, "key binary").collect())
    cuts = sorted({keys[len(keys) * k // parts] for k in range(1, parts)}) if keys else []

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _anchor_strings(batches):
            strings = sorted(held)
            borders = [0, *np.searchsorted(np.array(strings, object), cuts).tolist(), len(strings)]
            rows = [(part, front_code(strings[a:b], [held[x] > 1 for x in strings[a:b]]))
                    for part, (a, b) in enumerate(zip(borders, borders[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                              pa.array([r[1] for r in rows], pa.binary())], ["part", "run"])

    def merge(table: pa.Table) -> pa.Table:
        found = b"".join(repeated_strings(table.column("run").to_pylist(), ANCHOR))
        strings = BYTE_VALUES[np.frombuffer(found, np.uint8)].reshape(-1, ANCHOR)
        hashes = mix((strings * powers(_PRIME, ANCHOR)).sum(axis=1, dtype=np.uint64))
        return pa.table({"anchor": pa.array(hashes.view(np.int64))})

    return texts.mapInArrow(runs, "part int, run binary").groupBy("part").applyInArrow(merge, "anchor long")


def _document_anchors(batches: Iterator[pa.RecordBatch], read: _Reader) -> Iterator[pa.RecordBatch]:
    """(id, digest, text) -> one row for each distinct anchor of a text, with its number of places."""
    for batch in batches:
        rows, found, places = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for k, data in read(batch, 2):
            own, n = np.unique(Hashed(data).anchors(ANCHOR)[2], return_counts=True)
            found.append(own)
            places.append(n)
            rows += [k] * len(own)
        owners = batch.select([0, 1]).take(pa.array(rows, pa.int32()))
        yield pa.RecordBatch.from_arrays([*owners.columns, pa.array(np.concatenate(found).view(np.int64)),
                                          pa.array(np.concatenate(places))], ["id", "digest", "anchor", "n"])


def _stretches(batches: Iterator[pa.RecordBatch], read: _Reader) -> Iterator[pa.RecordBatch]:
    """(id, digest, text, anchors) -> stretches of windows that hold a repeated anchor and share a border anchor."""
    for batch in batches:
        rows, columns = [], [[np.zeros(0, np.uint64)] for _ in range(4)]
        wanted = batch.column(3)
        for k, data in read(batch, 2):
            text = Hashed(data)
            may = np.isin(text.anchors(ANCHOR)[0], np.array(wanted[k].as_py(), np.int64).view(np.uint64))
            border, places, _ = text.anchors(BORDER_ANCHOR)
            change = (border[1:] != border[:-1]) | (may[1:] != may[:-1])
            # A window that starts past an anchor takes the next one, even if it is equal.
            change[places[places < len(change)]] = True
            cut = np.flatnonzero(change) + 1
            first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(may)]]) - 1
            first, last = first[may[first]], last[may[first]]
            for column, values in zip(columns, (first, last, border[first], text.stretches(first, last + LENGTH))):
                column.append(values.astype(np.uint64))
            rows += [k] * len(first)
        owners = batch.select([0, 1]).take(pa.array(rows, pa.int32()))
        first, last, border, whole = (np.concatenate(x).view(np.int64) for x in columns)
        yield pa.RecordBatch.from_arrays([*owners.columns, pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)),
                                          pa.array(border), pa.array(whole)], ["id", "digest", "first", "last", "border", "whole"])


def _spans(owner: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first and last of each row of consecutive starts."""
    order = np.lexsort((start, owner))
    owner, start = owner[order], start[order]
    cut = np.flatnonzero((owner[1:] != owner[:-1]) | (start[1:] != start[:-1] + 1)) + 1
    first = np.concatenate([np.zeros(min(1, len(start)), np.int64), cut])
    last = np.concatenate([cut, np.full(min(1, len(start)), len(start))]) - 1
    return owner[first], start[first], start[last]


#: A stretch that is compared window by window; its text follows in the same order.
_STRETCH = np.dtype([("id", "<i8"), ("digest", "<i8"), ("first", "<i4"), ("n", "<i4")])


def _open_texts(parts: int, read: _Reader):
    """(id, digest, text, stretches) -> the texts of the stretches, packed by the part that their border belongs to."""
    def send(found: dict[int, list[tuple]]) -> pa.RecordBatch:
        rows = []
        for part, stretches in found.items():
            # Texts around one border are much alike; side by side they take little room.
            stretches.sort(key=lambda x: x[0])
            heads = np.array([x[1] for x in stretches], _STRETCH).tobytes()
            text = b"".join([x[2] for x in stretches])
            rows.append((part, len(stretches), pa.compress(heads, "zstd", asbytes=True), len(text), pa.compress(text, "zstd", asbytes=True)))
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)],
                                          ["part", "n", "heads", "size", "texts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple]] = defaultdict(list)
        held = 0
        for batch in batches:
            ids, digests, stretches = (batch.column(k) for k in (0, 1, 3))
            for k, data in read(batch, 2):
                for x in stretches[k].as_py():
                    first, n = x["first"], x["last"] + 1 - x["first"]
                    text = data[first:first + n + LENGTH - 1].tobytes()
                    found[x["border"] % parts].append((x["border"], (ids[k].as_py(), digests[k].as_py(), first, n), text))
                    held += len(text)
                if held >= _BLOCK:
                    yield send(found)
                    found, held = defaultdict(list), 0
        if held:
            yield send(found)
    return run


def _repeated_windows(table: pa.Table) -> pa.Table:
    """Windows that several stretches of a part hold, as spans of starts."""
    heads, hashes = [], []
    for n, packed, size, texts in zip(*(table.column(k).to_pylist() for k in ("n", "heads", "size", "texts"))):
        own = np.frombuffer(pa.decompress(packed, n * _STRETCH.itemsize, "zstd"), _STRETCH)
        text = Hashed(np.frombuffer(pa.decompress(texts, size, "zstd"), np.uint8))
        start = np.arange(own["n"].sum()) + np.repeat(np.arange(n) * (LENGTH - 1), own["n"])
        heads.append(own)
        hashes.append(text.stretches(start, start + LENGTH))
    whole = np.concatenate(hashes)
    order = np.argsort(whole)
    same = whole[order][1:] == whole[order][:-1]
    many = np.zeros(len(whole), bool)
    many[order[1:][same]] = many[order[:-1][same]] = True
    own = np.concatenate(heads)
    owner = np.repeat(np.arange(len(own)), own["n"])
    start = np.arange(len(whole)) - np.repeat(np.cumsum(own["n"], dtype=np.int64) - own["n"], own["n"]) + own["first"][owner]
    owner, first, last = _spans(owner[many], start[many])
    return pa.table({"id": own["id"][owner], "digest": own["digest"][owner],
                     "first": first.astype(np.int32), "last": last.astype(np.int32)})


def may_be_among(keys: DataFrame) -> Column:
    """Whether a row's ``digest`` may be one of ``keys (digest)``: always if it is, seldom if not.

    A bitmap of fixed size (16 MB) holds the keys, so that texts which a join
    would drop are mostly dropped before they travel.  With very many keys
    it lets more texts through, and the join decides as ever.
    """
    rows = (keys.selectExpr(f"pmod(digest, {_FILTER_BITS}) at").groupBy(F.expr("at div 64").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("bits")).toArrow())
    bitmap = np.zeros(_FILTER_BITS // 64, np.uint64)
    bitmap[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    shared = keys.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def among(digest: pd.Series) -> pd.Series:
        at = digest.to_numpy(np.int64) % _FILTER_BITS
        return pd.Series((shared.value[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1)

    return among("digest")


def _removed_bytes(text: np.ndarray, found: list[dict]) -> tuple[list[int], list[int]]:
    """Start and end of every span of windows; one of words reaches to the word after it."""
    first = [x["first"] for x in found if not x["worded"]]
    stop = [x["last"] + LENGTH for x in found if not x["worded"]]
    worded = [x for x in found if x["worded"]]
    if worded:
        borders = np.append(_words(text)[0], len(text))
        first += borders[[-(-x["first"] // 8) for x in worded]].tolist()
        stop += borders[[(x["last"] + LENGTH) // 8 for x in worded]].tolist()
    return first, stop


def _cut(keep_text: bool):
    """(doc_id, text, spans, carried) -> what is left of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, digests, texts = [], [], [], []
            data, ends = utf8(batch.column(1))
            for k, found in enumerate(batch.column(2).to_pylist()):
                text = data[ends[k]:ends[k + 1]]
                change = np.zeros(len(text) + 1, np.int32)
                first, stop = _removed_bytes(text, found or ())
                np.add.at(change, first, 1)
                np.add.at(change, stop, -1)
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum()))
                left = text[~gone].tobytes()
                digests.append(hashlib.sha256(left).hexdigest())
                # Characters that lost some of their bytes go as a whole.
                texts.append(left.decode("utf-8", "ignore") if keep_text else None)
            columns = [batch.column(0), pa.array(np.diff(ends)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                       pa.array(digests, pa.string()), pa.array(texts, pa.string()), *batch.columns[3:]]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text", *batch.schema.names[3:]]
            yield pa.RecordBatch.from_arrays(columns, names)
    return run


def _repeated_spans(texts: DataFrame, read: _Reader) -> DataFrame:
    """``(id, digest, first, last)``: spans of windows of ``texts (id, digest, text)`` that also start elsewhere."""
    keys = ["id", "digest"]
    owned = texts.mapInArrow(lambda batches: _document_anchors(batches, read), "id long, digest long, anchor long, n long")
    # Word hashes do not pack as strings do, so of those only the anchors' own hashes travel.
    repeated = (repeated_anchors(texts) if read is _texts else
                owned.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))
    marked = settle(owned.join(repeated, "anchor").groupBy(*keys).agg(F.collect_set("anchor").alias("anchors")))
    stretches = stored(texts.where(may_be_among(marked)).join(marked, keys).select(*keys, "text", "anchors").mapInArrow(
        lambda batches: _stretches(batches, read), "id long, digest long, first int, last int, border long, whole long"))

    kinds = stretches.groupBy("border", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct(*keys, "first", "last")).alias("one"))
    whole = stretches.join(kinds.where("n > 1").select("border", "whole"), ["border", "whole"]).select(*keys, "first", "last")
    # Where stretches with one border anchor differ, one of each kind is looked at window by window.
    mixed = kinds.groupBy("border").count().where("count > 1").select("border")
    open_ones = settle(kinds.join(mixed, "border").select("one.*", "border").groupBy(*keys)
                       .agg(F.collect_list(F.struct("first", "last", "border")).alias("stretches")))
    parts = 2 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    apart = (texts.where(may_be_among(open_ones)).join(open_ones, keys).select(*keys, "text", "stretches")
             .mapInArrow(_open_texts(parts, read), "part int, n int, heads binary, size long, texts binary")
             .groupBy("part").applyInArrow(_repeated_windows, "id long, digest long, first int, last int"))
    return whole.union(apart)


def remove_repeated_passages(docs: DataFrame, keep_text: bool = False, carry: tuple[str, ...] = (),
                             by_words: bool = False) -> DataFrame:
    """Every row of ``docs (doc_id, text)`` without the passages that also occur elsewhere.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts at
    another place, in the same document or another; strings are judged on
    the texts as given and never cross documents.  With ``by_words`` a word
    also goes, and the white space after it, if ``PASSAGE_WORDS`` consecutive
    words that hold it also stand at another place, whatever separates them
    and however few bytes they have.  Returns ``doc_id, n_bytes, n_removed,
    n_spans, kept_sha256``, and with ``keep_text`` also ``kept_text``.  The
    string columns named in ``carry`` follow unchanged.

    Null texts count as empty; texts that are too short for such a passage
    stay as they are.  A repeated row is another document with the same text;
    rows without a doc_id are documents like any other.  Other columns
    are ignored; an empty table gives an empty result.
    """
    keys, carried = ["id", "digest"], [f"carried_{k}" for k in range(len(carry))]
    texts = docs.selectExpr("cast(doc_id as long) doc_id", f"coalesce(cast(doc_id as long), {-(1 << 63) + 1}) id",
                            "coalesce(cast(text as string), '') text", *[f"`{name}` {own}" for name, own in zip(carry, carried)]
                            ).selectExpr("doc_id", "id", "xxhash64(text) digest", "text", *carried)

    def found(shortest: int, read: _Reader) -> DataFrame:
        long = texts.where(f"octet_length(text) >= {shortest}").select(*keys, "text")
        return _repeated_spans(long, read).withColumn("worded", F.lit(read is _worded))

    repeated = found(LENGTH, _texts)
    if by_words:
        repeated = repeated.union(found(2 * PASSAGE_WORDS - 1, _worded))
    spans = settle(repeated.groupBy(*keys).agg(F.collect_set(F.struct("first", "last", "worded")).alias("spans")))

    # Only texts that lose something travel; all others are described where they are read.
    touched = may_be_among(spans)
    cut = (texts.where(touched).join(spans, keys, "left").select("doc_id", "text", "spans", *carried).mapInArrow(
        _cut(keep_text), ", ".join(["doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string",
                                    *[f"{own} string" for own in carried]])))
    same = texts.where(~touched).selectExpr("doc_id", "cast(octet_length(text) as long) n_bytes", "0L n_removed", "0L n_spans",
                                            "sha2(text, 256) kept_sha256", "text kept_text", *carried)
    return cut.union(same).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept_text"] * keep_text,
                                  *[F.col(own).alias(name) for name, own in zip(carry, carried)])
