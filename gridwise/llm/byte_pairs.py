"""Byte-pair encoding with a segment tree over the ranks of adjacent pairs.

A piece of text starts as single bytes.  The tree holds the merge rank and
place of every adjacent pair; its root is the leftmost pair of the lowest
rank.  Merging it changes at most three leaves, so each step costs the
height of the tree.  Short pieces are merged many at a time, one tree per row
of an array; long ones each have a tree of their own.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split texts into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_NONE = np.int64(1 << 62)
#: Pieces longer than this many bytes get a tree of their own.
_SHORT = 64
#: Pieces remembered by a worker; when full, it starts anew.
_REMEMBERED = 400_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, as letter -> byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> dict:
    """Token bytes, merges and special tokens of a byte-level BPE file in JSON."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters, vocab = byte_letters(), spec["model"]["vocab"]
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    tokens = {i: bytes(letters[c] for c in t) for t, i in vocab.items() if t not in special}
    tokens |= {i: t.encode() for t, i in special.items()}
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], np.int64)
    first = np.zeros(256, np.int64)
    for letter, byte in letters.items():
        first[byte] = vocab[letter]
    return {"tokens": tokens, "pairs": pairs, "bytes": first, "special": special}


class PairEncoder:
    """Encodes pieces of text by one vocabulary, remembering those it has met."""

    def __init__(self, vocabulary: dict):
        pairs = vocabulary["pairs"]
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order.astype(np.int64), pairs[:, 2]
        self.first, self.tokens = vocabulary["bytes"], vocabulary["tokens"]
        self.special = vocabulary["special"]
        self.rank_of = {k: i for i, k in enumerate(keys.tolist())}
        self.split = regex.compile("|".join(regex.escape(x) for x in self.special) or r"(?!)")
        self.pieces = regex.compile(PIECES)
        #: Each piece's ids, joined by commas, and the bytes that these ids stand for.
        self.known: dict[str, tuple[str, bytes]] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0) & (left >= 0), self.ranks[at], _NONE >> 32)

    def _encode_short(self, words: list[bytes]) -> list[list[int]]:
        """Pieces of similar length, all merged in step: one tree in each row."""
        n, longest = len(words), max(map(len, words))
        width = 1 << max(1, (longest - 1).bit_length())
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(n, width)
        place = np.arange(width)
        size = np.fromiter(map(len, words), np.int64, n)[:, None]
        symbols = np.full((n, width + 1), -1, np.int64)
        symbols[:, :width] = np.where(place < size, self.first[raw], -1)
        # Column `width` stands for the end: no symbol, no neighbour.
        after = np.broadcast_to(np.minimum(np.arange(width + 1) + 1, width), (n, width + 1)).copy()
        before = np.broadcast_to(np.r_[width, np.arange(width)], (n, width + 1)).copy()
        tree = np.full((n, 2 * width), _NONE, np.int64)
        tree[:, width:] = self._rank(symbols[:, :width], symbols[:, 1:]) << 32 | place
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.arange(n)
        none = _NONE >> 32
        while len(rows := rows[tree[rows, 1] >> 32 < none]):
            top = tree[rows, 1]
            at, rank = top & 0xFFFFFFFF, top >> 32
            gone = after[rows, at]
            right = after[rows, gone]
            left = before[rows, at]
            symbols[rows, at] = self.merged[rank]
            symbols[rows, gone] = -1
            after[rows, at] = right
            before[rows, right] = at
            leaves = [(at, self._rank(symbols[rows, at], symbols[rows, right])), (gone, np.full(len(rows), none)),
                      (left, self._rank(symbols[rows, left], symbols[rows, at]))]
            for leaf, value in leaves:
                real = leaf < width
                row, node = rows[real], leaf[real] + width
                tree[row, node] = value[real] << 32 | leaf[real]
                for _ in range(width.bit_length() - 1):
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        return [[x for x in line if x >= 0] for line in symbols.tolist()]

    def _encode_long(self, word: bytes) -> list[int]:
        """One long piece with a tree of its own."""
        none, rank_of = int(_NONE), self.rank_of
        symbols = [*self.first[np.frombuffer(word, np.uint8)].tolist(), -1]
        n = len(word)
        width = 1 << n.bit_length()
        after, before = list(range(1, n + 2)), list(range(-1, n))

        def value(at: int) -> int:
            rank = rank_of.get(symbols[at] << 32 | symbols[after[at]]) if after[at] < n else None
            return none if rank is None else rank << 32 | at

        tree = [none] * width + [value(i) for i in range(n)] + [none] * (width - n)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            at, rank = tree[1] & 0xFFFFFFFF, tree[1] >> 32
            gone = after[at]
            symbols[at], symbols[gone] = int(self.merged[rank]), -1
            after[at] = after[gone]
            before[after[at]] = at
            for leaf in (gone, at, before[at]):
                if leaf < 0:
                    continue
                node = width + leaf
                tree[node] = none if leaf == gone else value(leaf)
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [x for x in symbols if x >= 0]

    def learn(self, pieces: set[str]) -> None:
        """Encode the pieces that are not known yet."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        groups: dict[int, list[str]] = {}
        for piece in pieces - self.known.keys():
            size = len(piece.encode())
            if size > _SHORT:
                self._remember(piece, self._encode_long(piece.encode()))
            else:
                groups.setdefault((size - 1).bit_length(), []).append(piece)
        for group in groups.values():
            for at in range(0, len(group), 20_000):
                part = group[at:at + 20_000]
                for piece, ids in zip(part, self._encode_short([x.encode() for x in part])):
                    self._remember(piece, ids)

    def _remember(self, piece: str, ids: list[int]) -> None:
        self.known[piece] = ",".join(map(str, ids)), b"".join(map(self.tokens.__getitem__, ids))

    def split_text(self, text: str) -> list[str]:
        """The pieces of a text; special tokens stand for themselves."""
        if not self.special or not self.split.search(text):
            return self.pieces.findall(text)
        found, at = [], 0
        for m in self.split.finditer(text):
            found += [*self.pieces.findall(text[at:m.start()]), m[0]]
            at = m.end()
        return found + self.pieces.findall(text[at:])

    def encode(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text, its ids joined by commas and the text decoded from them.

        Bytes that are not valid UTF-8 decode to replacement characters.
        """
        split = [self.split_text(x) for x in texts]
        fresh = set().union(*split)
        for name in self.special.keys() & fresh:
            fresh.discard(name)
        self.learn(fresh)
        for name, i in self.special.items():
            self._remember(name, [i])
        for pieces in split:
            coded = list(map(self.known.__getitem__, pieces))
            yield ",".join([x[0] for x in coded]), b"".join([x[1] for x in coded]).decode("utf-8", "replace")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


_encoders: dict[int, PairEncoder] = {}
#: Texts that are encoded or decoded together.
_AT_ONCE = 200


def _shared_encoder(docs: DataFrame, path: str | None) -> Callable[[], PairEncoder]:
    """What gives tasks the encoder of a vocabulary; each worker process builds it once."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path or default_vocabulary()))
    number = shared._jbroadcast.id() if shared._jbroadcast is not None else id(shared)

    def get() -> PairEncoder:
        if number not in _encoders:
            _encoders.clear()
            _encoders[number] = PairEncoder(shared.value)
        return _encoders[number]
    return get


def decode_documents(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``(doc_id, text)`` from the stored ids of ``tokens (doc_id, token_ids)``.

    Special tokens are spelled out, and bytes that are not valid UTF-8 become
    replacement characters.  Missing and empty lists give empty texts;
    repeated rows give repeated results; other columns are ignored; an empty
    table gives an empty result.
    """
    shared_encoder = _shared_encoder(tokens, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spell = shared_encoder().tokens.__getitem__
        for batch in batches:
            for at in range(0, len(batch), _AT_ONCE):
                part = batch.slice(at, _AT_ONCE)
                texts = [b"".join(map(spell, ids or ())).decode("utf-8", "replace") for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return (tokens.select(F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>"))
            .mapInArrow(run, "doc_id long, text string"))


def encode_documents(docs: DataFrame, path: str | None = None, with_ids: bool = False) -> DataFrame:
    """Token counts and digests of every row of ``docs (doc_id, text)``.

    ``ids_sha256`` covers the decimal ids joined by commas, ``decoded_sha256``
    the text decoded from them; ``with_ids`` adds the ids themselves as
    ``token_ids``.  ``path`` is a byte-level BPE vocabulary in JSON, by
    default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``; it is read once and
    sent to the executors (a few megabytes, whatever the corpus).

    Null and empty texts have no tokens.  Repeated rows give repeated
    results; other columns are ignored; an empty table gives an empty result.
    """
    shared_encoder = _shared_encoder(docs, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder()
        for batch in batches:
            # Some texts at a time, whatever the size of a batch: ids take more room than their text.
            for at in range(0, len(batch), _AT_ONCE):
                texts, rows = batch.column(1).slice(at, _AT_ONCE), []
                for ids, decoded in encoder.encode([x or "" for x in texts.to_pylist()]):
                    row = [ids.count(",") + 1 if ids else 0, hashlib.sha256(ids.encode()).hexdigest(),
                           hashlib.sha256(decoded.encode()).hexdigest()]
                    rows.append(row + [np.fromstring(ids, np.int32, sep=",") if ids else []] * with_ids)
                kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())][:3 + with_ids]
                columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, _AT_ONCE), *columns], names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * with_ids
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", token_ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
