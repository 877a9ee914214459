"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is handled as one byte buffer with offsets, cut into blocks
of about a megabyte so that temporary arrays stay small whatever the batch
holds.  A text is never split: one longer than a block is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_U = np.uint64
_PRIME = 0x9E3779B97F4A7C15
_INVERSE = pow(_PRIME, -1, 1 << 64)
_random = np.random.default_rng(20240607)
#: One random 64-bit value per byte; A-Z share the values of a-z.
BYTE_VALUES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
#: Bytes that belong to words: everything but white space, or letters and digits only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_powers = {_PRIME: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. n-1`` modulo 2^64, kept for the next call."""
    have = _powers[base]
    if len(have) < n:
        size = max(n, BLOCK_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), ends


def blocks(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about a block: first row, bytes, offsets from 0."""
    row = 0
    while row < len(ends) - 1:
        stop = int(np.searchsorted(ends, ends[row] + BLOCK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), len(ends) - 1)
        yield row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row]
        row = stop


def word_spans(data: np.ndarray, ends: np.ndarray, inside: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word of a block, and each text's first word (one more at the end)."""
    is_word = np.zeros(len(data) + 1, bool)
    is_word[:-1] = inside[data]
    starts = is_word.copy()
    starts[1:] &= ~is_word[:-1]
    borders = ends[ends < len(data)]
    starts[borders] = is_word[borders]
    first = np.flatnonzero(starts)
    gaps = ~is_word
    gaps[borders] = True
    stops = np.flatnonzero(gaps)
    last = stops[np.searchsorted(stops, first, "right")]
    return first, last, np.searchsorted(first, ends)


def word_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray,
                values: np.ndarray = LOWER_VALUES) -> np.ndarray:
    """A 64-bit hash of each span: equal bytes (A-Z as a-z) have equal hashes."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(_PRIME, len(data)), out=total[1:])
    return mix((total[last] - total[first]) * powers(_INVERSE, len(data) + 1)[first])
