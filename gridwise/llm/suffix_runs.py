"""Sorted runs of suffixes: front-coded for the exchange, merged by their common prefixes.

A run is a sorted list of byte strings of one length.  It is sent as the
length of the prefix that each string shares with the one before it, and the
rest of the string.  A loser tree merges runs; it keeps for every waiting
string how much of it agrees with the last one put out, so it compares two
strings only where both agree equally far, and only from there on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Set in a shared length if the string occurs more than once in its run.
MANY = 128


def front_code(strings: list[bytes], many: list[bool]) -> bytes:
    """A sorted run of distinct strings, all of one length below 128, as bytes."""
    size = len(strings[0])
    table = np.frombuffer(b"".join(strings), np.uint8).reshape(-1, size)
    shared = np.zeros(len(table), np.uint8)
    shared[1:] = (table[1:] != table[:-1]).argmax(axis=1)
    rest = table[np.arange(size) >= shared[:, None]]
    return len(table).to_bytes(4, "little") + (shared | np.where(many, MANY, 0).astype(np.uint8)).tobytes() + rest.tobytes()


def decoded(run: bytes, size: int) -> Iterator[tuple[int, bytes, bool]]:
    """Shared length, string, and whether it occurs more than once."""
    n = int.from_bytes(run[:4], "little")
    at, last = 4 + n, b""
    for code in run[4:4 + n]:
        shared = code & (MANY - 1)
        stop = at + size - shared
        last = last[:shared] + run[at:stop]
        at = stop
        yield shared, last, code >= MANY


def repeated_strings(runs: list[bytes], size: int) -> Iterator[bytes]:
    """The strings that occur twice or more in all runs together, in order, each once."""
    feeds = [decoded(run, size) for run in runs]
    width = 1 << max(0, len(feeds) - 1).bit_length()
    heads: list[bytes | None] = [None] * width
    shared, many = [0] * width, [False] * width

    def advance(k: int) -> None:
        shared[k], heads[k], many[k] = next(feeds[k], (0, None, False))

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; afterwards the loser's shared length refers to the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        p = shared[a]
        if p != shared[b]:
            return (a, b) if p > shared[b] else (b, a)
        differ = int.from_bytes(x[p:], "big") ^ int.from_bytes(y[p:], "big")
        p = size - (differ.bit_length() + 7) // 8
        if p == size or x[p] < y[p]:
            shared[b] = p
            return a, b
        shared[a] = p
        return b, a

    for k in range(len(feeds)):
        advance(k)
    losers = [0] * width
    winners = [0] * width + [*range(width)]
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top, last = winners[1], None
    while heads[top] is not None:
        # The winner's shared length now refers to the string put out before it.
        if (many[top] or shared[top] == size) and heads[top] != last:
            last = heads[top]
            yield last
        advance(top)
        node = (top + width) >> 1
        while node:
            top, losers[node] = play(top, losers[node])
            node >>= 1
