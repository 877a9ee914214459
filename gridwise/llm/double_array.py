"""A double-array trie over phrases of word numbers, walked by many text positions at once.

A word number is spelled in symbols of six bits.  All children of a node lie
at its base plus their symbol in one shared array, and each entry names the
node it belongs to, so one step of any number of positions is two array look-ups.
"""

from __future__ import annotations

import numpy as np

BITS = 6
FAN = 1 << BITS
#: Nodes with more children get a block of their own; the others share the gaps.
_CROWDED = 8


def _bases(parent: np.ndarray, symbol: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """A base for every node such that no two edges share an entry, and the size of the array."""
    children = np.bincount(parent, minlength=nodes)
    crowded = np.flatnonzero(children > _CROWDED)
    base = np.zeros(nodes, np.int64)
    base[crowded] = FAN * (1 + np.arange(len(crowded)))
    size = FAN * (len(crowded) + 3) + 4 * len(parent)
    own = children[parent] > _CROWDED
    taken = np.zeros(size, bool)
    taken[base[parent[own]] + symbol[own]] = True
    left = np.flatnonzero(~own)
    owner = np.zeros(size, np.int64)
    random = np.random.default_rng(1)
    while len(left):
        waiting = np.unique(parent[left])
        base[waiting] = random.integers(FAN, size - FAN, len(waiting))
        entry = base[parent[left]] + symbol[left]
        owner[entry] = parent[left]
        clash = np.zeros(nodes, bool)
        clash[parent[left][taken[entry] | (owner[entry] != parent[left])]] = True
        clash = clash[parent[left]]
        taken[entry[~clash]] = True
        left = left[clash]
    return base, size


class DoubleArray:
    """Phrases of equal length, given as rows of word numbers below ``n_words``; each ends in a state of its own."""

    def __init__(self, phrases: np.ndarray, n_words: int):
        self.shifts = np.arange(0, max(1, int(n_words).bit_length()), BITS)[::-1]
        symbols = ((phrases[:, :, None] >> self.shifts) & (FAN - 1)).reshape(len(phrases), -1)
        symbols = symbols[np.lexsort(symbols.T[::-1])]
        new = np.zeros(len(symbols), bool)
        new[:1] = True
        above = np.zeros(len(symbols), np.int64)
        parents, marks, nodes = [], [], 1
        for column in symbols.T:
            new[1:] |= column[1:] != column[:-1]
            parents.append(above[new])
            marks.append(column[new])
            above = nodes + np.cumsum(new) - 1
            nodes += int(new.sum())
        parent, symbol = np.concatenate(parents), np.concatenate(marks)
        base, self.size = _bases(parent, symbol, nodes)
        # Node 0 is the root and lies at entry 0; the child of edge k is node k + 1.
        entry = np.concatenate([[0], base[parent] + symbol])
        self.base = np.zeros(self.size, np.int32)
        self.base[entry] = base
        self.owner = np.full(self.size, -1, np.int32)
        self.owner[entry[1:]] = entry[parent]

    def states(self, words: np.ndarray, length: int) -> np.ndarray:
        """For every position the state that its next ``length`` words lead to; 0 if they are no phrase."""
        found = np.zeros(len(words), np.int64)
        at = np.arange(max(0, len(words) - length + 1))
        state = np.zeros(len(at), np.int32)
        for step in range(length):
            for shift in self.shifts:
                after = self.base[state] + ((words[at + step] >> shift) & (FAN - 1))
                known = self.owner[after] == state
                at, state = at[known], after[known]
        found[at] = state
        return found
