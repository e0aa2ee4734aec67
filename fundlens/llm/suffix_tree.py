"""Suffix trees of sequences of numbers, and how far two places of a sequence agree.

Ukkonen's algorithm reads the sequence once.  An Euler tour over the finished tree notes
how many symbols each visited node spells.  The least of these between two leaves belongs
to their lowest common ancestor: it is the length that the two suffixes share.
"""

from __future__ import annotations

import numpy as np

#: Visits of the tour that one entry of the coarse table covers.
BLOCK = 16
_BITS = 32


class SuffixTree:
    """The tree of a sequence whose last symbol occurs nowhere else; symbols lie in [0, 2**32)."""

    def __init__(self, sequence: np.ndarray):
        self.size = len(sequence)
        self._grow(sequence.tolist())

    def _grow(self, text: list[int]) -> None:
        edges: dict[int, int] = {}          # parent and first symbol -> child
        begin, end, link, suffix = [0], [0], [0], [-1]
        node = place = length = waiting = 0
        size = len(text)
        for i, symbol in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    place = i
                key = node << _BITS | text[place]
                child = edges.get(key)
                if child is not None:
                    first = begin[child]
                    span = min(end[child], i + 1) - first
                    if length >= span:
                        node, place, length = child, place + span, length - span
                        continue
                    if text[first + length] == symbol:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    # The edge parts here: a new node takes its upper half.
                    inner = len(begin)
                    begin.append(first)
                    end.append(first + length)
                    link.append(0)
                    suffix.append(-1)
                    edges[key] = inner
                    begin[child] = first + length
                    edges[inner << _BITS | text[first + length]] = child
                    edges[inner << _BITS | symbol] = len(begin)
                    if unlinked:
                        link[unlinked] = inner
                    unlinked = inner
                else:
                    edges[key] = len(begin)
                    if unlinked:
                        link[unlinked] = node
                        unlinked = 0
                begin.append(i)
                end.append(size)
                link.append(0)
                suffix.append(i - waiting + 1)
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    place = i - waiting + 1
        keys = np.fromiter(edges, np.int64, len(edges))
        self._children = np.fromiter(edges.values(), np.int64, len(edges))
        self._parents, self._symbols = keys >> _BITS, keys & ((1 << _BITS) - 1)
        self._lengths = np.array(end) - np.array(begin)
        self._suffixes = suffix

    def _ordered(self, symbols: np.ndarray) -> tuple[list[int], list[int]]:
        """Children sorted by parent and symbol, and where those of each parent begin."""
        order = np.lexsort((symbols, self._parents))
        return (self._children[order].tolist(),
                np.searchsorted(self._parents[order], np.arange(len(self._suffixes) + 1)).tolist())

    def ranks(self, symbols: np.ndarray | None = None) -> np.ndarray:
        """Place of each suffix in sorted order; ``symbols[s]`` says how symbol ``s`` sorts, if not by itself."""
        children, first = self._ordered(self._symbols if symbols is None else symbols[self._symbols])
        suffixes, stack, leaves = self._suffixes, [0], []
        while stack:
            node = stack.pop()
            if suffixes[node] < 0:
                stack += children[first[node]:first[node + 1]][::-1]
            else:
                leaves.append(suffixes[node])
        ranks = np.empty(self.size, dtype=np.int64)
        ranks[leaves] = np.arange(self.size)
        return ranks

    def index_ancestors(self) -> None:
        """Tour the tree, so that :meth:`shared` can answer."""
        children, first = self._ordered(self._symbols)
        suffixes, lengths = self._suffixes, self._lengths.tolist()
        depth, tour, visit = [0] * len(suffixes), [], [0] * self.size
        stack = [0]
        while stack:
            node = stack.pop()
            if node < 0:                    # back from a child
                tour.append(depth[~node])
                continue
            if suffixes[node] >= 0:
                visit[suffixes[node]] = len(tour)
            else:
                for child in children[first[node]:first[node + 1]]:
                    depth[child] = depth[node] + lengths[child]
                    stack += (~node, child)
            tour.append(depth[node])
        self._visit = np.array(visit)
        blocks = -(-len(tour) // BLOCK)
        self._tour = np.full(blocks * BLOCK, np.iinfo(np.int32).max, dtype=np.int32)
        self._tour[:len(tour)] = tour
        self._least = [self._tour.reshape(blocks, BLOCK).min(1)]
        while 2 << len(self._least) - 1 <= blocks:
            half = 1 << len(self._least) - 1
            self._least.append(np.minimum(self._least[-1][:-half], self._least[-1][half:]))

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes from ``left`` and ``right``, two different places each, have in common."""
        low, high = np.sort([self._visit[left], self._visit[right]], axis=0)
        least = self._tour[low]
        for step in range(BLOCK):
            np.minimum(least, self._tour[np.minimum(low + step, high)], out=least)
            np.minimum(least, self._tour[np.maximum(high - step, low)], out=least)
        # Whole blocks between the two ends: two overlapping entries of the coarse table cover them.
        first, count = low // BLOCK + 1, high // BLOCK - low // BLOCK - 1
        for level, table in enumerate(self._least):
            at = np.flatnonzero((count >= 1 << level) & (count < 2 << level))
            ends = first[at] + count[at] - (1 << level)
            least[at] = np.minimum(least[at], np.minimum(table[first[at]], table[ends]))
        return least.astype(np.int64)
