"""Arrow text columns as flat byte arrays, and hashes of their words and windows.

Every function works on whole texts.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one set of temporary arrays covers; a longer text gets its own.
CHUNK_BYTES = 1 << 20
#: Bytes of text whose findings a task settles and sends together.
GATHERED_BYTES = 4 << 20

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Maps A-Z to a-z and leaves every other byte alone.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column, and the offset at which each begins."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_chunks(batches: Iterator[pa.RecordBatch], text: str,
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text each."""
    for batch in batches:
        data, offsets = flat_text(batch.column(text))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(first + 1, last), batch.num_rows)
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


def gathered(found: Iterator[tuple[int, list[np.ndarray]]], limit: int = GATHERED_BYTES) -> Iterator[list[np.ndarray]]:
    """Join the arrays found in successive chunks until about ``limit`` bytes of text are covered.

    Each item is the size of a chunk and its arrays, which are small beside those that
    finding them takes.
    """
    waiting, size = [], 0
    for covered, arrays in found:
        waiting.append(arrays)
        size += covered
        if size >= limit:
            yield [np.concatenate(a) for a in zip(*waiting)]
            waiting, size = [], 0
    if waiting:
        yield [np.concatenate(a) for a in zip(*waiting)]


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                is_space: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text."""
    solid = ~is_space[data]
    begins, stops = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    stops[:-1] &= ~solid[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cuts] = solid[cuts]
    stops[cuts - 1] = solid[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(base: int, count: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < count:
        factors = np.full(max(count, CHUNK_BYTES + 1), base, dtype=np.uint64)
        factors[0] = 1
        have = _powers[base] = np.multiply.accumulate(factors)
    return have[:count]


class RangeHashes:
    """64-bit polynomial hashes of any range of a sequence of codes."""

    def __init__(self, codes: np.ndarray):
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _power(_BASE_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])


def byte_hashes(data: np.ndarray) -> RangeHashes:
    """Hashes of ranges of bytes."""
    return RangeHashes(_BYTE_CODES[data])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of words, found slice by slice so that the arrays they take stay small."""
    step = CHUNK_BYTES // 2
    cuts = np.searchsorted(starts, np.arange(0, len(data) + step, step))
    found = np.zeros(len(starts), np.uint64)
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            begin = starts[a]
            found[a:b] = byte_hashes(data[begin:ends[b - 1]]).of(starts[a:b] - begin, ends[a:b] - begin)
    return found


def ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... count - 1 for each count, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
