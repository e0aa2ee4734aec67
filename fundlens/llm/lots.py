"""Large sets of hashes as byte strings: a few rows that Spark deals out instead of millions.

A task sorts its own hashes into lots by their leading bits and sends each lot as
one row.  Documents are dealt into parts by a hash of their id, so that answers
find their texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: Bytes of text for each lot and each part.
TEXT_PER_LOT = 16 << 20


def lot_count(docs: DataFrame) -> int:
    """How many lots keep each of them at a fixed average size; a power of two."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 << max(3, int(size // TEXT_PER_LOT).bit_length())


def packed(values: np.ndarray) -> bytes:
    """Bytes of an array, first bytes first: those of sorted values hardly differ and compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    """The array that :func:`packed` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part of each document id; the same as :func:`part_column` gives."""
    ids = ids.view(np.uint64)
    return ((ids ^ (ids >> np.uint64(17))) % np.uint64(parts)).astype(np.int32)


def part_column(ids, parts: int):
    """The part of a document id; ``parts`` is a power of two."""
    return ids.bitwiseXOR(F.shiftrightunsigned(ids, 17)).bitwiseAND(F.lit(parts - 1)).cast("int")


def groups_of(keys: np.ndarray) -> list[tuple[int, slice]]:
    """Each value of a sorted array and where it lies."""
    if not len(keys):
        return []
    cuts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
    return [(int(keys[a]), slice(int(a), int(b))) for a, b in zip(cuts, cuts[1:])]
