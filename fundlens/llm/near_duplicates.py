"""Groups of near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are linked, and linked documents form a
group.  With ``d`` allowed differences and ``d + 2`` blocks of bits, two linked
fingerprints agree in two whole blocks at least, so Spark deals every
fingerprint out once for each pair of blocks.  Within a task, fingerprints that
share two blocks lie in Gray order under a hierarchical index: a node keeps the
bits on which all its members agree, the differences on those bits bound every
member's distance from below, and whole groups fall away or are accepted
without looking at their members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from fundlens.llm.graph import component_roots, spanning_links
from fundlens.llm.text_arrays import ASCII_LOWER, IS_SPACE, ranges, text_chunks, word_bounds
from fundlens.session import reliable_checkpoint

BITS = 64
#: The seed of the shingle hash.
SEED = 42
#: Fingerprints under one node of the index, per level.
FANOUT = 8
#: Fingerprints searched at a time within a task.
QUERY_BLOCK = 1 << 15


def _shingle_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle of words joined by single spaces, and shingles per text."""
    data = ASCII_LOWER[data]
    starts, ends, first_word = word_bounds(data, offsets)
    keep = ~IS_SPACE[data]
    gaps = ends[ends < len(data)]
    gaps = gaps[~keep[gaps]]
    data[gaps] = 0x20
    keep[gaps] = True
    place = np.cumsum(keep)
    joined = data[keep].tobytes()
    words = np.diff(first_word)
    counts = np.where(words >= size, words - size + 1, np.minimum(words, 1))
    first = np.repeat(first_word[:-1], counts) + ranges(counts)
    last = first + np.repeat(np.minimum(words, size), counts) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in
                       zip((place[starts[first]] - 1).tolist(), place[ends[last] - 1].tolist())])
    return np.frombuffer(hashes, ">u8").astype(np.uint64), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text the bits that are set in over half of its hashes."""
    totals = np.zeros((len(counts), BITS), dtype=np.int64)
    some = np.flatnonzero(counts)
    if len(some):
        # Sums of one bit fit 16-bit lanes for runs of up to 65,535 hashes.
        pieces = -(-counts[some] // 65_535)
        begins = np.repeat((np.cumsum(counts) - counts)[some], pieces) + 65_535 * ranges(pieces)
        of_text = np.cumsum(pieces) - pieces
        for bit in range(16):
            lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0001000100010001), begins)
            lanes = lanes.astype("<u8").view("<u2").reshape(-1, 4).astype(np.int64)
            totals[some, bit::16] = np.add.reduceat(lanes, of_text)
    is_set = 2 * totals > counts[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<u8").ravel()


def simhash_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit fingerprint of each text as a signed long.

    Texts are lower-cased (A-Z) and cut into shingles of ``shingle_words`` words,
    repeats included; a shorter text is one shingle.  Texts without words, and
    nulls, get fingerprint zero.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_chunks(batches, "text"):
            found = _majority_bits(*_shingle_hashes(data, offsets, shingle_words))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(found.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.mapInArrow(fingerprints, f"doc_id {id_type}, fingerprint long")


def _gray_rank(values: np.ndarray) -> np.ndarray:
    """Place of each value in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


class GrayIndex:
    """Hierarchy over fingerprints in Gray order, separate for each group."""

    def __init__(self, groups: np.ndarray, prints: np.ndarray):
        """``groups`` numbers the group of each fingerprint and never falls."""
        every = np.full(len(prints), np.iinfo(np.uint64).max)
        #: For each level: agreed bits, which bits are agreed, first fingerprint, first child, children.
        self.levels = [(prints, every, np.arange(len(prints)), None, None)]
        ones, anys = prints, prints
        while len(groups) > 1 and (groups[1:] == groups[:-1]).any():
            new = np.r_[True, groups[1:] != groups[:-1]]
            place = np.arange(len(groups)) - np.flatnonzero(new)[np.cumsum(new) - 1]
            child = np.flatnonzero(place % FANOUT == 0)
            ones, anys = np.bitwise_and.reduceat(ones, child), np.bitwise_or.reduceat(anys, child)
            firsts = self.levels[-1][2][child]
            self.levels.append((ones, ~(ones ^ anys), firsts, child, np.diff(np.r_[child, len(groups)])))
            groups = groups[child]
        self.roots = groups

    def links(self, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places that join all fingerprints within ``distance`` bits of each other."""
        left, right = [], []
        for (_, known, firsts, child, size), below in zip(self.levels[1:], self.levels):
            tight = np.flatnonzero(np.bitwise_count(~known) <= distance)
            members = np.repeat(child[tight], size[tight]) + ranges(size[tight])
            left.append(np.repeat(firsts[tight], size[tight]))
            right.append(below[2][members])
        prints = self.levels[0][0]
        root_of = np.searchsorted(self.levels[-1][2], np.arange(len(prints)), side="right") - 1
        for start in range(0, len(prints), QUERY_BLOCK):
            query = np.arange(start, min(start + QUERY_BLOCK, len(prints)))
            node = root_of[query]
            for level in range(len(self.levels) - 1, -1, -1):
                bits, known, firsts, child, size = self.levels[level]
                # A node that begins after the query is met from the other side.
                before = firsts[node] < query
                query, node = query[before], node[before]
                apart = np.bitwise_count((prints[query] ^ bits[node]) & known[node])
                whole = apart + np.bitwise_count(~known[node]) <= distance
                left.append(query[whole])
                right.append(firsts[node[whole]])
                if level:
                    more = ~whole & (apart <= distance)
                    query, node = query[more], node[more]
                    query = np.repeat(query, size[node])
                    node = np.repeat(child[node], size[node]) + ranges(size[node])
        return np.concatenate(left), np.concatenate(right)


def _block_masks(distance: int) -> list[int]:
    """Masks of all pairs of ``distance + 2`` blocks, as signed longs."""
    edges = [BITS * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that join the distinct fingerprints within ``distance`` bits.

    ``prints`` holds distinct values in ``fingerprint``.  The links span every
    group that all pairs within the distance would join, without listing them.
    """
    keys = [F.xxhash64(F.col("fingerprint").bitwiseAND(F.lit(mask)), F.lit(i))
            for i, mask in enumerate(_block_masks(distance))]
    dealt = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).repartition("key")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column("key").to_numpy(), b.column("fingerprint").to_numpy()) for b in batches]
        if not rows:
            return
        keys = np.concatenate([k for k, _ in rows])
        found = np.concatenate([p for _, p in rows]).view(np.uint64)
        _, groups, sizes = np.unique(keys, return_inverse=True, return_counts=True)
        shared = sizes[groups] > 1
        groups, found = groups[shared], found[shared]
        if not len(found):
            return
        order = np.lexsort((_gray_rank(found), groups))
        groups, found = groups[order], found[order]
        a, b = GrayIndex(groups, found).links(distance)
        a, b = spanning_links(found[a].view(np.int64), found[b].view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.mapInArrow(join, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` for every row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest id reachable over links.  Texts without
    words share fingerprint zero and are linked like any others.  Repeated rows
    stay repeated, a row without id keeps its null and takes part in the links,
    and an empty table gives an empty result.
    """
    found = reliable_checkpoint(simhash_fingerprints(docs, id_column, text_column, shingle_words))
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = component_roots(fingerprint_links(prints.select("fingerprint"), distance))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table: four-word shingles, four bits."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
