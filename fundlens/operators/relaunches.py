"""Campaigns launched again under a new id: an exact set-similarity join.

Projects with the same words form one set, of which only the earliest can be anyone's
original.  Two sets that share four fifths of their words also share two of their few
rarest, so only sets that meet at such a pair of words are compared, and first by a
bitmap of their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.text import concat_text, tokenize
from fundlens.session import fresh_path

#: Words are counted by a hash of so many values; a shared count only makes an order less apt, never wrong.
COUNTERS = 1 << 20


def _marked(sets: DataFrame) -> DataFrame:
    """``key``, ``size``, ``bits`` (a bitmap of the words) and ``mark`` for every pair among the rarest words of a set.

    Two sets with ``size`` words that share at least 0.8 of all, but are not equal, have a mark in common: they share four
    words or more, and the two rarest of those stand among the first ``size - ceil(0.8 * size) + 2`` of either.
    """
    hashed = sets.select("key", F.transform(F.split("words", " "), lambda w: F.xxhash64(w)).alias("hashes"))
    counter = F.pmod(F.col("hash"), F.lit(COUNTERS)).cast("int")
    found = hashed.select(F.explode("hashes").alias("hash")).groupBy(counter.alias("counter")).count().toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["count"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in batches:
            column = batch.column("hashes")
            size = column.value_lengths().to_numpy().astype(np.int64)
            hashes = column.flatten().to_numpy()
            if not len(hashes):
                continue
            first = np.cumsum(size) - size
            row = np.repeat(np.arange(len(size)), size)
            bits = np.bitwise_or.reduceat(np.left_shift(1, hashes & 63), first)
            hashes = hashes[np.lexsort((hashes, counts[hashes % COUNTERS], row))]
            rare = np.arange(len(hashes)) - first[row] < (size - (4 * size + 4) // 5 + 2)[row]
            row, hashes = row[rare], hashes[rare]
            for apart in range(1, int(np.bincount(row).max())):
                a = np.flatnonzero(row[:-apart] == row[apart:])
                marks = hashes[a] * 0x5851F42D4C957F2D + hashes[a + apart]
                at = pa.array(row[a])
                yield pa.RecordBatch.from_arrays([batch.column("key").take(at), pa.array(size[row[a]], pa.int32()),
                                                  pa.array(bits[row[a]]), pa.array(marks)], ["key", "size", "bits", "mark"])

    key = sets.select("key").schema["key"].dataType.simpleString()
    return hashed.mapInArrow(mark, f"key {key}, size int, bits long, mark long")


def similar_sets(sets: DataFrame) -> DataFrame:
    """Pairs of different sets that share at least 0.8 of all their words, each once.

    ``sets`` has ``key`` and ``words`` (distinct, joined by spaces).  Returns ``a``, ``b`` and ``similarity``.
    """
    marked = _marked(sets)
    a, b = (marked.select(*[F.col(c).alias(f"{side}_{c}") for c in marked.columns]) for side in "ab")
    # Similar sets differ in at most a ninth of their words taken together, and so do their bitmaps.
    pairs = (a.join(b, F.expr("a_mark = b_mark and struct(a_size, a_key) < struct(b_size, b_key) and 5 * a_size >= 4 * b_size "
                              "and 9 * bit_count(a_bits ^ b_bits) <= a_size + b_size"))
             .select(F.col("a_key").alias("a"), F.col("b_key").alias("b")).distinct())
    words = F.split("words", " ")
    shared = F.size(F.array_intersect("a_words", "b_words"))
    every = F.size("a_words") + F.size("b_words") - F.col("shared")
    return (pairs.join(sets.select(F.col("key").alias("a"), words.alias("a_words")), "a")
            .join(sets.select(F.col("key").alias("b"), words.alias("b_words")), "b")
            .withColumn("shared", shared).where(5 * F.col("shared") >= 4 * every)
            .select("a", "b", (F.col("shared") / every).alias("similarity")))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def relaunched_campaigns(projects: DataFrame) -> DataFrame:
    """Projects whose words are at least 0.8 those of a project launched before.

    ``projects`` has ``project_id``, ``launched_at`` (seconds), ``name``, ``desc`` and
    ``keywords``; rows where one of them is missing are left out.  The original is the most
    similar earlier project, ties to the earliest, then to the smallest id.
    """
    words = F.array_join(F.array_sort(F.array_distinct(tokenize(concat_text("name", "desc", "keywords")))), " ")
    known = _stored(projects.dropna(subset=["launched_at", "name", "desc", "keywords"])
                    .select("project_id", "launched_at", words.alias("words")).where("words != ''")
                    .withColumn("key", F.unhex(F.substring(F.sha2("words", 256), 1, 32))), "project_words")
    first = F.min(F.struct("launched_at", "project_id")).alias("first")
    sets = _stored(known.groupBy("key").agg(F.min("words").alias("words"), first), "word_sets")
    pairs = _stored(similar_sets(sets.select("key", "words")), "similar_sets")
    links = (pairs.union(pairs.select("b", "a", "similarity"))
             .union(sets.select("key", "key", F.lit(1.0))).toDF("key", "other", "similarity"))
    originals = links.join(sets.select(F.col("key").alias("other"), "first"), "other")
    best = F.min(F.struct((-F.col("similarity")).alias("minus"), "first")).alias("best")
    return (known.select("project_id", "launched_at", "key").join(originals, "key")
            .where(F.col("first") < F.struct("launched_at", "project_id"))
            .groupBy("project_id").agg(best)
            .select("project_id", F.col("best.first.project_id").alias("original_id"), (-F.col("best.minus")).alias("similarity")))
