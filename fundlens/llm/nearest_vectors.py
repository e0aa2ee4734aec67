"""Approximate nearest neighbours by angle, with cross-polytope hashing.

Three rounds of random signs and a fast Hadamard transform rotate a vector.  The axis
nearest to the result, with its sign, is the vector's hash.  Several tables rotate
differently.  A query looks into the cells of its few nearest axes in each table, and what
it finds there is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fundlens.llm.vectors import first_copies, lists, matrix, meet_in_cells, valid_vectors, vector_size
from fundlens.operators.ranking import top_k_per_group
from fundlens.session import reliable_checkpoint

#: Hash tables; each holds every vector once.
TABLES = 8
#: Axes of each table, as a share of all, that every query tries, and that it tries if its matches are far.
FIRST, ALL = 0.03125, 0.125
#: Matches at this cosine or above are near: the first axes miss few of them.
NEAR = 0.75
#: Room for rounding in cosines.
SLACK = 1e-9


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; their length is a power of two."""
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
    return rows.reshape(count, width) / np.sqrt(width)


def signed_axes(rows: np.ndarray, signs: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest axes of each row after one pseudo-rotation, nearest first.

    Axis ``i`` has number ``i`` and its opposite ``i`` plus the number of axes.
    """
    turned = np.zeros((len(rows), signs.shape[1]))
    turned[:, :rows.shape[1]] = rows
    for flips in signs:
        turned = hadamard(turned * flips)
    both = np.concatenate([-turned, turned], axis=1)
    if count == 1:
        return both.argmin(1)[:, None]
    return np.argsort(both, axis=1, kind="stable")[:, :count]


def nearest_by_angle(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = TABLES) -> DataFrame:
    """The ``k`` vectors found with the largest cosine to each query, other than the query's own id.

    ``vectors`` has ``vec_id`` and ``embedding``.  Null and zero vectors and those with a
    null or non-finite component take no part, and shorter vectors count as if zeros
    followed.  Rows that repeat an id count once, with their best cosine.  Ties go to the
    smaller id.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine in double precision.
    """
    size = vector_size(vectors)
    width = 1 << (size - 1).bit_length()
    signs = np.random.default_rng(11).choice([-1.0, 1.0], (tables, 3, width))
    first, most = (max(1, round(2 * width * share)) for share in (FIRST, ALL))
    valid = valid_vectors(vectors, size).where("exists(embedding, x -> x != 0)")

    def hashed(rows: DataFrame, count: int) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = matrix(batch["embedding"])
                cells = np.concatenate([signed_axes(rows, flips, count) + 2 * width * table
                                        for table, flips in enumerate(signs)], axis=1)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], lists(cells)],
                                                 ["vec_id", "embedding", "cells"])
        return reliable_checkpoint(rows.mapInArrow(add, "vec_id long, embedding array<double>, cells array<long>"))

    index = hashed(first_copies(valid, k + 1, "embedding"), 1).select("vec_id", "embedding", F.explode("cells").alias("cell"))
    once = valid.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asked = hashed(once, most)

    def compare(rows: pa.Table, asks: pa.Table) -> pa.Table:
        queries, ids, scores = [], [], []
        if rows.num_rows and asks.num_rows:
            row_ids, ask_ids = rows["vec_id"].to_numpy(), asks["vec_id"].to_numpy()
            row_vectors, ask_vectors = matrix(rows["embedding"]), matrix(asks["embedding"])
            row_lengths, ask_lengths = (np.sqrt((v * v).sum(1)) for v in (row_vectors, ask_vectors))
            unit = row_vectors / row_lengths[:, None]
            for start in range(0, len(ask_ids), 256):
                at = slice(start, start + 256)
                cosines = (ask_vectors[at] / ask_lengths[at, None]) @ unit.T
                cosines[ask_ids[at, None] == row_ids] = -np.inf
                limit = np.partition(cosines, -min(k, len(row_ids)), axis=1)[:, -min(k, len(row_ids))]
                ask, row = np.nonzero((cosines >= limit[:, None] - SLACK) & np.isfinite(cosines))
                ask += start
                # Summed row by row, so that equal vectors get equal scores.
                scores.append((ask_vectors[ask] * row_vectors[row]).sum(1) / (ask_lengths[ask] * row_lengths[row]))
                queries.append(ask_ids[ask])
                ids.append(row_ids[row])
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
        return pa.table([join(queries, pa.int64()), join(ids, pa.int64()), join(scores, pa.float64())],
                        ["query_id", "vec_id", "score"])

    def best(found: DataFrame) -> DataFrame:
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return top_k_per_group(once, ["query_id"], [F.desc("score"), F.asc("vec_id")], k)

    def search(asks: DataFrame, start: int, end: int) -> DataFrame:
        tried = F.filter("cells", lambda _, i: (i % most >= start) & (i % most < end))
        return meet_in_cells(index, asks.select("vec_id", "embedding", F.explode(tried).alias("cell")), compare,
                             "query_id long, vec_id long, score double")

    near = reliable_checkpoint(best(search(asked, 0, first)).drop("rank"))
    settled = near.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("last")).where(
        (F.col("n") == k) & (F.col("last") >= NEAR))
    unsure = asked.join(settled.select(F.col("query_id").alias("vec_id")), "vec_id", "left_anti")
    return best(near.union(search(unsure, first, most))).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_matches(spark, folder: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    return nearest_by_angle(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
