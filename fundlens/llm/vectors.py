"""Tables of vectors: valid rows of one length, and a way to let rows and queries meet in cells."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors and queries that one task compares at a time.
ROWS, ASKS = 8192, 8192


def valid_vectors(vectors: DataFrame, size: int, *keep: str) -> DataFrame:
    """``vec_id``, ``embedding`` as doubles and the columns to keep, none of them null.

    Vectors that are null, empty or hold a null or non-finite component are left out.
    A vector with fewer than ``size`` components counts as if zeros followed.
    """
    column = F.col("embedding").cast("array<double>")
    fine = "size(embedding) > 0 and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), column.alias("embedding"), *keep)
    missing = F.lit(size) - F.size("embedding")
    return (rows.dropna(subset=["vec_id", "embedding", *keep]).where(fine)
            .withColumn("embedding", F.when(missing <= 0, F.col("embedding")).otherwise(
                F.concat("embedding", F.array_repeat(F.lit(0.0), missing)))))


def vector_size(vectors: DataFrame) -> int:
    """Components of the longest vector."""
    return max(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0, 1)


def first_copies(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Of rows that are equal in ``keys``, those with the ``count`` smallest ids.

    Equal vectors score alike, so no others can be among the best ``count``.  A vector
    with very many copies is reduced before the shuffle.
    """
    place = F.dense_rank().over(Window.partitionBy(*keys).orderBy("vec_id"))
    return rows.withColumn("place", place).where(F.col("place") <= count).drop("place")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


def meet_in_cells(rows: DataFrame, asks: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table],
                  schema: str) -> DataFrame:
    """Call ``compare`` on the rows and asks of each ``cell``.

    Cells with many rows or asks are split by ``vec_id``, and each piece of the rows
    meets each piece of the asks, so a task holds about ``ROWS`` and ``ASKS`` of them.
    Both tables have ``cell`` and ``vec_id``.
    """
    def pieces(table: DataFrame, size: int, name: str) -> DataFrame:
        return table.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        every: Column = F.explode(F.sequence(F.lit(0), F.col(f"{other}_pieces") - 1))
        return (table.join(sizes, "cell").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_pieces")).cast("int"))
                .withColumn(other, every).drop("row_pieces", "ask_pieces"))

    sizes = pieces(rows, ROWS, "row_pieces").join(pieces(asks, ASKS, "ask_pieces"), "cell")
    keys = ["cell", "row", "ask"]
    return dealt(rows, "row", "ask").groupBy(keys).cogroup(dealt(asks, "ask", "row").groupBy(keys)).applyInArrow(
        compare, schema)
