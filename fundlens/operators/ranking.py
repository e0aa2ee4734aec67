"""Top-k per group.

``row_number() <= k`` over a window lets Spark insert a partial
WindowGroupLimit before the shuffle, so each map task forwards at most k rows
per group.  A group holding a third of all rows therefore never sends more
than k rows per input partition to the task that ranks it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order_cols: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k with a rank column: a per-partition top-k merged in one task."""
    limited = df.orderBy(*order_cols).limit(k)
    return top_k_per_group(limited.withColumn("_all", F.lit(0)), ["_all"], order_cols, k,
                           rank_col).drop("_all")


def first_k_ranked(df: DataFrame, order_cols: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of a total order with dense ranks 1..k, for large k.

    The rows are range-partitioned and sorted, checkpointed so partition contents stay fixed, and each row's
    rank is its partition's offset plus its position inside the partition, read
    from ``monotonically_increasing_id``; only the partitions holding the first k
    rows are kept.  No task ever holds more than its own range.
    """
    from fundlens.session import reliable_checkpoint

    rows = reliable_checkpoint(df)
    slots = rows.sparkSession.sparkContext.defaultParallelism
    ordered = reliable_checkpoint(rows.repartitionByRange(max(slots, rows.rdd.getNumPartitions()),
                                                          *order_cols)
                                  .sortWithinPartitions(*order_cols))
    pid = F.spark_partition_id()
    sizes = sorted((r[0], r[1]) for r in ordered.groupBy(pid.alias("p")).count().collect())
    offsets, total = {}, 0
    for part, size in sizes:
        if total >= k:
            break
        offsets[part] = total
        total += size
    offset_map = F.create_map(*[x for part, off in offsets.items()
                                for x in (F.lit(part), F.lit(off).cast("long"))])
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranked = ordered.withColumn("_offset", F.try_element_at(offset_map, pid))
    ranked = ranked.withColumn(rank_col, (F.col("_offset") + position + 1).cast("long"))
    return ranked.where(F.col("_offset").isNotNull() & (F.col(rank_col) <= k)).drop("_offset")
