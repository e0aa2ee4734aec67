"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: str, order: str, bucket: Column, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the group's rows up to this row's ``order``, equals included.

    ``bucket`` is a coarser, never falling function of ``order``.  Rows are summed
    within their bucket, and the totals of earlier buckets are added, so no task
    sorts a whole group.  ``group`` and ``order`` must not be NULL.
    """
    rows = df.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(group, "_bucket").agg(F.sum(value).alias("_total"))
              .select(group, "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before")))
    within = (Window.partitionBy(group, "_bucket").orderBy(order)
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.join(before, [group, "_bucket"])
            .withColumn(name, F.col("_before") + F.sum(value).over(within))
            .drop("_bucket", "_before"))
