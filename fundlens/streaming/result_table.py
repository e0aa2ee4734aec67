"""A keyed result table updated by every micro-batch of a streaming query.

Each batch writes the rows it changed into its own ``batch_id=<n>`` folder,
replacing that folder if the batch is replayed after a failure, so a replay
never doubles anything.  Readers take, per key, the row of the latest batch, or the
sum over all batches if the table adds up.
Every ``compact_every`` batches the resolved table is written once more as a
compacted base, in a folder of its own under ``_compacted``, which Spark's file
listing skips.  Only once it is complete does a marker file publish it, so a stop
halfway leaves the table as it was.  Readers start from the newest published base
plus the batches after it, so reading cost does not grow with the age of the stream.  Both steps are distributed: the
write is a plain Parquet write and the read is one partial-then-final
aggregation by key.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.session import list_names, path_exists, read_text_file, write_text_file


class KeyedResultTable:
    def __init__(self, path: str, keys: Sequence[str], compact_every: int = 50, adds: bool = False):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.compact_every = compact_every
        self.adds = adds

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """foreachBatch sink: store the batch's changed rows, idempotently.

        The batch's output is computed exactly once (one write, no extra
        action on it), so its stateful work is not repeated.
        """
        updates.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(updates.sparkSession, batch_id)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write the table as of ``batch_id`` as a base and publish it when it is complete."""
        marker = f"{self.path}/_compacted/upto={batch_id:012d}.json"
        if path_exists(spark, marker):  # a replayed batch; it wrote the same rows before
            return
        folder = f"{self.path}/_compacted/{uuid.uuid4().hex}"
        self._read(spark, with_batch=True).write.parquet(folder)
        write_text_file(spark, marker, json.dumps(folder))

    def _latest_base(self, spark: SparkSession) -> tuple[int, str] | None:
        names = [n for n in list_names(spark, f"{self.path}/_compacted") if n.startswith("upto=")]
        if not names:
            return None
        folder = json.loads(read_text_file(spark, f"{self.path}/_compacted/{max(names)}"))
        return int(max(names)[len("upto="):-len(".json")]), folder

    def _read(self, spark: SparkSession, with_batch: bool) -> DataFrame:
        if not path_exists(spark, self.path):
            raise FileNotFoundError(f"no batch has been written to {self.path} yet")
        log = spark.read.parquet(self.path)
        published = self._latest_base(spark)
        if published is not None:
            base_id, folder = published
            base = spark.read.parquet(folder)
            log = log.where(F.col("batch_id") > base_id).unionByName(base.select(*log.columns))
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        if self.adds:
            # A batch has a key once, so rows are dealt out by key before any are added.
            return (log.repartition(*self.keys).groupBy(*self.keys)
                    .agg(*[F.sum(c).alias(c) for c in values], *[F.max("batch_id").alias("batch_id")] * with_batch))
        latest = F.max_by(F.struct(*[F.col(c) for c in values + ["batch_id"]]),
                          F.col("batch_id")).alias("_v")
        extra = ["batch_id"] if with_batch else []
        return (log.groupBy(*self.keys).agg(latest)
                .select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values + extra]))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        return self._read(spark, with_batch=False)
