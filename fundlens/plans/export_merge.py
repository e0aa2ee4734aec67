"""Keep a prepared campaign table current from daily export batches.

A batch is the set of raw rows exported on one UTC day.  Merging keeps, per
project, the latest version by export time; a batch row replaces the stored
one when it is at least as recent, so late rows never overwrite newer data.
A winning row whose label is not 0 or 1 removes the project; it is kept as a
tombstone so that re-running an older batch cannot bring the project back.

The store is merge-on-read: a commit writes only its batches' latest row per
project as a new delta layer (work proportional to the batch, not to the
store) and then its commit file.  Reading resolves the newest base and the
deltas after it with one partial-then-final aggregation keyed by project (no
join, so a project re-exported very often is reduced map-side), the later
commit winning a tie on export time.  Every ``compact_every`` deltas the
resolved table is written as a new base.  A run that stops before its commit
file leaves the store as it was; the next run starts again from there, and
re-running a committed batch changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.cleaning import prepared_columns
from fundlens.plans.campaign_jobs import read_campaigns
from fundlens.schemas import PREPARED_COLUMNS, PREPARED_SCHEMA
from fundlens.session import fresh_path, list_names, read_text_file, write_text_file

#: Export days that one commit merges when many are pending.
DAYS_PER_COMMIT = 365

_VALUE_COLUMNS = [c for c in PREPARED_COLUMNS if c not in ("project_id", "exported_at")]


def export_day(ts: str = "exported_at"):
    """UTC date of the export (the timestamp holds UTC wall-clock time)."""
    return F.to_date(F.col(ts))


def resolve_latest(layers: DataFrame) -> DataFrame:
    """Latest version per project across layers tagged with ``_version``.

    Order: export time, then the later commit, then the row's values (so a
    tie inside one batch is broken the same way every time).
    """
    order = ["exported_at", "_version"] + _VALUE_COLUMNS + ["label_valid"]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return (layers.groupBy("project_id").agg(best)
            .select("project_id", *[F.col(f"_best.{c}").alias(c) for c in order if c != "_version"]))


def batch_versions(batch_raw: DataFrame) -> DataFrame:
    """Prepared batch rows (valid or not) reduced to the latest per project."""
    prepared = batch_raw.select(*prepared_columns(keep_invalid=True)).withColumn("_version", F.lit(0))
    return resolve_latest(prepared)


class PreparedCampaignStore:
    def __init__(self, spark: SparkSession, path: str, compact_every: int = 30):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = compact_every

    # -- commit log ---------------------------------------------------------------
    def commits(self) -> list[dict]:
        names = [n for n in list_names(self.spark, f"{self.path}/_commits") if n.endswith(".json")]
        return [json.loads(read_text_file(self.spark, f"{self.path}/_commits/{n}")) for n in sorted(names)]

    def applied_days(self) -> set[str]:
        return {d for c in self.commits() for d in c.get("days", [])}

    def _layers(self) -> tuple[list[dict], DataFrame]:
        """Commits in force (newest base and later deltas) and their rows."""
        log = self.commits()
        start = max((i for i, c in enumerate(log) if c["kind"] == "base"), default=0)
        live = log[start:]
        empty = self.spark.createDataFrame([], PREPARED_SCHEMA).withColumn("label_valid", F.lit(True))
        layers = empty.withColumn("_version", F.lit(0))
        for c in live:
            layer = self.spark.read.parquet(c["path"]).withColumn("_version", F.lit(c["version"]))
            layers = layers.unionByName(layer)
        return live, layers

    def _resolved(self) -> DataFrame:
        return resolve_latest(self._layers()[1])

    def current(self) -> DataFrame:
        """One row per project whose latest version has a valid label."""
        return self._resolved().where(F.col("label_valid")).select(*PREPARED_COLUMNS)

    def _commit(self, kind: str, frame: DataFrame, days: list[str]) -> int:
        version = len(self.commits()) + 1
        path = f"{self.path}/{kind}s/v{version:06d}-{uuid.uuid4().hex}"
        frame.write.mode("errorifexists").parquet(path)
        record = {"version": version, "kind": kind, "path": path, "days": days}
        write_text_file(self.spark, f"{self.path}/_commits/{version:06d}.json", json.dumps(record))
        return version

    def compact(self) -> int:
        """Write the resolved table (tombstones included) as a new base."""
        return self._commit("base", self._resolved(), [])

    # -- merging ------------------------------------------------------------------
    def pending_days(self, raw: DataFrame) -> list[str]:
        """Export days not yet committed, in date order (one row per day)."""
        done = self.applied_days()
        days = raw.select(export_day().alias("d")).distinct().orderBy("d").collect()
        return [str(r.d) for r in days if r.d is not None and str(r.d) not in done]

    def apply(self, raw: DataFrame, days: Sequence[str] | None = None,
              max_batches: int | None = None) -> list[str]:
        """Merge the given (default: pending) days as one commit; returns them."""
        chosen = list(days) if days is not None else self.pending_days(raw)
        if max_batches is not None:
            chosen = chosen[:max_batches]
        if not chosen:
            return []
        # The range reaches the scan; the list of days only drops gaps within it.
        first, last = (F.lit(d).cast("timestamp_ntz") for d in (min(chosen), max(chosen)))
        batch = raw.where((F.col("exported_at") >= first) & (F.col("exported_at") < last + F.expr("INTERVAL 1 DAY"))
                          & export_day().isin([F.lit(d).cast("date") for d in chosen]))
        self._commit("delta", batch_versions(batch), chosen)
        live, _ = self._layers()
        if sum(1 for c in live if c["kind"] == "delta") >= self.compact_every:
            self.compact()
        return chosen

    def apply_all(self, raw: DataFrame, batches_per_commit: int = DAYS_PER_COMMIT) -> int:
        """Apply every pending day in date order; a stopped run resumes after its last commit."""
        pending = self.pending_days(raw)
        for i in range(0, len(pending), batches_per_commit):
            self.apply(raw, pending[i:i + batches_per_commit])
        return len(pending)


def merged_campaign_exports(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Merge every export day of the raw table into a prepared-campaign store."""
    store = PreparedCampaignStore(spark, store_path or fresh_path(spark, "campaign_store"))
    store.apply_all(read_campaigns(spark, base_dir))
    return store.current()
