"""Projects whose deadline passed without an outcome, reported while exports arrive.

The state store keeps four times for each project: its deadline, when that was first
exported, when an outcome first was, and its last export.  All are minima or maxima, so
repeated rows change nothing.  Every batch brings a table of these times up to date and
compares it with the time of the latest export of all, so a project is reported once it
is due, even if no further row of it arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.operators.cleaning import converted, label_is_valid
from fundlens.operators.outcomes import DAY_SECONDS, MICROS, export_micros
from fundlens.streaming.outcome_counts import _trigger
from fundlens.streaming.result_table import KeyedResultTable


def _wall_time(micros: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(micros), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def project_times(raw: DataFrame) -> DataFrame:
    """Per project its first exported deadline, and when that, its first outcome and its last row were exported."""
    deadline = converted("deadline").cast("long")
    first = F.min(F.when(deadline.isNotNull(), F.struct(export_micros().alias("seen_at"), deadline.alias("deadline"))))
    return (raw.groupBy("project_id")
            .agg(first.alias("first"), F.min(F.when(label_is_valid(), export_micros())).alias("outcome_at"),
                 F.max(export_micros()).alias("last_at"))
            .select("project_id", "first.deadline", "first.seen_at", "outcome_at", "last_at"))


def overdue_projects(times: DataFrame, grace_seconds: int = DAY_SECONDS) -> DataFrame:
    """Projects that were overdue at some time up to the latest export.

    A project is due ``grace_seconds`` after the deadline of its first exported row that
    has one.  It is listed if no outcome was exported by then, or by that first row if it
    came later.  ``resolved_at`` is filled in when an outcome came after all.
    """
    # The time of the latest export is a single row.
    now = F.broadcast(times.agg(F.max("last_at").alias("now")))
    # Deadlines beyond any time count as the last or the first there is.
    end = 200_000_000_000
    due = (F.greatest(F.least("deadline", F.lit(end)), F.lit(-end)) + grace_seconds) * MICROS
    return (times.where("deadline is not null").withColumn("due", due).join(now, F.col("due") < F.col("now"))
            .withColumn("overdue_from", F.greatest("due", "seen_at"))
            .where("outcome_at is null or outcome_at > overdue_from")
            .select("project_id", "deadline", _wall_time("overdue_from").alias("overdue_from"),
                    _wall_time("outcome_at").alias("resolved_at")))


def start_overdue_projects(raw: DataFrame, result: KeyedResultTable, checkpoint: str, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Keep ``result``, keyed by project, current with the projects that are or were overdue."""
    # Spark's file listing skips this folder when the result is read.
    times = KeyedResultTable(f"{result.path}/_times", ["project_id"], result.compact_every)

    def report(updates: DataFrame, batch_id: int) -> None:
        times.write_batch(updates, batch_id)
        result.write_batch(overdue_projects(times.read(updates.sparkSession)), batch_id)

    writer = project_times(raw).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(report)
    return _trigger(writer, available_now, processing_time).start()
