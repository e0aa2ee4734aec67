"""Streaming counts of campaign state changes per UTC day and outcome.

A row is late when it reached the export more than 48 hours after the end of
the UTC day of its state change.  That rule depends on the row alone, so it is
applied exactly whatever order rows arrive in: on-time rows feed running
counts held in the state store (one entry per day and outcome, so state stays
small), and late rows are appended to a side table.  Two queries read the same
source, each with its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.functions.dates import epoch_to_utc_date
from fundlens.operators.cleaning import converted
from fundlens.operators.outcomes import lateness
from fundlens.streaming.result_table import KeyedResultTable


def classified_events(raw: DataFrame, allowed_hours: int = 48) -> DataFrame:
    event = converted("state_changed_at")
    return (raw.where(event.isNotNull())
            .select("project_id", "exported_at",
                    epoch_to_utc_date(event).alias("event_day"),
                    converted("final_status").alias("final_status"),
                    lateness(event, allowed_hours=allowed_hours).alias("late")))


def _trigger(writer, available_now: bool, processing_time: str | None):
    return writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=available_now)


def start_daily_outcome_counts(raw: DataFrame, result: KeyedResultTable, late_path: str,
                               checkpoint_root: str, allowed_hours: int = 48,
                               available_now: bool = True,
                               processing_time: str | None = None) -> list[StreamingQuery]:
    events = classified_events(raw, allowed_hours)
    counts = (events.where(~F.col("late")).groupBy("event_day", "final_status").count()
              .writeStream.outputMode("update")
              .option("checkpointLocation", f"{checkpoint_root}/counts")
              .foreachBatch(result.write_batch))
    late = (events.where(F.col("late")).drop("late")
            .writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{checkpoint_root}/late").option("path", late_path))
    return [_trigger(counts, available_now, processing_time).start(),
            _trigger(late, available_now, processing_time).start()]
