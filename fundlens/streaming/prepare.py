"""Prepare campaign rows continuously as export files arrive.

The preparation is a per-row projection and filter, so it streams without
state.  The Parquet file sink records committed batches under the checkpoint
location; a restarted query resumes after the last committed batch and no row
is appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundlens.operators.cleaning import prepare_campaigns


def start_prepare_stream(raw: DataFrame, sink_path: str, checkpoint: str,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    writer = (prepare_campaigns(raw).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink_path))
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=available_now)
    return writer.start()
