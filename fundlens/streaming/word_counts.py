"""Running word frequencies over a stream of text lines.

Counts of all words live in the query's state store (durable under the checkpoint
location) and every micro-batch sends only the words whose count changed to a
keyed result table, so the table is current after each batch.

Files hold far more different words together than the whole text does, too many
for a state store.  Their counts go to a table that adds up its batches: it is then
the durable state itself, and a batch costs as much as its own lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fundlens.operators.words import word_count_by_file, words
from fundlens.streaming.result_table import KeyedResultTable


def start_word_count(lines: DataFrame, result: KeyedResultTable, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep ``result`` current; it counts per file if ``file_name`` is one of its keys and it adds up."""
    if result.adds != ("file_name" in result.keys):
        raise ValueError("words of files need a table that adds up its batches, words of all lines one that replaces rows")
    if result.adds:
        writer = lines.writeStream.foreachBatch(
            lambda batch, batch_id: result.write_batch(word_count_by_file(batch), batch_id))
    else:
        writer = words(lines).groupBy("word").count().writeStream.outputMode("update").foreachBatch(result.write_batch)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else \
        writer.trigger(availableNow=available_now)
    return writer.start()
