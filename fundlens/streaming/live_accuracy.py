"""Accuracy of models by day while scores and outcomes arrive as two streams.

Spark joins the streams by project and time, and forgets rows that can no longer meet.
Scores and the outcomes that they met go to two result tables whose every column is part
of the key, so rows delivered again change nothing.  The report judges each score by the
latest outcome among those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.operators.cleaning import converted, label_is_valid
from fundlens.operators.evaluation import model_threshold, predicted_class
from fundlens.operators.outcomes import export_micros
from fundlens.streaming.outcome_counts import _trigger
from fundlens.streaming.result_table import KeyedResultTable

REACH_DAYS = 365        # an outcome this long before or after a score still judges it
SCORE_KEYS = ["project_id", "model", "scored_at", "final_status", "p"]
OUTCOME_KEYS = ["outcome_at", "outcome"]


class LiveAccuracy:
    """Result tables and checkpoints of the two queries, under one folder."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.scores = KeyedResultTable(f"{self.path}/scores", SCORE_KEYS)
        self.judged = KeyedResultTable(f"{self.path}/judged", SCORE_KEYS + OUTCOME_KEYS)

    def start(self, scores: DataFrame, campaigns: DataFrame, available_now: bool = True,
              processing_time: str | None = None) -> list[StreamingQuery]:
        """Follow delivered scores and raw campaign exports, each in the order of its time."""
        scores = scores.where("p is not null").select(*SCORE_KEYS)
        timed = scores.withColumn("score_time", F.timestamp_micros(export_micros("scored_at"))).withWatermark("score_time", "0 seconds")
        outcomes = (campaigns.where(label_is_valid())
                    .select(F.col("project_id").alias("project"), F.col("exported_at").alias("outcome_at"),
                            converted("final_status").alias("outcome"),
                            F.timestamp_micros(export_micros()).alias("outcome_time"))
                    .withWatermark("outcome_time", "0 seconds"))
        # The join looks a day further, because days may have 23 or 25 hours in the session's zone.
        near = F.expr(f"project_id = project and outcome_time >= score_time - interval {REACH_DAYS + 1} days "
                      f"and outcome_time <= score_time + interval {REACH_DAYS + 1} days")
        apart = F.abs(export_micros("outcome_at") - export_micros("scored_at"))
        met = (timed.join(outcomes, near).where(apart <= REACH_DAYS * 86_400_000_000)
               .select(*SCORE_KEYS, *OUTCOME_KEYS))
        return [_trigger(rows.writeStream.outputMode("append").option("checkpointLocation", f"{self.path}/checkpoints/{name}")
                         .foreachBatch(table.write_batch), available_now, processing_time).start()
                for name, rows, table in (("scores", scores, self.scores), ("judged", met, self.judged))]

    def report(self, spark: SparkSession) -> DataFrame:
        """Scores, judged scores and accuracy for each UTC day and model."""
        none = [F.lit(None).cast("timestamp_ntz").alias("outcome_at"), F.lit(None).cast("int").alias("outcome")]
        known = self.scores.read(spark).select(*SCORE_KEYS, *none).union(
            self.judged.read(spark).select(*SCORE_KEYS, *OUTCOME_KEYS))
        last = known.groupBy(*SCORE_KEYS).agg(F.max(F.struct(*OUTCOME_KEYS)).alias("last"))
        right = predicted_class(F.col("p"), model_threshold(F.col("model"))) == F.col("last.outcome")
        return (last.groupBy(F.to_date("scored_at").alias("score_day"), "model")
                .agg(F.count("*").alias("n_scores"), F.count("last.outcome").alias("n_judged"),
                     F.avg(right.cast("double")).alias("accuracy")))
