"""Corrections of success probabilities, and error bars on the accuracy of models."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.evaluation import MODEL_THRESHOLDS, model_threshold, predicted_class
from fundlens.session import reliable_checkpoint

#: Times that the projects are drawn anew.
DRAWS = 1000


def recalibrated_scores(scores: DataFrame) -> DataFrame:
    """Each score with the success rate that its model's labelled scores show there.

    The correction never falls as ``p`` rises and is the closest such function to the
    labels.  Between neighbouring scores it runs straight.  There is one fit for each
    model, over its distinct scores.
    """
    rows = scores.where("p is not null").select("project_id", "model", "scored_at", "p", "final_status")
    evidence = reliable_checkpoint(rows.where("final_status is not null").groupBy("model", "p").agg(
        F.avg("final_status").alias("label"), F.count("*").cast("double").alias("weight")))
    models = [r.model for r in evidence.select("model").distinct().orderBy("model").collect()]
    kept = ["project_id", "model", "scored_at", "p"]

    def corrected(name: str) -> DataFrame:
        fitted = IsotonicRegression(featuresCol="p", labelCol="label", weightCol="weight",
                                    predictionCol="calibrated_p").fit(evidence.where(F.col("model") == name))
        return fitted.transform(rows.where(F.col("model") == name)).select(*kept, "calibrated_p")

    unknown = rows.where(~F.col("model").isin(models)) if models else rows
    return reduce(DataFrame.union, map(corrected, models), unknown.select(*kept, F.lit(None).cast("double").alias("calibrated_p")))


def _draws(keys: np.ndarray, count: int) -> np.ndarray:
    """How often each key is drawn in each of ``count`` samples: Poisson with mean 1, from hashes alone."""
    values = keys.view(np.uint64)[:, None] + np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    chance = (values ^ (values >> np.uint64(31))).astype(np.float64) / 2.0 ** 64
    limits = np.cumsum([np.exp(-1)] + [np.exp(-1) / np.prod(np.arange(1, k + 1, dtype=float)) for k in range(1, 12)])
    return np.searchsorted(limits, chance, side="right")


def accuracy_intervals(scores: DataFrame, thresholds: Mapping[str, float] = MODEL_THRESHOLDS, draws: int = DRAWS) -> DataFrame:
    """Accuracy of each model and difference of each two, with bounds that hold 95 % of the time.

    Projects are drawn anew with all their rows, because the rows of one project go right
    or wrong together.  How often a project is drawn follows from its id alone, so one
    pass gives every sample, and the same input gives the same bounds.
    """
    right = predicted_class(F.col("p"), model_threshold(F.col("model"), thresholds)) == F.col("final_status")
    projects = reliable_checkpoint(
        scores.where("final_status is not null and p is not null").groupBy("project_id", "model")
        .agg(F.count("*").alias("n"), F.count_if(right).alias("n_right")))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in (b.slice(i, 4096) for b in batches for i in range(0, b.num_rows, 4096)):
            drawn = _draws(batch["key"].to_numpy(), draws)
            models = np.array(batch["model"].to_pylist(), dtype=object)
            counts = np.stack([batch["n"].to_numpy(), batch["n_right"].to_numpy()])
            for model in set(models):
                at = models == model
                sums[model] = sums.get(model, 0) + counts[:, at] @ drawn[at]
        for model, (n, n_right) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([model] * draws, pa.string()), pa.array(range(draws), pa.int32()),
                                              pa.array(n), pa.array(n_right)], ["model", "draw", "n", "n_right"])

    drawn = (projects.select(F.xxhash64("project_id").alias("key"), "model", "n", "n_right")
             .mapInArrow(sample, "model string, draw int, n long, n_right long"))
    # Draw -1 is the data itself.
    every = drawn.union(projects.select("model", F.lit(-1), "n", "n_right")).groupBy("model", "draw").agg(
        (F.sum("n_right") / F.nullif(F.sum("n"), F.lit(0))).alias("accuracy"))
    every = reliable_checkpoint(every)
    other = every.select(F.col("model").alias("other_model"), "draw", F.col("accuracy").alias("other_accuracy"))
    values = every.select("model", F.lit(None).cast("string").alias("other_model"), "draw", F.col("accuracy").alias("value")).union(
        every.join(other, "draw").where("model < other_model")
        .select("model", "other_model", "draw", F.col("accuracy") - F.col("other_accuracy")))
    # A project counts once for each model and pair of models that it has a row of.
    models = [r.model for r in every.select("model").distinct().orderBy("model").collect()]
    named = [(a, None) for a in models] + [(a, b) for i, a in enumerate(models) for b in models[i + 1:]]
    of_project = projects.groupBy("project_id").agg(F.collect_set("model").alias("models"))
    pairs = F.array(*[F.when(F.arrays_overlap("models", F.array(*[F.lit(m) for m in pair if m])),
                             F.struct(F.lit(pair[0]).alias("model"), F.lit(pair[1]).cast("string").alias("other_model")))
                      for pair in named]) if named else F.expr("array(cast(null as struct<model: string, other_model: string>))")
    sizes = (of_project.select(F.explode(F.array_compact(pairs)).alias("pair")).groupBy("pair.model", "pair.other_model")
             .agg(F.count("*").alias("n_projects")).withColumnsRenamed({"model": "m", "other_model": "o"}))
    bound = lambda share: F.percentile(F.when(F.col("draw") >= 0, F.col("value")), F.lit(share))
    found = values.groupBy("model", "other_model").agg(
        F.max(F.when(F.col("draw") == -1, F.col("value"))).alias("estimate"), bound(0.025).alias("low"), bound(0.975).alias("high"))
    return found.join(sizes, (F.col("model") == F.col("m")) & F.col("other_model").eqNullSafe(F.col("o"))).select(
        "model", "other_model", "n_projects", "estimate", "low", "high")
