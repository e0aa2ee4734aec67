"""What each feature adds to the scores of a logistic model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.vectors import vector_entries


def explain_scores(model: PipelineModel, feature_names: Sequence[str], rows: DataFrame,
                   keep: Sequence[str] = ("project_id", "exported_at")) -> DataFrame:
    """One row for each scored row and feature that is not 0 there, and one for the intercept.

    ``contribution`` is in log-odds: those of a row add up to the log-odds of its probability.
    Terms and labels that the model does not know add nothing and give no rows.  The table of
    coefficients is broadcast; it has one row a feature, so the vocabulary's cap bounds it.
    """
    classifier = model.stages[-1]
    weights = [(-1, "intercept", float(classifier.intercept))]
    weights += [(i, name, float(w)) for i, (name, w) in enumerate(zip(feature_names, classifier.coefficients.toArray(), strict=True))]
    coefficients = rows.sparkSession.createDataFrame(weights, "position int, feature string, coefficient double")
    intercept = F.array(F.struct(F.lit(-1).alias("position"), F.lit(1.0).alias("value")))
    entries = model.transform(rows).select(
        *keep, vector_to_array("probability")[1].alias("probability"),
        F.inline(F.concat(intercept, vector_entries("features"))))
    return (entries.join(F.broadcast(coefficients), "position")
            .select(*keep, "probability", "feature", "value", (F.col("value") * F.col("coefficient")).alias("contribution")))
