"""Retraining of a published classifier, which is replaced only by a better one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators import model_store, modeling
from fundlens.operators.evaluation import accuracy_of

#: The latest campaigns, on which models are compared.
TEST_DAYS = 365


def _exported_before(rows: DataFrame, days: int):
    """Whether a row was exported at least ``days`` before the last one."""
    last = rows.agg(F.max("exported_at")).first()[0]
    return F.col("exported_at") <= F.lit(last).cast("timestamp_ntz") - F.expr(f"INTERVAL '{days}' DAY")


def latest_rows(rows: DataFrame) -> DataFrame:
    """Rows of the last year of exports."""
    return rows.where(~_exported_before(rows, TEST_DAYS))


def earlier_rows(rows: DataFrame, days: int = TEST_DAYS) -> DataFrame:
    """Rows exported at least ``days`` before the last one, without projects that have a row in the last year."""
    return rows.where(_exported_before(rows, days)).join(
        latest_rows(rows).select("project_id").distinct(), "project_id", "left_anti")


def retrain(rows: DataFrame, stop_words: Sequence[str], folder: str) -> DataFrame:
    """Fit a new tree on prepared ``rows``, compare it with the model published in ``folder``, keep the better one.

    Both are judged on the last year of exports, which neither may have learned from.  On equal
    accuracy the published model stays.
    """
    spark = rows.sparkSession
    saved, saved_rows = model_store.current(spark, folder)
    train, test = earlier_rows(rows), latest_rows(rows)
    new, new_rows = modeling.fit_pipeline(train, stop_words, modeling.decision_tree()), train.count()
    before, after = (accuracy_of(model.transform(test)) for model in (saved, new))
    better = after > before
    if better:
        model_store.publish(spark, folder, new, new_rows)
    n_test = test.count()
    return spark.createDataFrame([("saved", saved_rows, n_test, before, not better), ("new", new_rows, n_test, after, better)],
                                 "version string, train_rows bigint, test_rows bigint, accuracy double, kept boolean")
