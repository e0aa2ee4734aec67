"""Evaluation jobs over the ``campaign_scores`` table of delivered scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import cleaning, evaluation, score_quality
from fundlens.operators.versions import latest_versions
from fundlens.plans.campaign_jobs import read_campaigns
from fundlens.sources import read_table


def read_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivered campaign_scores table."""
    return read_table(spark, base_dir, "campaign_scores")


def predictions_from_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered score with the prediction of its model's decision rule."""
    return evaluation.threshold_predictions(read_scores(spark, base_dir))


def score_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label against prediction counts per model."""
    return evaluation.confusion_matrix(read_scores(spark, base_dir))


def score_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, error and threshold per model."""
    return evaluation.accuracy_report(read_scores(spark, base_dir))


def score_threshold_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and true/false-positive rates per model at thresholds 0.1 to 0.9."""
    return evaluation.threshold_accuracy_curve(read_scores(spark, base_dir))


def score_calibration_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean score against observed success per probability band and model."""
    return evaluation.score_calibration(read_scores(spark, base_dir))


def final_outcome_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last score of each project against the outcome that its latest export states."""
    latest = latest_versions(read_campaigns(spark, base_dir))
    outcomes = latest.select("project_id", cleaning.converted("final_status").alias("final_status"))
    return evaluation.final_outcome_quality(read_scores(spark, base_dir), outcomes)


def recalibrated_score_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each delivered score beside the success rate observed at it, per model."""
    return score_quality.recalibrated_scores(read_scores(spark, base_dir))


def score_accuracy_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error bars on the accuracy of each model and on the difference between models."""
    return score_quality.accuracy_intervals(read_scores(spark, base_dir))
