import pytest
from fundlens.plans import score_jobs as jobs

JOBS = {
    "threshold_predictions": jobs.predictions_from_scores,
    "confusion_matrix": jobs.score_confusion_matrix,
    "accuracy_report": jobs.score_accuracy,
    "threshold_accuracy_curve": jobs.score_threshold_curve,
    "score_calibration": jobs.score_calibration_bands,
    "evaluate_scored_campaigns": jobs.final_outcome_evaluation,
}


def test_confusion_cells_sum_to_evaluated_rows(spark, odd):
    scores = jobs.read_scores(spark, odd)
    cells = {r.model: r.s for r in jobs.score_confusion_matrix(spark, odd)
             .groupBy("model").sum("count").withColumnRenamed("sum(count)", "s").collect()}
    evaluated = {r.model: r["count"] for r in scores.where("final_status is not null and p is not null")
                 .groupBy("model").count().collect()}
    assert cells == evaluated
