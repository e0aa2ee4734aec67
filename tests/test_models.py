import math
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from fundlens.operators import modeling
from fundlens.plans import model_jobs as jobs
from fundlens.plans.campaign_jobs import prepared_campaigns
from fundlens.plans.feature_jobs import stop_words


@pytest.fixture(scope="module")
def prepared01(spark, sf01):
    return prepared_campaigns(spark, sf01).cache()


def _majority_share(df):
    counts = [r["count"] for r in df.groupBy("final_status").count().collect()]
    return max(counts) / sum(counts)


@pytest.fixture(scope="module")
def logistic_scored(spark, sf01):
    return jobs.logistic_test_scores(spark, sf01).cache()


def test_logistic_scores_follow_threshold(logistic_scored):
    rows = logistic_scored.collect()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.prediction == int(r.probability > 0.3) for r in rows)


def test_saved_model_reloads_identically(spark, sf001):
    rows = jobs.save_reload_check(spark, sf001).collect()
    assert rows
    assert all(r.prediction_before == r.prediction_after for r in rows)
    assert all(r.probability_before == r.probability_after for r in rows)


def test_stored_words_give_the_same_features(spark, sf001):
    prepared = prepared_campaigns(spark, sf001)
    words = stop_words(spark, sf001)
    stored = modeling.stored_words(prepared, words)
    plain, again = modeling.fit_features(prepared, words), modeling.fit_features(stored, words)
    assert plain.feature_names == again.feature_names
    one, other = (features.transform(rows).select("project_id", "exported_at", "features")
                  for features, rows in ((plain, prepared), (again, stored)))
    assert sorted(map(str, one.collect())) == sorted(map(str, other.collect()))


def test_idf_weights_equal_mllib_idf(spark, sf001):
    from pyspark.ml.feature import IDF
    prepared = prepared_campaigns(spark, sf001)
    features = modeling.fit_features(prepared, stop_words(spark, sf001))
    counted = PipelineModel(stages=list(features.stages[:3])).transform(prepared)
    ours = features.stages[3].transform(counted)
    theirs = IDF(inputCol="rawFeatures", outputCol="idf").fit(counted).transform(counted)
    pairs = ours.select("tfidf").collect()
    other = theirs.select("idf").collect()
    assert len(pairs) == len(other)
    for a, b in zip(pairs, other):
        assert a.tfidf.toArray().tolist() == pytest.approx(b.idf.toArray().tolist(), rel=1e-12, abs=1e-12)


def test_scoring_without_a_saved_model_fails(spark, sf001):
    with pytest.raises(FileNotFoundError):
        jobs.saved_model_scores(spark, sf001, "never_trained")


def test_batch_scores_cover_every_row_and_repeat(spark, sf001):
    jobs.tree_test_scores(spark, sf001)
    first = jobs.saved_model_scores(spark, sf001).collect()
    again = jobs.saved_model_scores(spark, sf001).collect()
    assert len(first) == prepared_campaigns(spark, sf001).count()
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    for r in first:
        assert 0.0 <= r.probability <= 1.0
        assert r.prediction == (1 if r.probability > 0.5 else 0)


def test_coefficients_name_every_feature(spark, sf001):
    rows = jobs.logistic_coefficient_table(spark, sf001).collect()
    assert rows[0].feature_index == -1 and rows[0].feature_name == "(intercept)"
    indexes = [r.feature_index for r in rows[1:]]
    assert indexes == list(range(len(indexes)))
    names = [r.feature_name for r in rows[1:]]
    assert {"days_campaign", "hours_prepa", "goal"} <= set(names)
    assert any(n.startswith("tfidf:") for n in names) and any(n.startswith("country2=") for n in names)


def test_both_grids_score_every_point_and_save_the_best(spark, sf001):
    rows = jobs.both_grids(spark, sf001).collect()
    for grid, points in (("logistic", 12), ("tree", 77)):
        scores = [r for r in rows if r.grid == grid]
        assert len(scores) == points
        best = [r for r in scores if r.is_best]
        assert len(best) == 1 and best[0].validation_accuracy == max(r.validation_accuracy for r in scores)
        model = modeling.load_model(jobs.model_path(spark, sf001, f"{grid}_tuned") + "/best_model")
        assert modeling.score(model, prepared_campaigns(spark, sf001)).count() > 0


def test_feature_sets_share_the_test_rows(spark, sf001):
    rows = jobs.feature_set_comparison(spark, sf001).collect()
    assert len({(r.with_text, r.with_numbers, r.with_categories) for r in rows}) == len(rows) == 7
    assert len({(r.test_rows, r.majority_share) for r in rows}) == 1


def test_backtest_learns_from_earlier_exports_only(spark, sf001):
    rows = jobs.launch_year_backtest(spark, sf001).collect()
    assert rows
    raw = prepared_campaigns(spark, sf001)
    for r in rows:
        assert 0 < r.train_rows <= raw.where(F.year("exported_at") < r.launch_year).count()
        assert 0.5 <= r.majority_share <= 1 and 0 <= r.accuracy <= 1


def test_backtest_makes_features_once_a_year(spark, sf001, monkeypatch):
    made = []
    feature_rows = modeling.feature_rows
    monkeypatch.setattr(modeling, "feature_rows", lambda *a: made.append(1) or feature_rows(*a))
    rows = jobs.launch_year_backtest(spark, sf001).collect()
    assert len(made) == len({r.launch_year for r in rows})


def test_comparison_scores_four_models_on_the_same_rows(spark, sf001):
    rows = {r.model: r for r in jobs.model_comparison(spark, sf001).collect()}
    assert set(rows) == {"logistic", "logistic_tuned", "tree", "tree_tuned"}
    assert len({r.test_rows for r in rows.values()}) == 1
    assert all(math.isclose(r.accuracy + r.test_error, 1) for r in rows.values())
    assert [rows[m].threshold for m in ("logistic_tuned", "tree")] == [0.3, None]
