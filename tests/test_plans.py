"""Physical-plan properties: no Python evaluation, partial aggregation, pushdown."""

import pytest

from fundlens.plans import campaign_jobs, feature_jobs, profile_jobs, score_jobs, word_jobs

JOBS = [campaign_jobs.prepared_campaigns, profile_jobs.raw_profile, profile_jobs.latest_project_versions,
        profile_jobs.missing_values, word_jobs.corpus_word_report, word_jobs.top_file_words,
        word_jobs.case_variant_words, feature_jobs.term_count_table, feature_jobs.outcome_terms,
        score_jobs.score_threshold_curve]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_word_counts_aggregate_before_shuffle(spark, sf001):
    plan = _plan(word_jobs.word_frequencies(spark, sf001))
    assert "partial_count" in plan


def test_top_words_per_file_limits_before_shuffle(spark, sf001):
    plan = _plan(word_jobs.top_file_words(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(campaign_jobs.shifted_campaign_rows(spark, sf001))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,False)]" in plan
