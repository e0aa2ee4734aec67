import math

import pytest
from pyspark.sql import functions as F

from fundlens.operators import profiling
from fundlens.plans import profile_jobs as jobs

JOBS = {
    "profile_raw_campaigns": jobs.raw_profile,
    "table_shape": jobs.raw_table_shape,
    "describe_numeric": jobs.numeric_summary,
    "value_counts": jobs.audit_value_counts,
    "top_values": jobs.audit_top_values,
    "country_currency_pairs": jobs.country_currency_counts,
    "distinct_deadlines": jobs.distinct_deadline_values,
    "shifted_currency_audit": jobs.shifted_row_currencies,
    "class_balance": jobs.label_balance,
    "currency_validity_audit": jobs.currency_validity,
    "missing_value_profile": jobs.missing_values,
    "preview_rows": jobs.first_rows,
    "cast_failures": jobs.numeric_cast_failures,
    "exact_duplicate_campaigns": jobs.duplicate_export_rows,
    "latest_campaign_versions": jobs.latest_project_versions,
    "success_rate_by_country": jobs.country_success_rates,
    "success_rate_by_goal_band": jobs.goal_band_success_rates,
    "success_rate_by_launch_month": jobs.launch_month_success_rates,
    "campaign_duration_stats": jobs.duration_stats,
    "late_export_rows": jobs.late_exports,
    "project_version_audit": jobs.project_versions,
    "campaign_version_history": jobs.project_history,
    "live_rivals_at_launch": jobs.launch_rivals,
}


def test_counts_sum_to_rows(spark, odd):
    total = jobs.read_campaigns(spark, odd).count()
    sums = (jobs.raw_profile(spark, odd).where("report <> 'shifted_currency'")
            .groupBy("report").agg(F.sum("count").alias("s")).collect())
    assert sums and all(r.s == total for r in sums)


def test_top_values_ties_by_value(spark):
    counts = spark.createDataFrame([("c", "b", 2), ("c", "a", 2), ("c", None, 2), ("c", "d", 1)],
                                   "column_name string, value string, count bigint")
    got = [(r.rank, r.value) for r in profiling.top_values(counts, 2).collect()]
    assert got == [(1, None), (2, "a")]
