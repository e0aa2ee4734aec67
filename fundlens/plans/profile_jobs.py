"""Profiles, audits and outcome statistics of the campaign export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import outcomes, profiling, versions
from fundlens.operators.cleaning import converted
from fundlens.plans.campaign_jobs import prepared_campaigns, read_campaigns


def raw_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """All frequency reports of the raw export in long form (report, value, value2, count)."""
    return profiling.profile_raw_campaigns(read_campaigns(spark, base_dir))


def raw_table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name and type of every raw column with the row and column counts."""
    return profiling.table_shape(read_campaigns(spark, base_dir))


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of goal, backers and label."""
    return profiling.describe_numeric(read_campaigns(spark, base_dir))


def audit_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per value of the audited columns (NULL its own value)."""
    return profiling.value_counts(read_campaigns(spark, base_dir))


def audit_top_values(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent values of each audited column, ranked."""
    return profiling.top_values(profiling.value_counts(read_campaigns(spark, base_dir)), k)


def country_currency_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per raw (country, currency) pair."""
    return profiling.country_currency_pairs(read_campaigns(spark, base_dir))


def distinct_deadline_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct raw deadline texts."""
    return profiling.distinct_values(read_campaigns(spark, base_dir), ["deadline"])


def shifted_row_currencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw currency values on shifted rows, with their counts."""
    return profiling.shifted_currency_audit(read_campaigns(spark, base_dir))


def label_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per converted label before invalid labels are removed."""
    return profiling.class_balance(read_campaigns(spark, base_dir))


def currency_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per raw currency with whether it passes the three-character check."""
    return profiling.currency_validity_audit(read_campaigns(spark, base_dir))


def missing_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL, empty and blank counts per raw column."""
    return profiling.missing_value_profile(read_campaigns(spark, base_dir))


def first_rows(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The first n raw rows by project and export time."""
    return profiling.preview_rows(read_campaigns(spark, base_dir), n)


def numeric_cast_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric fields that are present but do not convert, one row per field."""
    return profiling.cast_failures(read_campaigns(spark, base_dir))


def duplicate_export_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows exported more than once, identical in every column, with their copies."""
    return versions.exact_duplicates(read_campaigns(spark, base_dir))


def latest_project_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest exported row of every project, whole and unchanged."""
    return versions.latest_versions(read_campaigns(spark, base_dir))


def project_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Re-export audit per project (versions, span, latest label, label changes)."""
    return versions.project_version_audit(read_campaigns(spark, base_dir), converted("final_status"))


def goal_quantiles_by_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate goal deciles and quartiles per label (rank error about 1/10,000)."""
    return profiling.goal_quantiles(prepared_campaigns(spark, base_dir))


def country_success_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared campaigns and success share per repaired country."""
    return outcomes.success_rate_by_country(prepared_campaigns(spark, base_dir))


def goal_band_success_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared campaigns and success share per power-of-ten goal band."""
    return outcomes.success_rate_by_goal_band(prepared_campaigns(spark, base_dir))


def launch_month_success_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid-label campaigns and success share per UTC launch month."""
    return outcomes.success_rate_by_launch_month(read_campaigns(spark, base_dir))


def duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of UTC campaign length in days per valid label."""
    return outcomes.campaign_duration_stats(read_campaigns(spark, base_dir))


def late_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows exported more than 48 hours after the end of their state-change UTC day."""
    return outcomes.late_export_rows(read_campaigns(spark, base_dir))


def project_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every changed version of each project, when it held and what changed."""
    return versions.version_history(read_campaigns(spark, base_dir))


def launch_rivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live campaigns of the same country at each project's launch, by its latest export."""
    return outcomes.live_rivals_at_launch(versions.latest_versions(read_campaigns(spark, base_dir)))


def outcome_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of projects still without an outcome by days since launch."""
    return outcomes.time_to_outcome(versions.current_versions(read_campaigns(spark, base_dir)))
