"""Cleaning and preparation jobs over the raw ``campaigns`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import cleaning
from fundlens.schemas import CAMPAIGN_SCHEMA
from fundlens.session import fresh_path
from fundlens.sources import table_path, write_parquet
from fundlens.sources.csv import malformed_records, read_campaign_csv


def read_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw export with its declared schema (all text, export time a timestamp)."""
    return spark.read.schema(CAMPAIGN_SCHEMA).parquet(table_path(base_dir, "campaigns"))


def prepared_campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared campaigns as a lazy plan (no write); used by downstream jobs."""
    return cleaning.prepare_campaigns(read_campaigns(spark, base_dir))


def prepare_campaigns_table(spark: SparkSession, base_dir: str,
                            output_path: str | None = None) -> DataFrame:
    """Prepare the raw export and write it as Parquet, failing if the target exists.

    Returns the written table read back, so later steps start from storage
    rather than from the whole lineage.
    """
    target = output_path or fresh_path(spark, "prepared_campaigns")
    write_parquet(prepared_campaigns(spark, base_dir), target, mode="errorifexists")
    return spark.read.parquet(target)


def lenient_cast_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows with the seven numeric text columns converted leniently (junk becomes NULL)."""
    return cleaning.lenient_cast_campaigns(read_campaigns(spark, base_dir))


def without_leakage_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows without the columns known only after a campaign ends and the unused flag."""
    return cleaning.drop_leakage_columns(read_campaigns(spark, base_dir))


def shifted_campaign_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose fields moved one place (country reads exactly 'False')."""
    return cleaning.shifted_rows(read_campaigns(spark, base_dir))


def repaired_country_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired country and three-character currency per raw row, before filling."""
    return cleaning.repair_country_currency(read_campaigns(spark, base_dir))


def rows_with_valid_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows whose label converts to 0 or 1, with the converted label."""
    return cleaning.valid_label_rows(read_campaigns(spark, base_dir))


def campaign_length_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar days from launch to deadline, in UTC and in Europe/Paris."""
    return cleaning.campaign_days(read_campaigns(spark, base_dir))


def preparation_hours_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from creation to launch, rounded half away from zero to 3 places."""
    return cleaning.preparation_hours(read_campaigns(spark, base_dir))


def campaign_text_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased title, description and keywords and their joined text."""
    return cleaning.campaign_text(read_campaigns(spark, base_dir))


def quarantined_campaigns(spark: SparkSession, base_dir: str,
                          output_path: str | None = None) -> DataFrame:
    """Write the rows preparation drops, with the reason, to their own table."""
    target = output_path or fresh_path(spark, "quarantined_campaigns")
    write_parquet(cleaning.quarantine_invalid_campaigns(read_campaigns(spark, base_dir)), target)
    return spark.read.parquet(target)


def prepare_csv_exports(spark: SparkSession, folder: str, output_path: str, malformed_path: str) -> DataFrame:
    """Prepare a folder of CSV exports and write the result, failing if a target exists.

    Records that do not fit the declared schema go to a table of their own.
    """
    write_parquet(malformed_records(spark, folder), malformed_path, mode="errorifexists")
    write_parquet(cleaning.prepare_campaigns(read_campaign_csv(spark, folder)), output_path, mode="errorifexists")
    return spark.read.parquet(output_path)
