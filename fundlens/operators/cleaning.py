"""Cleaning and preparation of raw campaign exports.

The preparation is a single projection plus a filter: no shuffle, so it
streams through each input split and works unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions import (concat_text, days_between_in_zone, days_between_utc,
                                hours_between, lenient_integer, lower_text)
from fundlens.schemas import LEAKAGE_COLUMNS, NUMERIC_TYPES

SHIFT_MARKER = "False"          # country value of rows whose fields moved one place
CURRENCY_CODE_LENGTH = 3
STRING_FILLER = "unknown"       # filler for missing text after preparation
NUMBER_FILLER = -1              # filler for missing numbers after preparation
VALID_LABELS = (0, 1)           # 0 failed, 1 succeeded


def converted(name: str) -> Column:
    """The lenient integer value of one of the seven numeric text columns."""
    return lenient_integer(F.col(name), NUMERIC_TYPES[name])


def lenient_cast_campaigns(raw: DataFrame) -> DataFrame:
    """Convert the seven numeric text columns in place; junk becomes NULL."""
    return raw.withColumns({c: converted(c) for c in NUMERIC_TYPES if c in raw.columns})


def drop_leakage_columns(raw: DataFrame, columns: list[str] = LEAKAGE_COLUMNS) -> DataFrame:
    """Remove columns known only after the outcome, and the unused flag."""
    return raw.drop(*columns)


def is_shifted(country: Column | str = "country") -> Column:
    """True for rows whose country holds the exact shift marker."""
    c = F.col(country) if isinstance(country, str) else country
    return c == F.lit(SHIFT_MARKER)


def shifted_rows(raw: DataFrame) -> DataFrame:
    """Rows whose fields moved one place: country is exactly 'False'."""
    return raw.where(is_shifted()).select("project_id", "exported_at", "country", "currency")


def repaired_country(country: str = "country", currency: str = "currency") -> Column:
    """The raw currency on shifted rows, where the country landed; else country."""
    return F.when(is_shifted(country), F.col(currency)).otherwise(F.col(country))


def validated_currency(currency: str = "currency") -> Column:
    """The currency when it has exactly three characters, else NULL."""
    c = F.col(currency)
    return F.when(F.length(c) == CURRENCY_CODE_LENGTH, c)


def repair_country_currency(raw: DataFrame) -> DataFrame:
    return raw.select("project_id", "exported_at",
                      repaired_country().alias("country2"),
                      validated_currency().alias("currency2"))


def label_is_valid(label: Column | None = None) -> Column:
    """True when the converted label is 0 or 1 (NULL labels are not valid)."""
    lab = converted("final_status") if label is None else label
    return F.coalesce(lab.isin(*VALID_LABELS), F.lit(False))


def valid_label_rows(raw: DataFrame) -> DataFrame:
    return (raw.where(label_is_valid())
            .select("project_id", "exported_at", converted("final_status").alias("final_status")))


def campaign_days(raw: DataFrame, zone: str = "Europe/Paris") -> DataFrame:
    """Calendar days from launch to deadline in UTC and in a second zone."""
    deadline, launched = converted("deadline"), converted("launched_at")
    return raw.select("project_id", "exported_at",
                      days_between_utc(deadline, launched).alias("days_utc"),
                      days_between_in_zone(deadline, launched, zone).alias("days_paris"))


def preparation_hours(raw: DataFrame) -> DataFrame:
    return raw.select("project_id", "exported_at",
                      hours_between(converted("launched_at"), converted("created_at"))
                      .alias("hours_prepa"))


def campaign_text(raw: DataFrame) -> DataFrame:
    """Lower-cased name, description and keywords, and their joined text."""
    name, desc, keywords = (lower_text(c) for c in ("name", "desc", "keywords"))
    return raw.select("project_id", "exported_at", name.alias("name"), desc.alias("desc"),
                      keywords.alias("keywords"), concat_text(name, desc, keywords).alias("text"))


def prepared_columns(keep_invalid: bool = False) -> list[Column]:
    """Expressions of the prepared table, computed from raw text columns."""
    name, desc, keywords = (lower_text(c) for c in ("name", "desc", "keywords"))
    deadline, launched, created = (converted(c) for c in ("deadline", "launched_at", "created_at"))
    cols = [
        F.col("project_id"),
        F.col("exported_at"),
        name.alias("name"),
        desc.alias("desc"),
        keywords.alias("keywords"),
        F.coalesce(converted("goal"), F.lit(NUMBER_FILLER)).alias("goal"),
        converted("final_status").alias("final_status"),
        F.coalesce(repaired_country(), F.lit(STRING_FILLER)).alias("country2"),
        F.coalesce(validated_currency(), F.lit(STRING_FILLER)).alias("currency2"),
        F.coalesce(days_between_utc(deadline, launched), F.lit(NUMBER_FILLER)).alias("days_campaign"),
        F.coalesce(hours_between(launched, created), F.lit(float(NUMBER_FILLER))).alias("hours_prepa"),
        F.coalesce(concat_text(name, desc, keywords), F.lit(STRING_FILLER)).alias("text"),
    ]
    if keep_invalid:
        cols.append(label_is_valid().alias("label_valid"))
    return cols


def prepare_campaigns(raw: DataFrame) -> DataFrame:
    """Raw export rows to the prepared, labelled campaign table.

    Keeps rows whose label converts to 0 or 1 (repeats stay repeated); repairs
    country and currency, derives the campaign length in UTC calendar days and
    the preparation hours, lower-cases and joins the text, and fills gaps with
    -1 or 'unknown'.  Only project_id and exported_at pass through unchanged.
    """
    return raw.where(label_is_valid()).select(*prepared_columns())


def quarantine_invalid_campaigns(raw: DataFrame) -> DataFrame:
    """The rows :func:`prepare_campaigns` drops, with the reason.

    'label_missing' when the raw label is NULL or does not convert,
    'label_invalid' when it converts to a number other than 0 or 1.
    """
    label = converted("final_status")
    return (raw.where(~label_is_valid(label))
            .select("project_id", "exported_at", F.col("final_status").alias("raw_final_status"),
                    F.when(label.isNull(), F.lit("label_missing"))
                    .otherwise(F.lit("label_invalid")).alias("reason")))

