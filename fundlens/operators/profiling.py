"""Profiles of the raw export: shape, statistics, frequencies and audits.

Reports over several columns share one scan: each row is unpivoted into
(report, value) pairs and one aggregation counts them all.  Counting is a
partial-then-final hash aggregate, so a value held by a third of all rows is
combined inside each map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.operators.cleaning import converted, is_shifted
from fundlens.operators.ranking import top_k_per_group
from fundlens.schemas import NUMERIC_COLUMN_ORDER, NUMERIC_TYPES

AUDIT_RAW_COLUMNS = ["disable_communication", "country", "currency"]
AUDIT_CONVERTED_COLUMNS = ["state_changed_at", "backers_count"]
DESCRIBED_COLUMNS = ["goal", "backers_count", "final_status"]


def _unpivot_counts(df: DataFrame, pairs: list[Column], names: list[str]) -> DataFrame:
    """Explode an array of structs per row (NULL entries skipped) and count them."""
    items = F.filter(F.array(*pairs), lambda x: x.isNotNull())
    return (df.select(F.inline(items))
            .groupBy(*names).agg(F.count(F.lit(1)).alias("count")))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, row count and column count."""
    columns = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)])
    return (df.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.inline(columns), "n_rows", F.lit(len(df.columns)).alias("n_cols")))


def describe_numeric(df: DataFrame, columns: list[str] = DESCRIBED_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min and max of leniently converted columns.

    All statistics come from a single aggregation pass.
    """
    stats = []
    for c in columns:
        v = converted(c)
        stats += [F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"),
                  F.stddev_samp(v).alias(f"{c}__stddev"), F.min(v).alias(f"{c}__min"),
                  F.max(v).alias(f"{c}__max")]
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"),
                 F.col(f"{c}__mean").cast("double").alias("mean"),
                 F.col(f"{c}__stddev").cast("double").alias("stddev"),
                 F.col(f"{c}__min").cast("int").alias("min"),
                 F.col(f"{c}__max").cast("int").alias("max"))
        for c in columns])
    return df.agg(*stats).select(F.inline(rows))


def _as_text(c: str) -> Column:
    """Raw audit columns as they are; converted ones as plain decimal digits."""
    if c in NUMERIC_TYPES:
        return converted(c).cast("string")
    return F.col(c)


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows per (column, value); NULL is its own value."""
    columns = columns or AUDIT_RAW_COLUMNS + AUDIT_CONVERTED_COLUMNS
    pairs = [F.struct(F.lit(c).alias("column_name"), _as_text(c).alias("value")) for c in columns]
    return _unpivot_counts(df, pairs, ["column_name", "value"])


def top_values(counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent values per column; ties by value, NULL first."""
    ranked = top_k_per_group(counts, ["column_name"],
                             [F.desc("count"), F.asc_nulls_first("value")], k)
    return ranked.select("column_name", F.col("rank").cast("int"), "value", "count")


def country_currency_pairs(df: DataFrame) -> DataFrame:
    return df.groupBy("country", "currency").agg(F.count(F.lit(1)).alias("count"))


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*columns).distinct()


def shifted_currency_audit(df: DataFrame) -> DataFrame:
    return (df.where(is_shifted()).groupBy("currency")
            .agg(F.count(F.lit(1)).alias("count")))


def class_balance(df: DataFrame) -> DataFrame:
    """Rows per converted label before invalid labels are removed."""
    return (df.groupBy(converted("final_status").alias("final_status"))
            .agg(F.count(F.lit(1)).alias("count")))


def currency_validity_audit(df: DataFrame) -> DataFrame:
    return (df.groupBy("currency")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("currency", (F.length("currency") == 3).alias("is_valid"), "count"))


def missing_value_profile(df: DataFrame) -> DataFrame:
    """NULL, empty and blank counts per column, from one aggregation pass."""
    aggs, rows = [], []
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__null"))
        if f.dataType.simpleString() == "string":
            aggs.append(F.count_if(c == "").alias(f"{f.name}__empty"))
            aggs.append(F.count_if((c != "") & c.rlike(r"^\s+$")).alias(f"{f.name}__blank"))
            empty, blank = F.col(f"{f.name}__empty"), F.col(f"{f.name}__blank")
        else:
            empty, blank = F.lit(0).cast("bigint"), F.lit(0).cast("bigint")
        rows.append(F.struct(F.lit(f.name).alias("column_name"),
                             F.col(f"{f.name}__null").alias("n_null"),
                             empty.alias("n_empty"), blank.alias("n_blank"),
                             F.col("__rows").alias("n_rows")))
    aggs.append(F.count(F.lit(1)).alias("__rows"))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def profile_raw_campaigns(df: DataFrame) -> DataFrame:
    """All frequency reports of the raw export from a single scan and shuffle."""
    def item(report: str, value: Column, value2: Column | None = None) -> Column:
        return F.struct(F.lit(report).alias("report"), value.alias("value"),
                        (value2 if value2 is not None else F.lit(None).cast("string")).alias("value2"))
    pairs = ([item(c, F.col(c)) for c in AUDIT_RAW_COLUMNS]
             + [item(c, _as_text(c)) for c in ["state_changed_at", "backers_count", "final_status"]]
             + [item("country_currency", F.col("country"), F.col("currency")),
                F.when(is_shifted(), item("shifted_currency", F.col("currency")))])
    return _unpivot_counts(df, pairs, ["report", "value", "value2"])


def preview_rows(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """First n rows in key order: a per-partition top-n merged in one task."""
    return df.orderBy(*(order_by or ["project_id", "exported_at"])).limit(n)


def cast_failures(df: DataFrame) -> DataFrame:
    """Numeric fields that are present but do not convert, one row per field."""
    items = F.array(*[
        F.when(F.col(c).isNotNull() & converted(c).isNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c in NUMERIC_COLUMN_ORDER])
    return df.select("project_id", "exported_at",
                     F.inline(F.filter(items, lambda x: x.isNotNull())))


def goal_quantiles(prepared: DataFrame, quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9),
                   accuracy: int = 10000) -> DataFrame:
    """Approximate goal quantiles per label, the -1 filler excluded.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error about 1/accuracy) that merges across partitions.
    """
    qs = F.array(*[F.lit(q) for q in quantiles])
    return (prepared.where(F.col("goal") >= 0)
            .groupBy("final_status")
            .agg(F.percentile_approx("goal", qs, accuracy).alias("_values"))
            .select("final_status",
                    F.inline(F.arrays_zip(qs.alias("q"), F.col("_values").alias("goal"))))
            .select(F.col("final_status").cast("int"), F.col("q").cast("double"),
                    F.col("goal").cast("int")))

