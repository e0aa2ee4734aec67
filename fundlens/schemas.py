"""Schemas of the campaign tables and the names of their columns."""

from pyspark.sql import types as T

# The raw export: every field is text exactly as exported, except the export time.
RAW_TEXT_COLUMNS = [
    "project_id", "name", "desc", "goal", "keywords", "disable_communication", "country",
    "currency", "deadline", "state_changed_at", "created_at", "launched_at", "backers_count",
    "final_status",
]
CAMPAIGN_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in RAW_TEXT_COLUMNS]
    + [T.StructField("exported_at", T.TimestampNTZType(), True)]
)
CAMPAIGN_COLUMNS = [f.name for f in CAMPAIGN_SCHEMA.fields]

# Numeric text columns and the integer type each converts to.
INT32_COLUMNS = ["goal", "backers_count", "final_status"]
EPOCH_COLUMNS = ["deadline", "state_changed_at", "created_at", "launched_at"]
NUMERIC_TYPES = {**{c: "int" for c in INT32_COLUMNS}, **{c: "bigint" for c in EPOCH_COLUMNS}}
NUMERIC_COLUMN_ORDER = ["goal", "deadline", "state_changed_at", "created_at", "launched_at",
                        "backers_count", "final_status"]

# Known only after a campaign ends, or never used: removed before modelling.
LEAKAGE_COLUMNS = ["disable_communication", "backers_count", "state_changed_at"]

PREPARED_COLUMNS = [
    "project_id", "exported_at", "name", "desc", "keywords", "goal", "final_status",
    "country2", "currency2", "days_campaign", "hours_prepa", "text",
]
PREPARED_SCHEMA = T.StructType([
    T.StructField("project_id", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("desc", T.StringType()),
    T.StructField("keywords", T.StringType()),
    T.StructField("goal", T.IntegerType()),
    T.StructField("final_status", T.IntegerType()),
    T.StructField("country2", T.StringType()),
    T.StructField("currency2", T.StringType()),
    T.StructField("days_campaign", T.IntegerType()),
    T.StructField("hours_prepa", T.DoubleType()),
    T.StructField("text", T.StringType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])
