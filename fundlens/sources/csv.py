"""Raw campaign exports as CSV files.

Files have a header row; fields holding a comma, quote or line break are
quoted, with quotes doubled inside; NULL is an empty unquoted field and the
empty string is ``""``.  Reading uses the declared schema (no inference
pass), allows records spanning lines and sets malformed records aside in a
corrupt-record column instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.schemas import CAMPAIGN_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
WRITE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CORRUPT = "_corrupt_record"
# Marks a quoted empty field while parsing, so it stays distinct from NULL.
_EMPTY_MARK = "\u0000"


def read_csv_with_errors(spark: SparkSession, path: str,
                         schema: T.StructType = CAMPAIGN_SCHEMA) -> DataFrame:
    """All records with the declared columns plus the corrupt-record column."""
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(with_corrupt)
           .option("header", True).option("multiLine", True)
           .option("quote", '"').option("escape", '"')
           .option("emptyValue", _EMPTY_MARK)
           .option("timestampNTZFormat", TIMESTAMP_FORMAT)
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
           .csv(path))
    restored = [F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                if isinstance(f.dataType, T.StringType) else F.col(f.name)
                for f in schema.fields]
    return raw.select(*restored, F.col(CORRUPT))


def _touch_all(schema: T.StructType):
    """Always true, but only known after parsing every declared field."""
    lengths = [F.length(F.col(f.name).cast("string")) for f in schema.fields]
    return F.coalesce(F.greatest(*lengths), F.lit(0)) >= 0


def read_campaign_csv(spark: SparkSession, path: str,
                      schema: T.StructType = CAMPAIGN_SCHEMA) -> DataFrame:
    """Well-formed records only, with exactly the declared columns.

    The filter also touches every declared column, through a condition that is
    always true but not provably so.  Otherwise a narrow query such as
    ``count()`` would parse only some fields, miss records that are malformed
    elsewhere, and Spark refuses plans reading only the corrupt-record column.
    """
    data = read_csv_with_errors(spark, path, schema)
    return data.where(F.col(CORRUPT).isNull() & _touch_all(schema)).drop(CORRUPT)


def malformed_records(spark: SparkSession, path: str,
                      schema: T.StructType = CAMPAIGN_SCHEMA) -> DataFrame:
    """The raw text of records that did not parse against the schema."""
    first = schema.fields[0].name
    return (read_csv_with_errors(spark, path, schema)
            .where(F.col(CORRUPT).isNotNull() & _touch_all(schema))
            .select(F.col(first), F.col(CORRUPT).alias("record")))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             multi_line: bool = False) -> DataFrame:
    """Generic CSV with a header: the declared schema when given, otherwise
    types inferred by an extra pass over the data.  Malformed rows become
    NULL-filled rows rather than failures."""
    reader = (spark.read.option("header", True).option("multiLine", multi_line)
              .option("mode", "PERMISSIVE"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def write_campaign_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write in the export's CSV dialect (see module doc); spaces are kept."""
    (df.write.mode(mode).option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", WRITE_TIMESTAMP_FORMAT)
     .csv(path))
    return path
