"""Folders of plain-text files read as one row per line.

A line ends at a line feed, a carriage return, or both together.  Each row
remembers its file as a path relative to the folder read, taken from the
scan's file metadata, so no per-file driver work is needed however many
files there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def root_path(spark: SparkSession, path: str) -> str:
    """The decoded path component of a folder, qualified by its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getPath().rstrip("/")


def _path_component(uri):
    """Scheme and authority removed, percent-escapes decoded ('+' kept)."""
    without_scheme = F.regexp_replace(uri, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(without_scheme, F.lit("+"), F.lit("%2B")))


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """file_name (relative to ``path``) and value, one row per line."""
    prefix = root_path(spark, path) + "/"
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    file_path = _path_component(F.col("_metadata.file_path"))
    relative = F.when(file_path.startswith(prefix),
                      F.substring(file_path, len(prefix) + 1, 1 << 30)).otherwise(file_path)
    return lines.select(relative.alias("file_name"), "value")
