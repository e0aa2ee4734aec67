"""Frequent items from Spark's mergeable top-k sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that the sketch follows, and the most it reports.
TRACKED, REPORTED = 10_000, 2_000


def frequent_words(lines: DataFrame, support: float = 0.001, value: str = "value") -> DataFrame:
    """Words that make up more than ``support`` of all words, with approximate counts.

    One pass: every task sketches its own lines, and only sketches are shuffled.
    An estimate errs by at most a small multiple of N / ``TRACKED``.
    """
    words = lines.select(F.explode(F.split(F.col(value), " ", -1)).alias("word"))
    found = words.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(word, {REPORTED}, {TRACKED})").alias("top"))
    return (found.select("n", F.inline("top")).where(F.col("count") > F.col("n") * support)
            .select(F.col("item").alias("word"), "count"))
