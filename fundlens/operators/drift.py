"""How far each year's campaigns differ from those of all earlier years."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.operators.modeling import CATEGORY_FEATURES, LABEL, NUMERIC_FEATURES
from fundlens.operators.running import running_total
from fundlens.session import reliable_checkpoint

SCHEMA = "export_year int, feature string, n_past bigint, n_new bigint, distance double"


def _values() -> Column:
    """A row's values as (feature, label, number): labels for categories and tokens, numbers for the rest."""
    none = F.lit(None)
    numbers = [F.struct(F.lit(c).alias("feature"), none.cast("string").alias("label"), F.col(c).cast("double").alias("number"))
               for c in NUMERIC_FEATURES]
    labels = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("label"), none.cast("double").alias("number"))
              for c in (*CATEGORY_FEATURES, LABEL)]
    tokens = F.transform("filtered", lambda t: F.struct(
        F.lit("text").alias("feature"), t.alias("label"), none.cast("double").alias("number")))
    return F.concat(F.array(*numbers, *labels), tokens)


def _magnitude_band(number: str) -> Column:
    """A coarser, never falling function of a number: 64 bands for each doubling."""
    return F.signum(number) * F.floor(F.log2(F.abs(number) + 1) * 64)


def feature_drift(docs: DataFrame) -> DataFrame:
    """Distance between each export year's values and those of all earlier years, for every feature.

    ``docs`` holds prepared campaigns with their ``filtered`` tokens.  Numbers are compared by
    the greatest gap between their cumulative shares (Kolmogorov-Smirnov), labels and tokens by
    half the sum of gaps between their shares (total variation).  Rows are counted once for each
    distinct value; NULL values are left out, and a feature without past or new values has no row.
    """
    year = F.year("exported_at")
    years = sorted(r[0] for r in docs.select(year).where(year.isNotNull()).distinct().collect())
    if len(years) < 2:
        return docs.sparkSession.createDataFrame([], SCHEMA)
    counts = (docs.select(year.alias("year"), F.inline(_values())).where("label IS NOT NULL OR number IS NOT NULL")
              .groupBy("feature", "label", "number")
              .agg(*[F.count_if(F.col("year") == y).alias(f"in_{y}") for y in years]))
    in_year = [F.col(f"in_{y}") for y in years]
    spans = [F.struct(F.lit(y).alias("export_year"), past.alias("past"), new.alias("new"))
             for y, past, new in zip(years[1:], accumulate(in_year), in_year[1:])]
    # One row a distinct value and year, read three times below.
    values = reliable_checkpoint(counts.select("feature", "label", "number", F.inline(F.array(*spans)))
                                 .where("past + new > 0"))
    sizes = (values.groupBy("export_year", "feature").agg(F.sum("past").alias("n_past"), F.sum("new").alias("n_new"))
             .where("n_past > 0 AND n_new > 0"))
    gaps = values.join(sizes, ["export_year", "feature"]).select(
        F.struct("export_year", "feature", "n_past", "n_new").alias("part"), "label", "number",
        (F.col("past") / F.col("n_past") - F.col("new") / F.col("n_new")).alias("gap"))
    of_labels = gaps.where("label IS NOT NULL").groupBy("part").agg((F.sum(F.abs("gap")) / 2).alias("distance"))
    of_numbers = (running_total(gaps.where("number IS NOT NULL"), "part", "number", _magnitude_band("number"), "gap", "lead")
                  .groupBy("part").agg(F.max(F.abs("lead")).alias("distance")))
    return of_labels.unionByName(of_numbers).select("part.*", F.least("distance", F.lit(1.0)).alias("distance"))
