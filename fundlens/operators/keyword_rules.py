"""Keywords that campaigns often use together, and how often campaigns with them succeed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.text import lower_text
from fundlens.session import reliable_checkpoint

_SCHEMA = "items array<string>, freq long"


def keyword_rules(projects: DataFrame, stop_words: Iterable[str], least: int = 10, per_thousand: int = 1) -> DataFrame:
    """Sets of two or more keywords that enough projects have, with their success.

    ``projects`` has ``keywords`` (joined by hyphens) and ``final_status`` (0 or 1).  A set
    counts if at least ``least`` projects and ``per_thousand`` of a thousand have all of it.
    ``together`` compares their number with what independent keywords would give, and
    ``lift`` the success rate with that of all projects.
    """
    left_out = F.array(*[F.lit(w) for w in sorted({"", *stop_words})])
    items = F.coalesce(F.array_except(F.split(lower_text("keywords"), "-", -1), left_out), F.array().cast("array<string>"))
    rows = reliable_checkpoint(projects.select(items.alias("items"), "final_status"))
    n, succeeded = rows.agg(F.count("*"), F.sum("final_status")).first()
    enough = max(least, -(-n * per_thousand // 1000))
    if n:
        # Half a project less, so that rounding never asks for one more than enough.
        found = FPGrowth(itemsCol="items", minSupport=min((enough - 0.5) / n, 1.0),
                         numPartitions=rows.sparkSession.sparkContext.defaultParallelism).fit(rows).freqItemsets
        found = reliable_checkpoint(found.where(F.col("freq") >= enough))
    else:
        found = rows.sparkSession.createDataFrame([], _SCHEMA)
    single = found.where("size(items) = 1").select(F.col("items")[0].alias("item"), F.col("freq").alias("item_freq"))
    sets = (found.where("size(items) > 1").select(F.array_sort("items").alias("items"), "freq")
            .withColumn("item", F.explode("items")).join(single, "item").groupBy("items", "freq")
            .agg(F.product(F.col("item_freq") / n).alias("by_chance"), F.min(F.struct("item_freq", "item")).alias("rarest"))
            .withColumn("item", F.col("rarest.item")))
    # Projects meet a set at its rarest keyword.
    having = (rows.select(F.col("items").alias("all_items"), "final_status", F.explode("items").alias("item"))
              .join(sets, "item").where(F.size(F.array_except("items", "all_items")) == 0))
    rate = F.avg(F.col("final_status").cast("double"))
    return (having.groupBy("items").agg(F.first("freq").alias("n_projects"), F.first("by_chance").alias("by_chance"),
                                        rate.alias("success_rate"))
            .select(F.array_join("items", "-").alias("keywords"), F.size("items").alias("n_keywords"), "n_projects",
                    (F.col("n_projects") / n / F.col("by_chance")).alias("together"), "success_rate",
                    (F.col("success_rate") / F.lit(succeeded / n if succeeded else None).cast("double")).alias("lift")))
