"""Outcome statistics: success rates by segment, campaign lengths, late rows, competition at launch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import days_between_utc, epoch_day_number, epoch_to_utc_date
from fundlens.operators.cleaning import STRING_FILLER, converted, label_is_valid, repaired_country
from fundlens.operators.running import running_total

DAY_SECONDS = 86400
MICROS = 1_000_000


def _rates(df: DataFrame, key: Column, key_name: str) -> DataFrame:
    return (df.groupBy(key.alias(key_name))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(F.col("final_status") == 1).alias("n_success"))
            .withColumn("success_rate", F.col("n_success") / F.col("n")))


def success_rate_by_country(prepared: DataFrame) -> DataFrame:
    return _rates(prepared, F.col("country2"), "country2")


def goal_band(goal: Column) -> Column:
    """Largest power of ten not above the goal; NULL for goals below 1.

    Taken from the number of digits, so no logarithm rounding can misplace
    an exact power of ten.
    """
    return F.when(goal >= 1, F.pow(F.lit(10), F.length(goal.cast("string")) - 1).cast("bigint"))


def success_rate_by_goal_band(prepared: DataFrame) -> DataFrame:
    return _rates(prepared, goal_band(F.col("goal")), "band_low")


def success_rate_by_launch_month(raw: DataFrame) -> DataFrame:
    """Valid-label raw rows per UTC month of launch ('YYYY-MM', NULL if unknown)."""
    labelled = raw.where(label_is_valid()).select(
        converted("final_status").alias("final_status"),
        F.date_format(epoch_to_utc_date(converted("launched_at")), "yyyy-MM").alias("launch_month"))
    return _rates(labelled, F.col("launch_month"), "launch_month")


def campaign_duration_stats(raw: DataFrame) -> DataFrame:
    """Distribution of UTC campaign length in days per valid label."""
    days = days_between_utc(converted("deadline"), converted("launched_at"))
    labelled = (raw.where(label_is_valid())
                .select(converted("final_status").alias("final_status"), days.alias("days"))
                .where(F.col("days").isNotNull()))
    return (labelled.groupBy("final_status")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("days").alias("mean_days"),
                 F.min("days").alias("min_days"), F.max("days").alias("max_days"),
                 F.stddev_samp("days").alias("stddev_days")))


def export_micros(ts: Column | str = "exported_at") -> Column:
    """Microseconds since the epoch of a ``timestamp_ntz`` read as UTC wall time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def lateness(event_seconds: Column, exported: Column | str = "exported_at",
             allowed_hours: int = 48) -> Column:
    """True when the export came more than ``allowed_hours`` after the end of
    the UTC day of the event; NULL when the event time is unknown."""
    day_end = (F.floor(event_seconds / DAY_SECONDS) + 1).cast("decimal(24,0)") * DAY_SECONDS
    limit_micros = (day_end + allowed_hours * 3600) * MICROS
    return export_micros(exported).cast("decimal(38,0)") > limit_micros


def late_export_rows(raw: DataFrame, allowed_hours: int = 48) -> DataFrame:
    event = converted("state_changed_at")
    delay = (export_micros() / MICROS - event) / 3600.0
    return (raw.where(lateness(event, allowed_hours=allowed_hours))
            .select("project_id", "exported_at", epoch_to_utc_date(event).alias("event_day"),
                    delay.cast("double").alias("delay_hours")))


def live_rivals_at_launch(projects: DataFrame) -> DataFrame:
    """Per project, how many others of its country were live when it launched.

    ``projects`` has one raw row per project.  A launch adds a live campaign and a
    deadline takes it away, so a running total over both gives the number without
    a join of campaigns with campaigns.
    """
    times = (projects.select("project_id", F.coalesce(repaired_country(), F.lit(STRING_FILLER)).alias("country2"),
                             converted("launched_at").alias("launched_at"), converted("deadline").alias("deadline"))
             .where("deadline > launched_at"))
    events = times.select("project_id", "country2", F.inline(F.array(
        F.struct(F.col("launched_at").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("deadline").alias("at"), F.lit(-1).alias("change")))))
    live = running_total(events, "country2", "at", epoch_day_number("at"), "change", "live")
    return live.where("change = 1").select("project_id", "country2", F.col("at").alias("launched_at"),
                                           (F.col("live") - 1).alias("rivals"))


def time_to_outcome(projects: DataFrame) -> DataFrame:
    """Share of campaigns still without an outcome after each number of days since launch.

    ``projects`` has one raw row per project.  A campaign without an outcome counts as at
    risk until its export and then leaves unjudged (the Kaplan-Meier estimate).
    """
    ended = label_is_valid()
    seconds = F.when(ended, converted("state_changed_at")).otherwise(F.floor(export_micros() / MICROS))
    times = projects.select(ended.alias("ended"), seconds.cast("decimal(20,0)").alias("until"),
                            converted("launched_at").cast("decimal(20,0)").alias("launched"))
    per_day = (times.where("until >= launched").groupBy(F.expr(f"(until - launched) div {DAY_SECONDS}").alias("days"))
               .agg(F.count("*").alias("n"), F.count_if("ended").alias("n_outcomes")))
    # Days are few, however many campaigns there are.
    later, earlier = (Window.orderBy(order).rowsBetween(Window.unboundedPreceding, 0) for order in (F.desc("days"), F.asc("days")))
    left = 1 - F.col("n_outcomes") / F.col("at_risk")
    return (per_day.withColumn("at_risk", F.sum("n").over(later)).withColumn("open_share", F.product(left).over(earlier))
            .where("n_outcomes > 0").select("days", "at_risk", "n_outcomes", "open_share"))
