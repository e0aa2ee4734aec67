"""Date arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Epoch seconds beyond this magnitude (about 250,000 years) do not fit a
# Spark timestamp; zone-aware dates give NULL there instead of failing.
MAX_TIMESTAMP_SECONDS = 8_000_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day_number(seconds: Column | str) -> Column:
    """Days since 1970-01-01 of the UTC calendar date of an epoch instant."""
    return F.floor(_col(seconds) / SECONDS_PER_DAY).cast("bigint")


def epoch_to_utc_date(seconds: Column | str) -> Column:
    """UTC calendar date of an epoch instant (exact for every ``bigint``)."""
    days = epoch_day_number(seconds)
    in_range = days.between(-100_000_000, 100_000_000)
    return F.when(in_range, F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")))


def days_between_utc(end_seconds: Column | str, start_seconds: Column | str) -> Column:
    """Midnights crossed in UTC between two epoch instants; may be negative."""
    return (epoch_day_number(end_seconds) - epoch_day_number(start_seconds)).try_cast("int")


def epoch_to_local_wall_time(seconds: Column | str, zone: str) -> Column:
    """Wall-clock time (``timestamp_ntz``) of an epoch instant in ``zone``."""
    s = _col(seconds)
    utc_wall = F.timestamp_add("SECOND", s, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)
    return F.when(s.between(-MAX_TIMESTAMP_SECONDS, MAX_TIMESTAMP_SECONDS), local)


def days_between_in_zone(end_seconds: Column | str, start_seconds: Column | str,
                         zone: str) -> Column:
    """Calendar days between two instants as dated in ``zone`` (DST included)."""
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return days_between_utc(end_seconds, start_seconds)
    end = F.to_date(epoch_to_local_wall_time(end_seconds, zone))
    start = F.to_date(epoch_to_local_wall_time(start_seconds, zone))
    # Instants beyond the range of timestamps are counted in UTC days.
    return F.coalesce(F.datediff(end, start), days_between_utc(end_seconds, start_seconds))


def hours_between(end_seconds: Column | str, start_seconds: Column | str,
                  scale: int = 3) -> Column:
    """(end - start) / 3600 rounded half away from zero to ``scale`` places.

    Computed in exact decimal arithmetic: the rounding of a tie never depends
    on how a double happens to represent it, and no input overflows.
    """
    diff = _col(end_seconds).cast("decimal(20,0)") - _col(start_seconds).cast("decimal(20,0)")
    units = 10 ** scale
    # |d| * units / 3600 rounded half up: floor((2 * |d| * units + 3600) / 7200).
    magnitude = F.floor((F.abs(diff) * (2 * units) + 3600) / 7200)
    return (F.signum(diff) * magnitude / units).cast("double")
