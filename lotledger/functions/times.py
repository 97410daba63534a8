"""Helpers for wall-clock (`timestamp_ntz`) values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_BEHIND_UTC = 3

_ISO_TIME = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d"


def time_literal(text: str | None) -> Column:
    """Build a `timestamp_ntz` literal. A Python datetime would be interpreted as an instant in the local time zone."""
    return F.lit(text).cast("timestamp_ntz")


def hours(count: int) -> Column:
    """Return an interval of `count` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def observation_time(started_utc: Column) -> Column:
    """Return the timestamp for a run's listings: its start in local time, truncated to seconds."""
    started_local = started_utc - hours(HOURS_BEHIND_UTC)
    return F.substring_index(started_local.cast("string"), ".", 1).cast("timestamp_ntz")


def parse_wall_clock(text: Column) -> Column:
    """Parse a leading ISO timestamp, discarding any UTC offset. Return null if there is no timestamp."""
    return F.regexp_extract(text, _ISO_TIME, 0).try_cast("timestamp_ntz")


def end_of_day(day: Column) -> Column:
    """Return the timestamp of the last microsecond of a date."""
    return F.date_add(day, 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 MICROSECOND")
