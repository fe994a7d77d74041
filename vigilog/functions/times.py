"""Timezone-naive event timestamp functions, independent of the session time zone.

``date_trunc`` and ``date_format`` are avoided on purpose: they convert to a timezone-aware
timestamp first, which shifts times that fall into a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_UNITS = ("hour", "day", "week", "month")
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_timestamp(value: Column) -> Column:
    """Parse a timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format, returning null if invalid.

    Previously parsed values pass through unchanged.
    """
    text = value.cast("string")
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def to_calendar_date(timestamp: Column) -> Column:
    """Return the date part of a timestamp."""
    return timestamp.cast("date")


def format_time_of_day(timestamp: Column) -> Column:
    """Format the time of day as ``HH:mm:ss``."""
    return F.substring(timestamp.cast("string"), 12, 8)


def truncate_timestamp(timestamp: Column, unit: str) -> Column:
    """Truncate ``timestamp`` to the start of its hour, day, week (Monday) or month."""
    if unit not in TIME_UNITS:
        raise ValueError(f"unit must be one of {TIME_UNITS}, not {unit!r}")
    day = to_calendar_date(timestamp)
    if unit in ("week", "month"):
        day = F.trunc(day, unit)
    midnight = day.cast("timestamp_ntz")
    return (
        midnight + F.make_dt_interval(hours=F.hour(timestamp))
        if unit == "hour"
        else midnight
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole wall-clock seconds since 1970-01-01 00:00:00."""
    days = F.unix_date(to_calendar_date(timestamp)).cast("long")
    return (
        days * 86400
        + F.hour(timestamp) * 3600
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )
