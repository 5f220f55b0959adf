"""Date and age expressions, computed from epoch offsets so they are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

MILLIS_PER_DAY = 86_400_000
MICROS_PER_DAY = 1000 * MILLIS_PER_DAY

# Limit of the nanosecond timestamp range (1677 to 2262). Values outside it are data entry errors.
MAX_EPOCH_MILLIS = 9_223_372_036_854


def parse_extended_json_date(date_struct: Column) -> Column:
    """The instant in ``{"$date": {"$numberLong": "<epoch ms>"}}``; null unless it is an integer in range."""
    millis = date_struct["$date"]["$numberLong"].try_cast("long")
    return timestamp_millis(
        when(millis.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), millis)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, floored, so minus one hour gives -1."""
    return floor(micros_between(start, end) / MICROS_PER_DAY)


def postmenstrual_age(
    timestamp: Column | str, birth_timestamp: Column | str, gestational_days: Column
) -> Column:
    """Return the gestational days at birth plus the days elapsed from birth to ``timestamp``."""
    return gestational_days + elapsed_days(birth_timestamp, timestamp)


def completed_weeks(days: Column) -> Column:
    """Convert an age in days to completed weeks."""
    return floor(days / 7)


def _epoch_day(timestamp: Column | str) -> Column:
    return floor(unix_millis(timestamp) / MILLIS_PER_DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(_epoch_day(timestamp).cast("int"))


def utc_week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its week (Monday 00:00 UTC)."""
    day = _epoch_day(timestamp)
    days_since_monday = pmod(day + 3, lit(7))  # The Unix epoch began on a Thursday.
    return timestamp_millis((day - days_since_monday) * MILLIS_PER_DAY)
