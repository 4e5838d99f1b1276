"""Date and time arithmetic on epoch microseconds, independent of the session time zone.

Local time is UTC+8 all year. An *hour number* is the number of whole hours since the epoch.
"""

from datetime import timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MICROS_PER_MILLISECOND = 1_000
MICROS_PER_SECOND = 1_000 * MICROS_PER_MILLISECOND
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

LOCAL_OFFSET_HOURS = 8
LOCAL_OFFSET_TEXT = f"+{LOCAL_OFFSET_HOURS:02d}:00"
LOCAL_ZONE = timezone(timedelta(hours=LOCAL_OFFSET_HOURS))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_to(value: Column, step: int) -> Column:
    """Round the integer `value` down to a multiple of `step`."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full range of a long."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-length period containing `timestamp`."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), period_micros))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in microseconds, saturating on long overflow."""
    start = F.unix_micros(start)
    end = F.unix_micros(end)
    saturated_diff = F.when(end > start, 2**63 - 1).when(end < start, 1 - 2**63)
    return F.coalesce(F.try_subtract(end, start), saturated_diff)


def hour_number(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the epoch."""
    return period_number(timestamp, MICROS_PER_HOUR)


def start_of_hour(hour: Column | str) -> Column:
    """Return the start timestamp of an hour number."""
    return F.timestamp_micros(_to_column(hour) * MICROS_PER_HOUR)


def hour_of_day(hour: Column | str) -> Column:
    """Convert an hour number to the local hour of day (0 to 23)."""
    return F.pmod(_to_column(hour) + LOCAL_OFFSET_HOURS, F.lit(24)).cast("int")


def hour_of_day_bit(hour: Column | str) -> Column:
    """Return a bitmask for the local hour of day, used to count distinct hours with `bit_or`."""
    return F.call_function("shiftleft", F.lit(1), hour_of_day(hour))


def day_number(hour: Column | str) -> Column:
    """Convert an hour number to local days since 1970-01-01."""
    return floor_div(_to_column(hour) + LOCAL_OFFSET_HOURS, 24).cast("int")


def first_hour_of_day(day: Column | str) -> Column:
    """Return the hour number of local midnight at the start of the given day number."""
    return _to_column(day).cast("long") * 24 - LOCAL_OFFSET_HOURS


def local_day(timestamp: Column | str) -> Column:
    """Return the local date of a timestamp."""
    local_micros = F.unix_micros(timestamp) + LOCAL_OFFSET_HOURS * MICROS_PER_HOUR
    return F.date_from_unix_date(floor_div(local_micros, MICROS_PER_DAY).cast("int"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))
