"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    substring,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from speechlog.functions.numeric import floor_div

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Epoch second bounds for years 0001 through 9999.
_MIN_EPOCH_SECOND = -62_135_596_800
_MAX_EPOCH_SECOND = 253_402_300_799
_LOCAL_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"


def epoch_second(timestamp: Column) -> Column:
    """Truncate fractional epoch seconds to whole seconds; null outside the supported date range."""
    return when(
        timestamp.between(_MIN_EPOCH_SECOND, _MAX_EPOCH_SECOND),
        timestamp.try_cast("long"),
    )


def event_time(timestamp: Column) -> Column:
    """Convert fractional epoch seconds to a timestamp, truncating rather than rounding."""
    return timestamp_seconds(epoch_second(timestamp))


def period_number(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the period containing ``epoch_seconds``."""
    return floor_div(epoch_seconds, period_seconds)


def period_start(epoch_seconds: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the UTC-aligned period containing ``epoch_seconds``."""
    return timestamp_seconds(
        period_number(epoch_seconds, period_seconds) * period_seconds
    )


def utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(period_number(epoch_seconds, DAY).cast("int"))


def hour_of_day(epoch_seconds: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return pmod(period_number(epoch_seconds, HOUR), lit(24))


def local_datetime(timestamp: Column, zone: str = "UTC") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in ``zone``.

    Casts a ``timestamp_ntz`` to string because ``date_format`` would apply the session time zone.
    """
    local_seconds = unix_seconds(from_utc_timestamp(timestamp, zone))
    return timestamp_add("SECOND", local_seconds, _epoch_ntz()).cast("string")


def time_of_day(timestamp: Column, zone: str = "UTC") -> Column:
    """Format a timestamp as ``HH:mm:ss`` in ``zone``."""
    return substring(local_datetime(timestamp, zone), 12, 8)


def minute_label(timestamp: Column, zone: str = "UTC") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in ``zone``."""
    return substring(local_datetime(timestamp, zone), 1, 16)


def wall_clock_second(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC into epoch seconds, returning null if it is invalid."""
    parsed = when(text.rlike(_LOCAL_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))
    return (parsed - _epoch_ntz()).cast("long")


def fractional_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to fractional epoch seconds, the format used in events."""
    return unix_micros(timestamp) / MICROS_PER_SECOND


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded half to even to three decimals."""
    return bround(micros_between(start, end), -3) / MICROS_PER_SECOND


def _epoch_ntz() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
