"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone.

`timestamp_diff`, `date_trunc` and `date_format` convert these values through the session time
zone, which shifts them by an hour if they fall in a daylight saving time (DST) gap. The helpers
here use only timestamp subtraction and interval addition, which do not involve a time zone.
"""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from stampwatch.functions import ColumnOrName, as_column

Clock = Callable[[], datetime]

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

MICROS_PER_SECOND = 1_000_000

_EPOCH = datetime(1970, 1, 1)

# ISO 8601 date and time (group 1), then optionally Z or an offset of up to 18 hours.
_ISO_TIMESTAMP_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2}[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?)"
    r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_naive_utc(datetime.now(UTC))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_ntz_literal(dt: datetime | None) -> Column:
    """Build a `timestamp_ntz` literal. `lit` would create a `timestamp` in the system time zone."""
    if dt is None:
        return F.expr("CAST(NULL AS TIMESTAMP_NTZ)")
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(' ')}'")


def to_whole_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since 0001-01-01, truncating fractional seconds."""
    return (as_column(timestamp) - timestamp_ntz_literal(datetime.min)).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count second boundaries crossed: 0.9 s to 1.1 s is 1. Negative if `end` precedes `start`."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def shift_timestamp(timestamp: ColumnOrName, offset: timedelta) -> Column:
    """Add a fixed offset, which may be negative, to the timestamp."""
    return as_column(timestamp) + F.lit(offset)


def period_index(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Return the index of the fixed UTC period (e.g. hour or day) containing the timestamp."""
    return F.floor(to_whole_seconds(timestamp) / int(period.total_seconds()))


def start_of_period(index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return timestamp_ntz_literal(datetime.min) + index * F.lit(period)


def floor_timestamp(timestamp: ColumnOrName, period: timedelta) -> Column:
    """Truncate the timestamp to the start of its fixed UTC period (e.g. hour or day)."""
    return start_of_period(period_index(timestamp, period), period)


def convert_timezone(timestamp: ColumnOrName, source_tz: str, target_tz: str) -> Column:
    """Convert a local timestamp from `source_tz` to `target_tz`."""
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz), timestamp)


def local_hour_of_week(timestamp: ColumnOrName, tz: str) -> Column:
    """Return the hour of the week in `tz` for a UTC timestamp, where Monday 00:00 is hour 0.

    This resolves the time zone once, whereas `convert_timezone` looks it up for every row.
    """
    epoch_offset = to_whole_seconds(timestamp_ntz_literal(_EPOCH))
    instant = F.timestamp_seconds(to_whole_seconds(timestamp) - epoch_offset)
    local_seconds = F.unix_seconds(F.from_utc_timestamp(instant, tz)) + epoch_offset
    # 0001-01-01 was a Monday.
    return (F.floor(local_seconds / 3600) % (7 * 24)).cast("int")


def local_hour(timestamp: ColumnOrName, tz: str) -> Column:
    """Return the hour of the day in `tz` for a UTC timestamp, accounting for DST."""
    return local_hour_of_week(timestamp, tz) % 24


def in_business_hours(timestamp: ColumnOrName, tz: str) -> Column:
    """Return whether a UTC timestamp falls on a weekday, 09:00 to 17:00 (exclusive), in `tz`."""
    hour_of_week = local_hour_of_week(timestamp, tz)
    return (hour_of_week < 5 * 24) & (hour_of_week % 24).between(9, 16)


def format_time_of_day(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as 24-hour HH:mm:ss."""
    return F.format_string(
        "%02d:%02d:%02d", F.hour(timestamp), F.minute(timestamp), F.second(timestamp)
    )


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 string to a UTC timestamp. Strings without an offset are treated as UTC.

    Returns null for malformed strings, invalid dates and timestamps outside the years 1 to 9999.
    Whitespace is not trimmed, and `T` and `Z` must be uppercase.
    """
    local_ts = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    suffix = F.substring(text, -6, 6)
    offset = F.when(F.substring(suffix, 1, 1).isin("+", "-"), suffix).otherwise("00:00")
    utc_ts = local_ts - offset.try_cast("interval hour to minute")
    return F.when(
        utc_ts.between(
            timestamp_ntz_literal(datetime.min), timestamp_ntz_literal(datetime.max)
        ),
        utc_ts,
    )


def to_utc_ntz(column: ColumnOrName, data_type: DataType, tz: str = "UTC") -> Column:
    """Convert a `timestamp`, `timestamp_ntz` (local to `tz`), date or ISO string column to UTC."""
    match data_type:
        case TimestampNTZType():
            return (
                as_column(column)
                if tz == "UTC"
                else convert_timezone(column, tz, "UTC")
            )
        case TimestampType():
            since_epoch = F.unix_micros(column) * F.lit(timedelta(microseconds=1))
            return timestamp_ntz_literal(_EPOCH) + since_epoch
        case DateType() | NullType():
            return as_column(column).cast("timestamp_ntz")
        case StringType():
            return parse_iso_timestamp(column)
    raise TypeError(f"a column of type {data_type.simpleString()} holds no times")
