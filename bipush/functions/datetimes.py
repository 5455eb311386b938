"""Datetime expressions whose results do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    substring_index,
    timestamp_diff,
    timestamp_micros,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampType

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"

# The service's datetime format is yyyy-MM-dd HH:mm:ss, with no fractional seconds or UTC offset.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def format_datetime(
    value: Column, data_type: DataType, time_zone: str = "UTC"
) -> Column:
    """Format a date or timestamp for the service, truncating fractional seconds.

    A TIMESTAMP is rendered in ``time_zone``. A TIMESTAMP_NTZ is rendered as stored, even in a
    daylight saving gap, where ``date_format`` would shift it. A DATE is rendered as midnight.
    """
    if isinstance(data_type, DateType):
        return concat(value.cast("string"), lit(" 00:00:00"))
    if isinstance(data_type, TimestampType):
        seconds = unix_seconds(from_utc_timestamp(value, time_zone))
        value = expr(_EPOCH) + seconds.cast("interval second")
    return substring_index(value.cast("string"), ".", 1)


def parse_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` string as a date, or return null if invalid."""
    return when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def parse_datetime(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a TIMESTAMP_NTZ, or return null if invalid."""
    return when(text.rlike(rf"\A{_DATE} {_TIME}\z"), text.try_cast("timestamp_ntz"))


def ntz_to_utc_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC."""
    return timestamp_micros(timestamp_diff("MICROSECOND", expr(_EPOCH), timestamp_ntz))


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
