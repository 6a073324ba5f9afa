"""Timestamp parsing and UTC date/time helpers."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 timestamp with optional fractional seconds, and the UTC offset that may follow it.
_LOCAL_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:[0-5]\d)"

# CSV and JSON writer options for UTC timestamps with microsecond precision.
UTC_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}

_SECONDS_PER_DAY = 86_400
_SECONDS_PER_HOUR = 3_600


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset; null if invalid.

    A plain Spark cast would also accept date-only strings, time-only strings and time zone names.
    """
    text = F.trim(text)
    text_with_offset = F.when(
        text.rlike(rf"\A{_LOCAL_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"\A{_LOCAL_TIMESTAMP_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return text_with_offset.try_cast("timestamp")


def format_iso_timestamp(instant: str) -> Column:
    """Format a timestamp as an ISO-8601 string in UTC, regardless of the session time zone."""
    return F.get_json_object(F.to_json(F.array(instant), UTC_TIMESTAMP_OPTIONS), "$[0]")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return (F.pmod(F.unix_seconds(instant), _SECONDS_PER_DAY) / _SECONDS_PER_HOUR).cast(
        "int"
    )


def period_start(epoch_micros: Column, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing a timestamp, in epoch microseconds."""
    return epoch_micros - F.pmod(epoch_micros, to_micros(duration))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")
