"""Date and timestamp functions. All use UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    overlay,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

_ISO_LOCAL = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?"
_ISO_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)"
_SECONDS_POSITION = len("YYYY-MM-DDTHH:MM") + 1


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(timestamp), DAY_SECONDS) / HOUR_SECONDS).cast("int")


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY_SECONDS)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    epoch_seconds = unix_seconds(timestamp)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, HOUR_SECONDS))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if ``end`` precedes ``start``."""
    return (unix_micros(end) - unix_micros(start)) / 1_000_000


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours."""
    return seconds_between(start, end) / HOUR_SECONDS


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add whole hours of elapsed time to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(hours) * (HOUR_SECONDS * 1_000_000)
    )


def month_key(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return date_format(day, "yyyy-MM")


def month_number(day: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(day) * 12 + month(day)


def date_key(day: Column | str) -> Column:
    """Convert a date to a ``YYYYMMDD`` integer key."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_offset = when(text.rlike(rf"{_ISO_LOCAL}{_ISO_ZONE}\z"), text).when(
        text.rlike(rf"{_ISO_LOCAL}\z"), concat(text, lit("Z"))
    )
    # Seconds are optional in ISO-8601, but Spark requires them before a zone offset.
    seconds_padding = when(substring(text, _SECONDS_POSITION, 1) == ":", "").otherwise(
        ":00"
    )
    return overlay(with_offset, seconds_padding, _SECONDS_POSITION, 0).try_cast(
        "timestamp"
    )
