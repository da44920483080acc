"""Strict parsing of API date strings, and UTC date arithmetic independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from lapledger.limits import SECONDS_PER_DAY

# These patterns reject the partial dates, whitespace and time zone names that Spark's casts accept.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOURS_MINUTES_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T{_HOURS_MINUTES_PATTERN}:[0-5]\d(?:Z|[+-]{_HOURS_MINUTES_PATTERN})"


def parse_timestamp(column: str) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss`` with ``Z`` or a UTC offset as a timestamp. Return null for any other input."""
    text = col(column)

    def parse_two_digits(position: int) -> Column:
        return text.substr(position, 2).try_cast("long")

    def hhmm_to_seconds(position: int) -> Column:
        return parse_two_digits(position) * 3_600 + parse_two_digits(position + 3) * 60

    midnight_seconds = (
        unix_date(text.substr(1, 10).try_cast("date")).cast("long") * SECONDS_PER_DAY
    )
    tz_prefix = text.substr(20, 1)
    offset = when(tz_prefix == "Z", 0).otherwise(
        when(tz_prefix == "-", -1).otherwise(1) * hhmm_to_seconds(21)
    )
    epoch_seconds = (
        midnight_seconds + hhmm_to_seconds(12) + parse_two_digits(18) - offset
    )
    return when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), timestamp_seconds(epoch_seconds)
    )


def parse_date(column: str) -> Column:
    """Parse ``YYYY-MM-DD`` as a date. Return null for other formats and invalid calendar dates."""
    return when(
        col(column).rlike(rf"\A{_DATE_PATTERN}\z"), col(column).try_cast("date")
    )


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return trunc(utc_day(timestamp), "week")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_day(timestamp), "month")


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the floor of ``end - start`` in seconds, using integer arithmetic to keep long intervals exact."""
    return unix_seconds(timestamp_micros(unix_micros(end) - unix_micros(start)))


def utc_now() -> datetime:
    return datetime.now(timezone.utc)
