"""Parse log timestamps and truncate them to UTC periods.

Results do not depend on the session time zone or ANSI mode, and the column expressions never
raise on malformed strings.
"""

import re
from calendar import monthrange
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    trim,
    trunc,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

PERIODS = ("day", "week", "month")

_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_DAY_FIRST_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)\z"

# Inclusive epoch millisecond bounds for the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _parse_iso(text: Column) -> Column:
    with_offset = when(
        text.rlike(_DATETIME_PATTERN + r"\z"), concat(text, lit("Z"))
    ).when(text.rlike(_DATETIME_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text)
    return with_offset.try_cast("timestamp")


def _parse_epoch_seconds(text: Column) -> Column:
    return timestamp_seconds(when(text.rlike(r"\A\d{10}\z"), text).try_cast("bigint"))


def _parse_epoch_millis(text: Column) -> Column:
    return timestamp_millis(when(text.rlike(r"\A\d{13}\z"), text).try_cast("bigint"))


def _parse_day_first(text: Column) -> Column:
    iso_text = regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4")
    return when(text.rlike(_DAY_FIRST_PATTERN), _parse_iso(iso_text))


TIMESTAMP_PARSERS = {
    "iso": _parse_iso,
    "epoch_seconds": _parse_epoch_seconds,
    "epoch_millis": _parse_epoch_millis,
    "day_first": _parse_day_first,
}


def parse_event_time(
    raw_timestamp: Column | str = "timestamp", form: str = "iso"
) -> Column:
    """Parse a timestamp string, returning null if it does not match the format `form`.

    `form` is a key of `TIMESTAMP_PARSERS` or a Spark datetime pattern without a time zone. Spaces
    are trimmed, timestamps without an offset are treated as UTC, and invalid dates never roll over.
    """
    text = trim(raw_timestamp)
    if form in TIMESTAMP_PARSERS:
        return TIMESTAMP_PARSERS[form](text)
    return try_to_timestamp(concat(text, lit("Z")), lit(form + "X"))


def event_time_value(text: str) -> datetime:
    """Parse an ISO timestamp string into a UTC datetime. Raise `ValueError` if it is invalid."""
    text = text.strip(" ")
    if not re.fullmatch(f"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}?", text, re.ASCII):
        raise ValueError(f"{text!r} is not a date and time")
    time = datetime.fromisoformat(text)
    try:
        return time.replace(tzinfo=time.tzinfo or timezone.utc).astimezone(timezone.utc)
    except OverflowError as error:
        raise ValueError(f"{text!r} lies outside the calendar") from error


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return timestamp_millis(when(millis.between(*_EPOCH_MILLIS_RANGE), millis))


def time_bucket(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing `time`, counted from the Unix epoch."""
    return floor(unix_seconds(time) / bucket_seconds)


def utc_hour(time: Column | str) -> Column:
    """Truncate `time` to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(time, HOUR) * HOUR)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of `time`."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_week(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing `time`."""
    return period_start(utc_day(time), "week")


def period_start(day: Column, period: str) -> Column:
    """Return the start date of the day, week or month containing `day`."""
    _validate_period(period)
    return day if period == "day" else trunc(day, period)


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def period_bounds(day: date, period: str) -> tuple[date, date]:
    """Return the first and last dates of the day, week or month containing `day`."""
    _validate_period(period)
    if period == "month":
        return day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
    monday = day - timedelta(day.weekday())
    return (monday, monday + timedelta(6)) if period == "week" else (day, day)


def _validate_period(period: str) -> None:
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from `start` to `end` as an integer."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_text(time: Column | str) -> Column:
    """Format `time` as yyyy-MM-dd HH:mm:ss in UTC, with fractional seconds if nonzero."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(time), epoch).cast("string")
