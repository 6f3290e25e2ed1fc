"""Time arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    extract,
    lit,
    regexp_extract,
    regexp_replace,
    trunc,
    when,
)

MICROS_PER_DAY = 86_400_000_000

# ISO-8601 calendar date with an optional time and UTC offset. Separators are optional.
_UTC_OFFSET = r"[+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?)"
_ISO_TIME = rf"\A(\d{{4}})-?(\d\d)-?(\d\d)(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|{_UTC_OFFSET})?)?\z"


def naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a timestamp."""
    return naive_utc(timestamp).date()


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal for comparison with timestamp columns."""
    return lit(naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def whole_days_since(column: str, as_of: datetime) -> Column:
    """Count the 24-hour periods from the column to ``as_of``, truncated toward zero and negative for later times."""
    return extract(lit("DAY"), time_literal(as_of) - col(column))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two timestamps in microseconds."""
    return call_function("div", end - start, lit(timedelta(microseconds=1)))


def week_start(date_column: str) -> Column:
    """Truncate a date to the Monday of its week, aliased as ``week_start``."""
    return trunc(date_column, "week").alias("week_start")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp such as ``2025-06-30T14:00:00+02:00`` to UTC. Return null for invalid input."""
    offset = regexp_extract(text, _ISO_TIME, 8)
    with_separators = regexp_replace(text, _ISO_TIME, "$1-$2-$3T$4:$5:$6.$7")
    local_time = regexp_replace(with_separators, r"(?<=[T:.])(?!\d)", "00").try_cast(
        "timestamp_ntz"
    )
    utc_time = convert_timezone(
        when(offset != "", offset).otherwise("Z"), lit("Z"), local_time
    )
    # Fast path: nearly all inputs are whole-second UTC timestamps, which need no conversion.
    is_utc = text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z")
    return when(is_utc, text.try_cast("timestamp_ntz")).when(
        text.rlike(_ISO_TIME), utc_time
    )
