"""Date and age helpers. None of them depend on the session time zone or fail on malformed input."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def parse_date(text: Column | str) -> Column:
    """Parse a leading yyyy-MM-dd date, or return null if it is invalid. Any trailing time or zone is ignored."""
    date_prefix = F.substring(text, 1, 10)
    return F.when(
        date_prefix.rlike("^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        date_prefix.try_cast("date"),
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the timestamp for 00:00 UTC on the given date."""
    start = datetime(day.year, day.month, day.day, tzinfo=UTC)
    return F.timestamp_seconds(F.lit(int(start.timestamp())))


def resolve_as_of_date(as_of: date | Column | None) -> Column:
    """Return `as_of` as a column, defaulting to the UTC date on which the query or micro-batch runs."""
    return to_utc_date(F.current_timestamp()) if as_of is None else F.lit(as_of)


def age_by_days(birth_date: Column, as_of: date | Column | None) -> Column:
    """Compute age in 365-day years, truncated toward zero. This is the accounts table's rule and ignores leap days."""
    return (F.datediff(resolve_as_of_date(as_of), birth_date) / 365).cast("int")


def age_by_calendar(birth_date: Column, as_of: date | Column | None) -> Column:
    """Compute age in completed calendar years. A 29 February birthday counts as 1 March in non-leap years."""

    def to_yyyymmdd(day: Column) -> Column:
        return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)

    return F.floor(
        (to_yyyymmdd(resolve_as_of_date(as_of)) - to_yyyymmdd(birth_date)) / 10_000
    ).cast("int")


def band(value: Column | str, width: int) -> Column:
    """Round an integer down to a multiple of `width`. For example, -3 becomes -10 with a width of 10."""
    return F.try_subtract(value, F.pmod(value, F.lit(width)))
