"""Date and time expressions, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_from_unix_date,
    date_sub,
    floor,
    sequence,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

MAX_DAYS_IN_MONTH = 31
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def posting_day() -> Column:
    """Parse the date prefix of ``created_at``, returning null if it is missing or invalid.

    The UTC offset is ignored on purpose: a posting is dated in its author's local time.
    """
    date_prefix = substring("created_at", 1, 10)
    return when(
        date_prefix.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), date_prefix.try_cast("date")
    )


def trailing_month_start(as_of: Column) -> Column:
    """Return the date one calendar month before ``as_of``, clamped to the end of that month."""
    return add_months(as_of, -1)


def in_trailing_month(day: Column, as_of: Column) -> Column:
    """Check whether ``day`` is in the trailing month, which ends the day before ``as_of``."""
    return (day >= trailing_month_start(as_of)) & (day < as_of)


def trailing_month_days(as_of: Column) -> Column:
    """Return the 28 to 31 dates of the trailing month in ascending order."""
    return sequence(trailing_month_start(as_of), date_sub(as_of, 1))


def report_dates(day: Column, start_date: date, end_date: date) -> Column:
    """Return the dates in ``[start_date, end_date]`` whose trailing month contains ``day``."""
    candidate_dates = sequence(date_add(day, 1), date_add(day, MAX_DAYS_IN_MONTH))
    return F.filter(
        candidate_dates,
        lambda as_of: in_trailing_month(day, as_of)
        & as_of.between(start_date, end_date),
    )


def time_slot(timestamp: Column, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(time_slot(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)
