"""Day/month/year parsing, date keys and calendar labels. All are independent of the time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"

# Matches days 1 to 28, which are valid in every month.
ALWAYS_VALID_DATE_PATTERN = (
    r"\A(?:0?[1-9]|1[0-9]|2[0-8])/(?:0?[1-9]|1[0-2])/(?!0000)[0-9]{4}\z"
)

# Portuguese calendar labels. Weekdays start on Monday.
WEEKDAY_NAMES = ["seg", "ter", "qua", "qui", "sex", "sab", "dom"]
MONTH_NAMES = [
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
]


def parse_date(text: Column | str) -> Column:
    """Parse day/month/yyyy text with optional zero padding. Return null for other formats or invalid dates.

    Uses an ISO cast because Spark's pattern parser depends on session settings.
    """
    year = F.substring_index(text, "/", -1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    day = F.substring_index(text, "/", 1)
    return F.when(
        F.rlike(text, F.lit(DATE_PATTERN)),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def is_malformed_date(text: Column | str) -> Column:
    """Return whether the text is non-null but not a valid date. A regex fast path avoids parsing most values."""
    return (
        F.isnotnull(text)
        & ~F.rlike(text, F.lit(ALWAYS_VALID_DATE_PATTERN))
        & parse_date(text).isNull()
    )


def day_literal(day: date) -> Column:
    """Return a date literal that is correct for any year."""
    return F.lit(day.isoformat()).cast("date")


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that does not depend on the system time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_key(day: Column | str) -> Column:
    """Return the month as a yyyymm integer."""
    return F.year(day) * 100 + F.month(day)


def date_key(day: Column | str) -> Column:
    """Return the date as a yyyymmdd integer."""
    return month_key(day) * 100 + F.dayofmonth(day)


def month_number(day: Column | str) -> Column:
    """Return the number of months since January of year 0, for month arithmetic and ranges."""
    return F.year(day) * 12 + F.month(day) - 1


def month_number_of(day: date) -> int:
    """Return the ``month_number`` of a Python date."""
    return day.year * 12 + day.month - 1


def month_key_from_number(month_index: Column) -> Column:
    """Convert a ``month_number`` to a yyyymm key."""
    return (F.floor(month_index / 12) * 100 + month_index % 12 + 1).cast("int")


def weekday_name(day: Column | str) -> Column:
    """Return the Portuguese weekday abbreviation."""
    return F.get(F.lit(WEEKDAY_NAMES), F.weekday(day))


def month_name(day: Column | str) -> Column:
    """Return the Portuguese month name."""
    return F.get(F.lit(MONTH_NAMES), F.month(day) - 1)


def has_expired(end_date: Column, as_of: datetime) -> Column:
    """Return whether ``end_date`` at 00:00 is before ``as_of``. A null end date never expires."""
    last_expired_day = (as_of - timedelta(microseconds=1)).date()
    return end_date.isNotNull() & (end_date <= day_literal(last_expired_day))
