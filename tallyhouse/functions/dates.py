"""Date arithmetic. Weeks start on Sunday, and nothing depends on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.logic import ColumnOrName, as_column

OPEN_END_DATE = date(9999, 12, 31)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def whole_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of hours from ``start`` to ``end``, truncated toward zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_HOUR)
    )


def month_start(day: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(day, "month")


def week_start(day: ColumnOrName) -> Column:
    """Return the Sunday on or before ``day``."""
    return F.date_sub(F.next_day(day, "Sunday"), 7)


def week_end(day: ColumnOrName) -> Column:
    """Return the Saturday on or after ``day``."""
    return F.date_sub(F.next_day(day, "Sunday"), 1)


def week_number(day: ColumnOrName) -> Column:
    """Return the week of the year (0 to 53). Days before the first Sunday are in week 0."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("int")


def is_leap_year(day: ColumnOrName) -> Column:
    """Return whether ``day`` falls in a leap year."""
    year = F.year(day)
    return (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))


def met_deadline(
    actual: ColumnOrName, deadline: ColumnOrName, key_date: date
) -> Column:
    """Return true if ``actual <= deadline``, else null if the deadline is after ``key_date``, else false."""
    actual = as_column(actual)
    deadline = as_column(deadline)
    return (
        F.when(actual <= deadline, True)
        .when(deadline > F.lit(key_date), None)
        .otherwise(False)
    )
