"""Timestamps and dates from ISO text, always read as UTC.

Service times arrive as '2019-03-04T10:15:00Z' and sometimes as
'2019-03-04 10:15:00'; both are UTC.  Parsing appends an explicit offset,
so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SECONDS_PER_DAY = 86_400
# 365.25 days in seconds: the length of a year in the elapsed-age rule.
SECONDS_PER_JULIAN_YEAR = 31_557_600


def parse_utc_timestamp(col: Column) -> Column:
    """ISO text with 'T' or ' ' before the time and optional 'Z' to a timestamp.

    Any other text, or an impossible date, gives NULL.
    """
    normalized = F.concat(
        F.regexp_replace(F.substring(col, 1, 19), "T", " "), F.lit("+00:00"))
    return F.when(col.rlike(TIMESTAMP_TEXT),
                  F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def parse_date(col: Column) -> Column:
    """'yyyy-mm-dd' text to a date; any other text gives NULL."""
    return F.when(col.rlike(DATE_TEXT), F.try_to_date(col, "yyyy-MM-dd"))


def date_start_seconds(date_col: Column) -> Column:
    """Epoch seconds of UTC midnight at the start of a date."""
    return F.unix_date(date_col).cast("long") * F.lit(SECONDS_PER_DAY)


def utc_date(ts_col: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(
        truncating_div(F.unix_seconds(ts_col) - F.pmod(F.unix_seconds(ts_col), F.lit(SECONDS_PER_DAY)),
                       SECONDS_PER_DAY).cast("int"))


def truncating_div(numerator: Column, divisor: int) -> Column:
    """Exact integer division of a long by a positive constant, toward zero."""
    n = numerator.cast("long")
    return ((n - n % F.lit(divisor)) / F.lit(divisor)).cast("long")


def whole_days_between(start_seconds: Column, end_seconds: Column) -> Column:
    """Whole days from start to end (epoch seconds), truncated toward zero."""
    return truncating_div(end_seconds - start_seconds, SECONDS_PER_DAY)


def fractional_days_between(start_seconds: Column, end_seconds: Column) -> Column:
    """Days from start to end as a fraction."""
    return (end_seconds - start_seconds).cast("double") / F.lit(float(SECONDS_PER_DAY))


def age_elapsed(birth_date: Column, as_of_seconds: Column) -> Column:
    """Whole years of 365.25 days from UTC midnight of birth to ``as_of``.

    Truncated toward zero; NULL when either side is NULL.
    """
    return truncating_div(as_of_seconds - date_start_seconds(birth_date),
                          SECONDS_PER_JULIAN_YEAR).cast("int")


def age_calendar(birth_text: Column, latest_start_text: Column) -> Column:
    """Year of the latest service text minus the birth year.

    Both years are the first four characters and must be four digits.
    """
    birth_year = F.substring(birth_text, 1, 4)
    as_of_year = F.substring(latest_start_text, 1, 4)
    return F.when(birth_year.rlike(r"^[0-9]{4}$") & as_of_year.rlike(r"^[0-9]{4}$"),
                  as_of_year.cast("int") - birth_year.cast("int"))
