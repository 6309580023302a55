"""Wall-clock durations and calendar names, independent of time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from latewatch.functions.numbers import constant_array

# English weekday and month names, in calendar order.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKEND = WEEKDAYS[5:]

SECONDS_PER_DAY = 86_400


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the exact number of seconds between two timestamp columns as a decimal."""
    return F.expr(f"CAST({end_col} - {start_col} AS decimal(18,6))")


def days_between(start_col: str, end_col: str) -> Column:
    """Return the signed, fractional number of days between two timestamp columns."""
    return seconds_between(start_col, end_col).cast("double") / SECONDS_PER_DAY


def weekday_name(weekday_num: Column) -> Column:
    """Return the name for a weekday number from 1 (Monday) to 7."""
    return F.get(constant_array(WEEKDAYS, "string"), weekday_num - 1)


def month_name(month_num: Column) -> Column:
    """Return the three-letter abbreviation for a month number from 1 to 12."""
    return F.get(constant_array(MONTHS, "string"), month_num - 1)


def calendar_columns(timestamp_col: str) -> dict[str, Column]:
    """Return the weekday, month, hour and weekend flag columns, all null if the timestamp is null."""
    return {
        "day_of_week": weekday_name(F.weekday(timestamp_col) + 1),
        "month": month_name(F.month(timestamp_col)),
        "month_num": F.month(timestamp_col),
        "purchase_hour": F.hour(timestamp_col),
        "is_weekend": (F.weekday(timestamp_col) >= WEEKDAYS.index(WEEKEND[0])).cast(
            "int"
        ),
    }


def easter_sunday(year: Column) -> Column:
    """Compute the Gregorian Easter date (the Sunday after the paschal full moon) using Gauss's algorithm."""
    century = F.floor(year / 100)
    metonic_year = year % 19
    lunar_correction = (
        15 + F.floor((3 * century + 3) / 4) - F.floor((8 * century + 13) / 25)
    )
    full_moon_offset = (19 * metonic_year + lunar_correction) % 30
    days_after_equinox = full_moon_offset - F.floor(
        (full_moon_offset + F.floor(metonic_year / 11)) / 29
    )
    paschal_full_moon = F.date_add(
        F.make_date(year, F.lit(3), F.lit(21)), days_after_equinox.cast("int")
    )
    return F.next_day(paschal_full_moon, "Sun")
