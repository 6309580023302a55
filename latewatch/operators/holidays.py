"""National holiday calendar and purchase date features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewatch.functions.dates import calendar_columns, easter_sunday
from latewatch.operators.joins import join_lookup
from latewatch.sources.schemas import PURCHASED_AT

# Brazil's fixed-date national holidays, as (month, day, name, first year observed).
FIXED_HOLIDAYS = (
    (1, 1, "New Year's Day", None),
    (4, 21, "Tiradentes' Day", None),
    (5, 1, "Workers' Day", None),
    (9, 7, "Independence Day", None),
    (10, 12, "Our Lady of Aparecida", 1980),
    (11, 2, "All Souls' Day", None),
    (11, 15, "Republic Day", None),
    (11, 20, "Black Awareness Day", 2024),
    (12, 25, "Christmas Day", None),
)


def default_calendar(orders: DataFrame) -> DataFrame:
    """Generate national holidays for every purchase year, for use when no calendar is provided."""
    year = F.col("year")

    def make_holiday(date: Column, name: str) -> Column:
        return F.struct(date.alias("holiday_date"), F.lit(name).alias("holiday_name"))

    good_friday = make_holiday(F.date_sub(easter_sunday(year), 2), "Good Friday")
    fixed_holidays = [
        make_holiday(
            F.when(
                year >= (first_year or 0), F.make_date(year, F.lit(month), F.lit(day))
            ),
            name,
        )
        for month, day, name, first_year in FIXED_HOLIDAYS
    ]
    years = orders.select(F.year(PURCHASED_AT).alias("year")).distinct()
    holidays_df = years.select(F.inline(F.array(good_friday, *fixed_holidays))).dropna()
    return holidays_df.withColumn("holiday_state", F.lit(None).cast("string"))


def with_purchase_calendar(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the weekday, month and hour of the purchase, and flags for weekends and national holidays."""
    national_holidays = (
        calendar.filter(F.col("holiday_state").isNull())
        .select("holiday_date")
        .distinct()
    )
    with_dates = orders.withColumns(
        {
            **calendar_columns(PURCHASED_AT),
            "holiday_date": F.col(PURCHASED_AT).cast("date"),
        }
    )
    flagged_df = join_lookup(
        with_dates,
        national_holidays.withColumn("is_holiday", F.lit(1)),
        ["holiday_date"],
        spread_by="order_id",
    )
    is_holiday = F.when(
        F.col(PURCHASED_AT).isNotNull(), F.coalesce("is_holiday", F.lit(0))
    )
    return flagged_df.withColumn("is_holiday", is_holiday).drop("holiday_date")
