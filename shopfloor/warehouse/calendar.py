"""Date, time and shift dimensions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.clock import CALENDAR_END, CALENDAR_START
from shopfloor.functions.arithmetic import integer_divide
from shopfloor.functions.business import MINUTES_PER_DAY
from shopfloor.functions.dates import (
    date_key,
    iso_weekday,
    month_from_key,
    year_from_key,
    utc_date,
)
from shopfloor.operators.frames import literal_rows
from shopfloor.operators.ordering import number_rows

# Company holidays as (month, day). They are never moved to a different observed date.
HOLIDAYS = ((1, 1), (7, 4), (12, 25))


def dim_date(
    spark: SparkSession,
    first: date = CALENDAR_START,
    last: date = CALENDAR_END,
    holidays: Collection[tuple[int, int]] = HOLIDAYS,
) -> DataFrame:
    """Build the date dimension, one row per day from ``first`` through ``last``. Fiscal years are calendar years."""
    day = F.col("full_date")
    is_weekend = iso_weekday(day) >= 6
    is_holiday = (date_key(day) % 10000).isin(
        [month * 100 + day_of_month for month, day_of_month in holidays]
    )
    day_offsets = spark.range((last - first).days + 1, numPartitions=1)
    return day_offsets.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("full_date")
    ).select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day_of_month"),
        iso_weekday(day).alias("day_of_week"),
        F.weekofyear(day).alias("week_of_year"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.year(day).alias("fiscal_year"),
        is_weekend.alias("is_weekend"),
        is_holiday.alias("is_holiday"),
        (~is_weekend & ~is_holiday).alias("is_working_day"),
        F.dayofyear(day).alias("day_of_year"),
        F.quarter(day).alias("fiscal_quarter"),
        F.ceil(F.dayofyear(day) / 7).cast("int").alias("fiscal_week"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension, one row per minute of the day."""
    hour = integer_divide("id", 60).cast("int")
    minute = (F.col("id") % 60).cast("int")
    return spark.range(MINUTES_PER_DAY, numPartitions=1).select(
        (hour * 100 + minute).alias("time_key"),
        F.format_string("%02d:%02d:00", hour, minute).alias("full_time"),
        hour.alias("hour"),
        minute.alias("minute"),
    )


def dim_shift(spark: SparkSession, shifts: DataFrame | None = None) -> DataFrame:
    """Build the shift dimension, assigning keys in shift code order. Defaults to the three standard shifts."""
    if shifts is not None:
        staged_df = shifts.selectExpr(
            "shift_code", "shift_start_time AS start_time", "shift_end_time AS end_time"
        )
        return number_rows(staged_df, ["shift_code"], "shift_key").select(
            F.col("shift_key").cast("int"), *staged_df.columns
        )
    default_shifts = (
        (key, code, f"{hour:02}:00:00", f"{(hour + codes.SHIFT_HOURS) % 24:02}:00:00")
        for key, (code, hour) in enumerate(
            sorted(codes.SHIFT_START_HOURS.items()), start=1
        )
    )
    return literal_rows(
        spark,
        default_shifts,
        "shift_key int, shift_code string, start_time string, end_time string",
    )


def with_order_start_counts(dates: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the number of orders started on each day to the date dimension."""
    daily_counts = orders.groupBy(utc_date("actual_start").alias("full_date")).agg(
        F.count("*").alias("orders_started")
    )
    return (
        dates.join(daily_counts, "full_date", "left")
        .fillna({"orders_started": 0})
        .select(*dates.columns, "orders_started")
    )


def filter_to_calendar_range(fact_df: DataFrame) -> DataFrame:
    """Filter fact rows to the date dimension's range, and add ``year`` and ``month``.

    Equivalent to an inner join to the dimension, but avoids the join because the date key encodes the date.
    """
    in_range_df = fact_df.filter(
        F.col("date_key").between(
            to_date_key(CALENDAR_START), to_date_key(CALENDAR_END)
        )
    )
    return in_range_df.withColumns(
        {"year": year_from_key("date_key"), "month": month_from_key("date_key")}
    )


def in_year(year: int) -> Column:
    """Return a ``date_key`` filter for the given year that can be pushed down to the fact table scan."""
    return F.col("date_key").between(
        to_date_key(date(year, 1, 1)), to_date_key(date(year, 12, 31))
    )


def to_date_key(day: date) -> int:
    """Convert a date to its integer yyyyMMdd key."""
    return day.year * 10000 + day.month * 100 + day.day
