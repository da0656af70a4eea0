"""Shift calendar generation and assignment of events to shifts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.functions.columns import ColumnOrName, as_column, make_struct
from shopfloor.functions.dates import (
    HOUR,
    explode_date_range,
    iso_weekday,
    add_duration,
    start_of_day,
    utc_date,
)
from shopfloor.operators.lookup import lookup

# Handover periods at the start and end of a shift, which are not attributed to any shift.
STARTUP_DURATION = timedelta(minutes=15)
SHUTDOWN_DURATION = timedelta(minutes=5)

SUNDAY = 7


def build_shift_calendar(
    plants: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Expand each row of ``plants`` to one row per working day and shift, with the shift's window bounds."""
    working_days = plants.withColumn(
        "shift_date", explode_date_range(first_day, last_day)
    ).filter(iso_weekday("shift_date") != SUNDAY)
    shift_windows = (
        make_struct(shift_code=code, **_shift_window_bounds(code, F.col("shift_date")))
        for code in codes.SHIFT_START_HOURS
    )
    return working_days.select("*", F.inline(F.array(*shift_windows)))


def shift_at(timestamp: ColumnOrName) -> Column:
    """Return a struct of the ``shift_date`` and ``shift_code`` for a timestamp, or null during a handover.

    A night shift is assigned to its start date. Shift windows are derived from the timestamp, so no join is needed.
    """
    event_time, matches = as_column(timestamp), []
    for code, start_hour in codes.SHIFT_START_HOURS.items():
        shift_date = utc_date(add_duration(event_time, -start_hour * HOUR))
        window_start, window_end = _shift_window_bounds(code, shift_date).values()
        matches.append(
            F.when(
                (event_time >= window_start) & (event_time < window_end),
                make_struct(shift_date=shift_date, shift_code=code),
            )
        )
    return F.coalesce(*matches)


def compute_shift_downtime(
    stops: DataFrame, machines: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each plant's shift calendar with the count and total minutes of stops that started in each window."""
    shift_keys = ["plant_code", "shift_date", "shift_code"]
    downtime_by_shift = (
        lookup(
            stops, machines.select("machine_id", "plant_code"), "machine_id", "inner"
        )
        .select(
            "plant_code",
            "downtime_minutes",
            F.inline(F.array(shift_at("downtime_start"))),
        )
        .groupBy(*shift_keys)
        .agg(
            F.count("*").alias("stop_count"),
            F.sum("downtime_minutes").alias("downtime_minutes"),
        )
    )
    calendar = build_shift_calendar(
        machines.select("plant_code").distinct(), first_day, last_day
    )
    return calendar.join(downtime_by_shift, shift_keys, "left").fillna(
        {"stop_count": 0, "downtime_minutes": 0}
    )


def _shift_window_bounds(code: str, shift_date: Column) -> dict[str, Column]:
    start_offset = codes.SHIFT_START_HOURS[code] * HOUR
    return {
        "window_start": add_duration(
            start_of_day(shift_date), start_offset + STARTUP_DURATION
        ),
        "window_end": add_duration(
            start_of_day(shift_date),
            start_offset + codes.SHIFT_HOURS * HOUR - SHUTDOWN_DURATION,
        ),
    }
