"""Business rules shared across jobs. The expressions expect source table column names."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.functions.arithmetic import integer_divide, safe_divide, round_half_even
from shopfloor.functions.columns import ColumnOrName, as_column, map_values
from shopfloor.functions.dates import HOUR, add_duration

MINUTES_PER_DAY = 1440
DEFAULT_PM_INTERVAL_DAYS = 30

# Preventive maintenance is on time up to this many days before or after it is due.
PM_TOLERANCE_DAYS = 3

# Reason code substrings that identify each stop category. The first matching category takes precedence.
STOP_CATEGORIES = {
    "Equipment Failure": ("MECH", "TOOL", "ELEC"),
    "Planned Stop": ("PM", "SETUP"),
    "Material Shortage": ("MAT",),
}

MILLIMETRES_PER_UNIT = {
    "mm": Decimal(1),
    "cm": Decimal(10),
    "um": Decimal("0.001"),
    "in": Decimal("25.4"),
}


def is_planned_work() -> Column:
    """Check whether a stop or work order is preventive maintenance."""
    return F.col("event_type") == "Planned"


def is_failure() -> Column:
    """Check whether a stop or work order was caused by a breakdown."""
    return F.col("event_type").isin("Unplanned", "Emergency")


def is_complete() -> Column:
    """Check whether an order is complete."""
    return F.col("status") == "Complete"


def is_production_sample() -> Column:
    """Check whether an inspection represents production: a non-empty sample that is not a first-article check."""
    return (F.col("sample_size") > 0) & (
        F.col("inspection_type_code") != "FIRST-ARTICLE"
    )


def due_time() -> Column:
    """Return an order's planned end, defaulting to its planned start plus one shift's planned production time."""
    return F.coalesce(
        "planned_end", add_duration("planned_start", codes.PLANNED_SHIFT_HOURS * HOUR)
    )


def next_due_date(last_performed: ColumnOrName) -> Column:
    """Return the next maintenance due date. Schedules based on operating hours default to a 30-day interval."""
    return F.date_add(
        last_performed, F.coalesce("interval_days", F.lit(DEFAULT_PM_INTERVAL_DAYS))
    )


def yield_pct() -> Column:
    """Return an order's good units as a percentage of units produced, to two decimal places; 0 if it produced none."""
    pct = round_half_even(safe_divide("good_units", "actual_units") * 100, 2)
    return F.when(F.col("actual_units") > 0, pct).otherwise(0.0)


def stop_category(reason_code: ColumnOrName) -> Column:
    """Map a reason code to its stop category (case-insensitive)."""
    code = F.upper(reason_code)
    category = F.when(code.isNull() | (code == ""), "Unknown")
    for name, substrings in STOP_CATEGORIES.items():
        category = category.when(code.rlike("|".join(substrings)), name)
    return category.otherwise("Other")


def available_minutes(downtime_minutes: ColumnOrName) -> Column:
    """Return the minutes in a day minus downtime, floored at zero."""
    return F.greatest(F.lit(0), MINUTES_PER_DAY - as_column(downtime_minutes))


def scheduled_hours(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return one machine's planned production hours over an inclusive date range, excluding Sundays."""
    num_days = F.datediff(end_date, start_date) + 1
    num_sundays = integer_divide(num_days + F.weekday(start_date), 7)
    return (num_days - num_sundays) * (
        len(codes.SHIFT_START_HOURS) * codes.PLANNED_SHIFT_HOURS
    )


def measurement_mm() -> Column:
    """Convert an inspection's measurement to millimetres as an exact decimal; null for an unknown unit."""
    return F.col("measurement_value") * map_values(
        F.lower(F.trim("measurement_unit")), MILLIMETRES_PER_UNIT
    )


def is_reading_in_range(ranges: Mapping[str, tuple[float, float]]) -> Column:
    """Check whether a reading is within the inclusive range for its sensor type; null if no range is defined."""
    return map_values(
        "sensor_type",
        {sensor: F.col("value").between(*bounds) for sensor, bounds in ranges.items()},
    )
