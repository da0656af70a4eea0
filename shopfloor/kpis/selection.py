"""Helpers for filtering KPIs by date range, machine, product or shift, and for grouping them by period."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.clock import utc_midnight
from shopfloor.functions.business import scheduled_hours
from shopfloor.functions.columns import ColumnOrName, as_column
from shopfloor.functions.dates import DAY, Grain, period_start, utc_date


@dataclass(frozen=True)
class Selection:
    """Optional KPI filters. The date range is ``first_day`` to ``last_day`` inclusive, in UTC."""

    first_day: date | None = None
    last_day: date | None = None
    machine_id: str | None = None
    product_code: str | None = None
    shift_code: str | None = None

    def apply(self, df: DataFrame, time_col: ColumnOrName) -> DataFrame:
        """Filter ``df``, applying the date range to ``time_col``, which can be a date or a timestamp.

        Raise ``ValueError`` if a machine, product or shift filter is set but its column is missing from ``df``.
        """
        is_date = df.select(time_col).dtypes[0][1] == "date"
        if self.first_day:
            df = df.filter(
                as_column(time_col)
                >= (self.first_day if is_date else utc_midnight(self.first_day))
            )
        if self.last_day:
            df = df.filter(
                as_column(time_col)
                < (self.last_day if is_date else utc_midnight(self.last_day)) + DAY
            )
        filters = {
            "machine_id": self.machine_id,
            "product_code": self.product_code,
            "shift_code": self.shift_code,
        }
        for column, value in filters.items():
            if value is not None and column not in df.columns:
                raise ValueError(
                    f"this report cannot be selected by {column}, which some of its data does not record"
                )
            if value is not None:
                df = df.filter(F.col(column) == value)
        return df

    def scheduled_hours_in(self, month_start: str) -> Column:
        """Return a machine's scheduled production hours in a month, limited to the selected dates and shift."""
        start_date = F.greatest(month_start, F.lit(self.first_day))
        end_date = F.least(F.last_day(month_start), F.lit(self.last_day))
        return scheduled_hours(start_date, end_date) / (
            1 if self.shift_code is None else len(codes.SHIFT_START_HOURS)
        )


NO_FILTERS = Selection()


def period_column(timestamp: ColumnOrName, grain: Grain) -> Column:
    """Return a grouping column named ``day_start``, ``week_start`` or ``month_start``, depending on ``grain``."""
    return period_start(utc_date(timestamp), grain).alias(f"{grain}_start")
