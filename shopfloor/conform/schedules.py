"""Update preventive maintenance schedules from completed work orders."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.business import is_planned_work, next_due_date
from shopfloor.functions.dates import utc_date


def get_schedule_updates(
    schedules: DataFrame, work_orders: DataFrame, as_of: datetime
) -> DataFrame:
    """Return only active schedules that have newer completed preventive work, with new dates and ``updated_at``."""
    completed_df = work_orders.filter(
        is_planned_work() & F.col("downtime_end").isNotNull()
    )
    last_completed_df = completed_df.groupBy("pm_schedule_id").agg(
        utc_date(F.max("downtime_end")).alias("done_on")
    )
    is_stale = F.col("last_performed_date").isNull() | (
        F.col("last_performed_date") < F.col("done_on")
    )
    updated_cols = {
        "last_performed_date": F.col("done_on"),
        "next_due_date": next_due_date("done_on"),
        "updated_at": F.lit(as_of),
    }
    stale_schedules = (
        schedules.filter("is_active")
        .join(last_completed_df, "pm_schedule_id")
        .filter(is_stale)
    )
    return stale_schedules.withColumns(updated_cols).select(*schedules.columns)
