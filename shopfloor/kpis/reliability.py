"""Mean time between failures (MTBF) and mean time to repair (MTTR), computed from work orders.

Only unplanned and emergency work counts as a failure. Operating time is scheduled time minus planned maintenance.
Each work order is attributed entirely to its start date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import safe_divide, sum_or_zero
from shopfloor.functions.business import (
    PM_TOLERANCE_DAYS,
    is_failure,
    is_planned_work,
    next_due_date,
    scheduled_hours,
)
from shopfloor.functions.columns import ColumnOrName, make_struct
from shopfloor.functions.dates import (
    DAY,
    MINUTE,
    explode_date_range,
    elapsed_time,
    seconds_between,
    utc_date,
)
from shopfloor.kpis.selection import NO_FILTERS, Selection, period_column
from shopfloor.operators.asof import asof_join
from shopfloor.operators.lookup import lookup


def mttr_hours() -> Column:
    """Return an aggregate expression for the mean time to repair a failure, in hours."""
    repair_seconds = F.when(is_failure(), _duration_seconds())
    return safe_divide(F.sum(repair_seconds), F.count(repair_seconds) * 3600)


def summarize_maintenance(
    work_orders: DataFrame, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Aggregate work order and failure counts, planned maintenance and MTTR per group.

    Work orders that are still open or that end before they start have a null duration.
    """
    return work_orders.groupBy(*by).agg(
        F.count("*").alias("work_orders"),
        F.count_if(is_failure()).alias("failures"),
        safe_divide(F.count_if(is_planned_work()), F.count("*")).alias("planned_ratio"),
        safe_divide(
            sum_or_zero(F.when(is_planned_work(), _duration_seconds())), 3600
        ).alias("planned_hours"),
        mttr_hours().alias("mttr_hours"),
    )


def compute_monthly_reliability(
    work_orders: DataFrame, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute MTBF, MTTR and the planned maintenance ratio for each machine and month with work orders."""
    operating_hours = selection.scheduled_hours_in("month_start") - F.col(
        "planned_hours"
    )
    return summarize_maintenance(
        work_orders, ["machine_id", period_column("downtime_start", "month")]
    ).select(
        "machine_id",
        "month_start",
        "work_orders",
        "failures",
        "planned_ratio",
        operating_hours.alias("operating_hours"),
        safe_divide(operating_hours, "failures").alias("mtbf_hours"),
        "mttr_hours",
    )


def compute_rolling_reliability(
    work_orders: DataFrame,
    machines: DataFrame,
    first_day: date,
    last_day: date,
    window_sizes: Sequence[int] = (30, 90),
) -> DataFrame:
    """Compute daily MTBF per machine over trailing windows of ``window_sizes`` days, truncated at ``first_day``."""
    daily_summary = summarize_maintenance(
        work_orders, ["machine_id", utc_date("downtime_start").alias("as_of_date")]
    )
    date_spine = machines.select(
        "machine_id", explode_date_range(first_day, last_day).alias("as_of_date")
    )

    def build_window_metrics(window_days: int) -> Column:
        window_spec = (
            Window.partitionBy("machine_id")
            .orderBy("as_of_date")
            .rowsBetween(1 - window_days, 0)
        )
        window_start = F.greatest(
            F.date_sub("as_of_date", window_days - 1), F.lit(first_day)
        )
        operating_hours = scheduled_hours(window_start, "as_of_date") - F.sum(
            "planned_hours"
        ).over(window_spec)
        return make_struct(
            window_days=window_days,
            failures=F.sum("failures").over(window_spec),
            operating_hours=operating_hours,
        )

    return (
        date_spine.join(daily_summary, ["machine_id", "as_of_date"], "left")
        .fillna({"failures": 0, "planned_hours": 0})
        .select(
            "machine_id",
            "as_of_date",
            F.array(*map(build_window_metrics, window_sizes)).alias("windows"),
        )
        .select("machine_id", "as_of_date", F.inline("windows"))
        .withColumn("mtbf_hours", safe_divide("operating_hours", "failures"))
    )


def build_event_history(work_orders: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute repair time, days since the last failure and PM, and PM compliance for each work order.

    Preventive maintenance (PM) is compliant if it starts within three days of the due date derived from the
    previous PM on the same schedule.
    """
    pm_intervals = schedules.select(
        "pm_schedule_id", "interval_days", F.lit(True).alias("is_scheduled")
    )
    history = lookup(
        work_orders.join(_find_previous_events(work_orders), "work_order_id"),
        pm_intervals,
        "pm_schedule_id",
    )
    deviation_days = F.abs(
        F.datediff(
            utc_date("downtime_start"), next_due_date(utc_date("last_of_schedule"))
        )
    )
    return history.select(
        "work_order_id",
        "machine_id",
        F.when(
            is_failure(), elapsed_time("downtime_start", "downtime_end", MINUTE)
        ).alias("mttr_minutes"),
        elapsed_time("last_failure", "downtime_start", DAY).alias(
            "days_since_last_failure"
        ),
        elapsed_time("last_pm", "downtime_start", DAY).alias("days_since_last_pm"),
        F.when(F.col("is_scheduled"), deviation_days <= PM_TOLERANCE_DAYS).alias(
            "pm_compliance"
        ),
    )


def _duration_seconds() -> Column:
    start = F.col("downtime_start")
    end = F.col("downtime_end")
    return F.when(end >= start, seconds_between(start, end))


def _find_previous_events(work_orders: DataFrame) -> DataFrame:
    """Find each work order's previous failure, machine PM and same-schedule PM, where applicable, in one as-of join.

    A failure's event time is its start. A PM's event time is its end, and it can match only after it has both
    started and ended.
    """
    start = F.col("downtime_start")
    machine_id = F.col("machine_id")
    pm_end = F.when(is_planned_work(), F.col("downtime_end"))
    event_specs = {
        "last_failure": (F.when(is_failure(), machine_id), start),
        "last_pm": (machine_id, pm_end),
        "last_of_schedule": (
            F.when(is_planned_work(), F.col("pm_schedule_id").cast("string")),
            pm_end,
        ),
    }
    event_structs = F.array(
        *(
            make_struct(track=name, owner=join_key, happened=event_time)
            for name, (join_key, event_time) in event_specs.items()
        )
    )
    exploded = work_orders.select(
        "work_order_id", start, F.inline(event_structs)
    ).filter(F.col("owner").isNotNull())
    events = exploded.filter(F.col("happened").isNotNull()).select(
        "track", "owner", "happened", F.greatest(start, "happened").alias("past_from")
    )
    previous_events = asof_join(
        exploded.drop("happened"),
        events,
        ["track", "owner"],
        "downtime_start",
        "past_from",
        prefer=["happened"],
    )
    return (
        previous_events.groupBy("work_order_id")
        .pivot("track", list(event_specs))
        .agg(F.max("happened"))
    )
