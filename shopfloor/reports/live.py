"""Live shop floor views, computed directly from the operational tables.

Rows with no matching machine are dropped. Trailing windows have no upper bound, so rows with future timestamps
caused by clock skew are still included.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import percent, rounded_ratio, sum_or_zero
from shopfloor.functions.business import PM_TOLERANCE_DAYS
from shopfloor.functions.columns import alias_columns
from shopfloor.functions.dates import DAY, HOUR, MINUTE, to_micros, micros_between
from shopfloor.operators.lookup import lookup
from shopfloor.operators.ordering import number_rows_by_time

MACHINE_CONTEXT = [
    "machine_id",
    "machine_name",
    "machine_type_code",
    "line_code",
    "plant_code",
]
MACHINE_LOCATION = ["machine_id", "machine_name", "line_code", "plant_code"]
PRODUCT_CONTEXT = [
    "product_code",
    "product_name",
    "product_family",
    "standard_cycle_time_sec",
]
DEFECT_CONTEXT = [
    "defect_type_code",
    "defect_type_name",
    "defect_category",
    "severity_level",
    "is_customer_escape_risk",
]


def active_orders(
    orders: DataFrame, machines: DataFrame, products: DataFrame, as_of: datetime
) -> DataFrame:
    """Return in-progress orders with their elapsed time, quality rate and hourly throughput so far."""
    in_progress_orders = (
        orders.filter(F.col("status") == "In Progress")
        .transform(lookup, machines.select(*MACHINE_CONTEXT), "machine_id", "inner")
        .transform(lookup, products.select(*PRODUCT_CONTEXT), "product_code", "inner")
    )
    elapsed_micros = micros_between("actual_start", F.lit(as_of))
    throughput = rounded_ratio("good_units", elapsed_micros, 4, times=to_micros(HOUR))
    return in_progress_orders.select(
        "order_id",
        *MACHINE_CONTEXT,
        *PRODUCT_CONTEXT,
        "shift_code",
        "operator_id",
        "planned_start",
        "actual_start",
        *(f"{kind}_units" for kind in ("planned", "actual", "good", "scrap", "rework")),
        rounded_ratio(elapsed_micros, to_micros(MINUTE), 2).alias("elapsed_minutes"),
        F.when(
            F.col("actual_units") > 0, rounded_ratio("good_units", "actual_units", 5)
        ).alias("oee_quality_realtime"),
        F.when((F.col("good_units") > 0) & (elapsed_micros > 0), throughput).alias(
            "throughput_rate_per_hr_realtime"
        ),
    )


def recent_downtime(
    events: DataFrame,
    machines: DataFrame,
    as_of: datetime,
    lookback: timedelta = 30 * DAY,
) -> DataFrame:
    """Deduplicate and aggregate recent downtime events per machine. Open events are counted with zero duration."""
    is_planned = F.col("is_planned")
    minutes = F.col("downtime_minutes")
    unplanned_minutes = sum_or_zero(F.when(~is_planned, minutes))
    measures = {
        "total_events": F.count("*"),
        "unplanned_events": F.count_if(~is_planned),
        "planned_events": F.count_if(is_planned),
        "total_downtime_min": sum_or_zero(minutes),
        "unplanned_downtime_min": unplanned_minutes,
        "planned_downtime_min": sum_or_zero(F.when(is_planned, minutes)),
        "avg_mttr_minutes": rounded_ratio(
            unplanned_minutes, F.count_if(~is_planned), 2
        ),
    }
    return (
        events.filter(F.col("downtime_start") >= as_of - lookback)
        .select("event_id", "machine_id", is_planned, minutes)
        .distinct()
        .groupBy("machine_id")
        .agg(*alias_columns(measures))
        .join(machines, "machine_id")
        .select(*MACHINE_CONTEXT, *measures, *_window(as_of, lookback))
    )


def recent_defects(
    inspections: DataFrame,
    machines: DataFrame,
    defect_types: DataFrame,
    as_of: datetime,
    lookback: timedelta = 7 * DAY,
) -> DataFrame:
    """Return recent defect rates and pass/fail counts per machine and defect code, including null codes."""
    total_defects = F.sum("defects_found")
    total_sampled = F.sum("sample_size")
    measures = {
        "inspection_count": F.count("*"),
        "total_sampled": total_sampled,
        "total_defects": total_defects,
        "defect_rate_pct": percent(total_defects, total_sampled, 4),
        "defect_rate_ppm": rounded_ratio(
            total_defects, total_sampled, 2, times=1_000_000
        ),
        "lots_passed": F.count_if(F.col("pass_fail") == "P"),
        "lots_failed": F.count_if(F.col("pass_fail") == "F"),
    }
    return (
        inspections.filter(F.col("inspection_timestamp") >= as_of - lookback)
        .groupBy("machine_id", "defect_type_code")
        .agg(*alias_columns(measures))
        .join(machines, "machine_id")
        .transform(lookup, defect_types.select(*DEFECT_CONTEXT), "defect_type_code")
        .select(
            *MACHINE_LOCATION, *DEFECT_CONTEXT, *measures, *_window(as_of, lookback)
        )
    )


def recent_alerts(
    readings: DataFrame, machines: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Return recent anomalous readings, deduplicated, with ``recency_rank`` 1 for the latest per sensor."""
    reading_cols = [
        "sensor_type",
        "sensor_unit",
        "value",
        "reading_timestamp",
        "data_quality_score",
    ]
    anomalies = (
        readings.filter(
            F.col("is_anomaly_flagged")
            & (F.col("reading_timestamp") >= as_of - lookback)
        )
        .select("reading_id", "machine_id", *reading_cols)
        .distinct()
    )
    keys = ["machine_id", "sensor_type"]
    ranked = number_rows_by_time(
        anomalies,
        keys,
        "reading_timestamp",
        "reading_id",
        "rank",
        MINUTE,
        newest_first=True,
    )
    return lookup(ranked, machines, "machine_id", "inner").select(
        "reading_id",
        *MACHINE_LOCATION,
        *reading_cols,
        F.col("rank").cast("int").alias("recency_rank"),
    )


def maintenance_due(
    schedules: DataFrame, machines: DataFrame, today: date
) -> DataFrame:
    """Return each active schedule's compliance status. 'Due Soon' covers three days before and after the due date."""
    days_overdue = F.datediff(F.lit(today), "next_due_date")
    status = (
        F.when(F.abs(days_overdue) <= PM_TOLERANCE_DAYS, "Due Soon")
        .when(days_overdue > 0, "Overdue")
        .when(days_overdue < 0, "Compliant")
        .otherwise("Unknown")
    )
    pm_cols = [
        "pm_type",
        "interval_days",
        "interval_hours",
        "last_performed_date",
        "next_due_date",
    ]
    return lookup(
        schedules.filter("is_active"),
        machines.select(*MACHINE_CONTEXT),
        "machine_id",
        "inner",
    ).select(
        "pm_schedule_id",
        *MACHINE_CONTEXT,
        *pm_cols,
        days_overdue.alias("days_overdue"),
        status.alias("compliance_status"),
    )


def spares_to_reorder(spare_parts: DataFrame, today: date) -> DataFrame:
    """Return spare parts at or below their reorder point, with the expected delivery date if ordered today."""
    return spare_parts.filter(F.col("stock_qty") <= F.col("reorder_point")).select(
        "part_code",
        "part_description",
        "supplier_code",
        "stock_qty",
        "reorder_point",
        (F.col("reorder_point") - F.col("stock_qty")).alias("shortfall"),
        F.date_add(F.lit(today), "lead_time_days").alias("expected_date"),
    )


def _window(as_of: datetime, lookback: timedelta) -> list[Column]:
    return [
        F.lit(as_of - lookback).alias("window_start"),
        F.lit(as_of).alias("window_end"),
    ]
