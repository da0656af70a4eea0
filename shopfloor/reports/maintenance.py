"""Maintenance dashboards built from the maintenance fact table.

The reliability metrics here count every work order as a breakdown, including planned work. See
``shopfloor.kpis.reliability`` for the engineering definitions, which count failures only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import percent, rounded_ratio
from shopfloor.functions.business import MINUTES_PER_DAY
from shopfloor.warehouse.calendar import filter_to_calendar_range, in_year

MINUTES_PER_YEAR = 365 * MINUTES_PER_DAY


def annual_reliability(
    fact_maintenance: DataFrame, dim_machine: DataFrame, year: int
) -> DataFrame:
    """Return fleet MTBF and MTTR as a single row, assuming each maintained machine is scheduled 24/7 all year."""
    per_machine = (
        fact_maintenance.filter(in_year(year))
        .groupBy("machine_key")
        .agg(
            F.count("*").alias("work_orders"),
            F.sum("downtime_minutes").alias("minutes"),
        )
    )
    downtime = F.sum("minutes")
    event_count = F.sum("work_orders")
    uptime = F.count("machine_id") * MINUTES_PER_YEAR - downtime
    return per_machine.join(dim_machine, "machine_key", "left").agg(
        _mean_hours(uptime, event_count).alias("mtbf_hours"),
        _mean_hours(downtime, event_count).alias("mttr_hours"),
    )


def reliability_trends(
    fact_maintenance: DataFrame, dim_machine: DataFrame
) -> DataFrame:
    """Return work order count, downtime, parts cost and MTTR per machine and month."""
    monthly_stats = (
        filter_to_calendar_range(fact_maintenance)
        .groupBy("machine_key", "year", "month")
        .agg(
            F.count("*").alias("breakdown_frequency"),
            F.sum("downtime_minutes").alias("total_downtime"),
            F.sum("parts_cost").alias("total_maintenance_cost"),
            _mean_hours(F.sum("downtime_minutes"), F.count("*")).alias(
                "avg_mttr_hours"
            ),
        )
    )
    return _with_machine_names(monthly_stats, dim_machine)


def preventive_share(fact_maintenance: DataFrame, dim_machine: DataFrame) -> DataFrame:
    """Return the percentage of preventive work orders per machine, lowest first."""
    preventive_count = F.count_if(F.col("maintenance_type") == "PREVENTIVE")
    counts = fact_maintenance.groupBy("machine_key").agg(
        preventive_count.alias("pm_count"),
        F.count_if(F.col("maintenance_type") == "BREAKDOWN").alias("breakdown_count"),
        percent(preventive_count, F.count("*")).alias("pm_compliance_pct"),
    )
    return _with_machine_names(counts, dim_machine).orderBy("pm_compliance_pct")


def _mean_hours(total_minutes: Column, event_count: Column) -> Column:
    return rounded_ratio(total_minutes, event_count * 60, 2)


def _with_machine_names(summary: DataFrame, dim_machine: DataFrame) -> DataFrame:
    machine_names = dim_machine.select("machine_key", "machine_id", "machine_name")
    return machine_names.join(summary, "machine_key").drop("machine_key")
