"""Inspector workload reports. Inspections are aggregated before the join to employees to avoid data skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import percent
from shopfloor.warehouse.calendar import filter_to_calendar_range

# No source system records working hours, so the inspection count is used as a proxy.
OVERLOAD_INSPECTIONS = 500


def monthly_performance(fact_quality: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Count inspections performed and passed per month for each inspector found in ``dim_employee``."""
    monthly_stats = (
        filter_to_calendar_range(fact_quality)
        .groupBy(F.col("inspector_key").alias("employee_key"), "year", "month")
        .agg(
            F.count("*").alias("inspections_performed"),
            F.count_if("inspection_passed").alias("passed_inspections"),
            percent(F.count_if("inspection_passed"), F.count("*")).alias(
                "quality_yield_by_operator"
            ),
        )
    )
    employees = dim_employee.select(
        "employee_key", "employee_id", "first_name", "last_name", "shift_code"
    )
    return employees.join(monthly_stats, "employee_key").drop("employee_key")


def lifetime_inspections(fact_quality: DataFrame, dim_employee: DataFrame) -> DataFrame:
    """Return all-time inspection counts for employees in any role, including those with no inspections."""
    counts = fact_quality.groupBy(F.col("inspector_key").alias("employee_key")).agg(
        F.count("*").alias("total_inspections"),
        F.count_if("inspection_passed").alias("passed_inspections"),
    )
    employees = dim_employee.filter("is_current").select(
        "employee_key", "employee_id", "first_name", "last_name", "role", "shift_code"
    )
    return employees.join(counts, "employee_key", "left").drop("employee_key").fillna(0)


def workload(
    inspection_counts: DataFrame, threshold: int = OVERLOAD_INSPECTIONS
) -> DataFrame:
    """Flag employees with more than ``threshold`` inspections and sort by inspection count descending."""
    status = F.when(F.col("total_inspections") > threshold, "HIGH/OVERTIME").otherwise(
        "NORMAL"
    )
    return inspection_counts.withColumn("utilization_status", status).orderBy(
        F.desc("total_inspections")
    )
