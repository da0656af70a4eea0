"""OEE, throughput and utilization of completed orders, measured against planned time and standard cycle times.

Aggregates are ratios of sums, so longer orders carry more weight. Results are not rounded or capped, and division
by zero returns null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.functions.arithmetic import safe_divide, remove_float_noise
from shopfloor.functions.business import due_time, is_complete
from shopfloor.functions.columns import ColumnOrName, alias_columns
from shopfloor.functions.dates import date_key, seconds_between, utc_date
from shopfloor.kpis.selection import NO_FILTERS, Selection, period_column
from shopfloor.operators.lookup import lookup

WORLD_CLASS_OEE = 0.85

# Minimum OEE for each rating.
OEE_BANDS = {
    "World-Class": WORLD_CLASS_OEE,
    "Good": 0.75,
    "Acceptable": 0.60,
    "Poor": float("-inf"),
}


def get_completed_runs(
    orders: DataFrame, stops: DataFrame, products: DataFrame
) -> DataFrame:
    """Return completed orders with durations in exact seconds, as input for the other functions in this module.

    ``run_sec`` is ``planned_sec`` minus the order's downtime. ``standard_sec`` is the actual unit count times the
    standard cycle time, or null if the count or the product is unknown.
    """
    downtime_minutes = F.col("downtime_minutes")
    downtime_by_order = stops.groupBy("order_id").agg(
        (F.sum(downtime_minutes) * 60).alias("stopped_sec"),
        (F.sum(F.when(~F.col("is_planned"), downtime_minutes)) * 60).alias(
            "unplanned_sec"
        ),
    )
    planned_sec = seconds_between("planned_start", due_time())
    duration_columns = {
        "planned_sec": planned_sec,
        "run_sec": planned_sec - F.col("stopped_sec"),
        "standard_sec": F.col("actual_units") * F.col("standard_cycle_time_sec"),
    }
    return (
        orders.filter(is_complete())
        .join(downtime_by_order, "order_id", "left")
        .fillna({"stopped_sec": 0, "unplanned_sec": 0})
        .transform(
            lookup,
            products.select("product_code", "standard_cycle_time_sec"),
            "product_code",
        )
        .withColumns(duration_columns)
    )


def filter_runs_with_counts(runs: DataFrame) -> DataFrame:
    """Keep runs with a known product and non-null actual and good unit counts."""
    return runs.filter(
        F.col("standard_sec").isNotNull() & F.col("good_units").isNotNull()
    )


def compute_order_oee(runs: DataFrame) -> DataFrame:
    """Compute OEE and its components for each run, using its end date as the date key."""
    availability = safe_divide("run_sec", "planned_sec")
    performance = safe_divide("standard_sec", "run_sec")
    quality = safe_divide("good_units", "actual_units")
    return runs.select(
        "order_id",
        "machine_id",
        F.coalesce("operator_id", F.lit(codes.AUTOMATED_OPERATOR)).alias("operator_id"),
        date_key(utc_date("actual_end")).alias("date_key"),
        safe_divide("planned_sec", 60).alias("planned_duration_min"),
        safe_divide("stopped_sec", 60).alias("downtime_min"),
        safe_divide("run_sec", 60).alias("run_time_min"),
        availability.alias("oee_availability"),
        safe_divide(F.col("planned_sec") - F.col("unplanned_sec"), "planned_sec").alias(
            "unplanned_availability"
        ),
        performance.alias("oee_performance"),
        quality.alias("oee_quality"),
        (availability * performance * quality).alias("oee_overall"),
    )


def compute_grouped_oee(runs: DataFrame, by: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Compute OEE per group for ended runs, with its rating and gap to the world-class benchmark."""
    return _with_oee_rating(_filter_ended_runs(runs).groupBy(*by).agg(*_oee_measures()))


def compute_oee_overview(runs: DataFrame) -> DataFrame:
    """Return the ``compute_grouped_oee`` metrics by machine, by end month and overall in a single pass."""
    runs_with_month = _filter_ended_runs(runs).withColumn(
        "month", F.date_format(utc_date("actual_end"), "yyyy-MM")
    )
    scope = (
        F.when(F.grouping("machine_id") == 0, "machine")
        .when(F.grouping("month") == 0, "month")
        .otherwise("all")
    )
    member = F.coalesce("machine_id", "month", F.lit("all"))
    summary = runs_with_month.groupingSets(
        [["machine_id"], ["month"], []], "machine_id", "month"
    ).agg(scope.alias("scope"), member.alias("member"), *_oee_measures())
    return _with_oee_rating(
        summary.filter(F.col("order_count") > 0).drop("machine_id", "month")
    )


def compute_throughput(runs: DataFrame, by: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Compute output per run hour and actual versus standard cycle time for each group and product."""
    gross_units = F.sum("actual_units")
    good_units = F.sum("good_units")
    run_sec = F.sum("run_sec")
    actual_cycle = safe_divide(run_sec, gross_units)
    standard_cycle = F.max("standard_cycle_time_sec")
    measures = {
        "gross_units": gross_units,
        "good_units": good_units,
        "run_hours": safe_divide(run_sec, 3600),
        "good_per_run_hour": safe_divide(good_units, run_sec) * 3600,
        "throughput_vs_plan": safe_divide(good_units, F.sum("planned_units")),
        "actual_cycle_sec": actual_cycle,
        "cycle_efficiency": safe_divide(standard_cycle, actual_cycle),
        "cycle_variance_sec": actual_cycle - standard_cycle,
    }
    return (
        filter_runs_with_counts(runs)
        .groupBy(*by, "product_code")
        .agg(*alias_columns(measures))
    )


def compute_monthly_utilization(
    runs: DataFrame, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute utilization (run / scheduled time) and labor efficiency (standard / worked) per machine and end month."""
    operating_hours = safe_divide(F.sum("run_sec"), 3600)
    available_hours = selection.scheduled_hours_in("month_start")
    standard_sec = F.sum("standard_sec")
    worked_sec = F.sum(seconds_between("actual_start", "actual_end"))
    measures = {
        "operating_hours": operating_hours,
        "available_hours": available_hours,
        "utilization": operating_hours / available_hours,
        "standard_hours": safe_divide(standard_sec, 3600),
        "worked_hours": safe_divide(worked_sec, 3600),
        "labor_efficiency": safe_divide(standard_sec, worked_sec),
    }
    return (
        runs.filter(
            F.col("standard_sec").isNotNull()
            & (F.col("actual_end") > F.col("actual_start"))
        )
        .select("*", period_column("actual_end", "month"))
        .groupBy("machine_id", "month_start")
        .agg(*alias_columns(measures))
    )


def _filter_ended_runs(runs: DataFrame) -> DataFrame:
    return filter_runs_with_counts(runs).filter(F.col("actual_end").isNotNull())


def _oee_measures() -> list[Column]:
    planned_sec = F.sum("planned_sec")
    run_sec = F.sum("run_sec")
    standard_sec = F.sum("standard_sec")
    actual_units = F.sum("actual_units")
    good_units = F.sum("good_units")
    return [
        F.count("*").alias("order_count"),
        safe_divide(run_sec, planned_sec).alias("availability"),
        safe_divide(standard_sec, run_sec).alias("performance"),
        safe_divide(good_units, actual_units).alias("quality"),
    ]


def _with_oee_rating(summary: DataFrame) -> DataFrame:
    oee = F.col("availability") * F.col("performance") * F.col("quality")
    band = F.coalesce(
        *(
            F.when(remove_float_noise(oee) >= threshold, name)
            for name, threshold in OEE_BANDS.items()
        )
    )
    return summary.withColumns(
        {"oee": oee, "gap_to_benchmark": oee - WORLD_CLASS_OEE, "band": band}
    )
