"""Headline KPIs for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import safe_divide, sum_or_zero
from shopfloor.kpis.defects import compute_quality_metrics
from shopfloor.kpis.effectiveness import filter_runs_with_counts
from shopfloor.kpis.reliability import summarize_maintenance
from shopfloor.operators.frames import cross_join_summaries


def compute_headline_kpis(
    runs: DataFrame, inspections: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Return production, quality and maintenance KPIs in a single row.

    OEE is the standard time for good units divided by planned time.
    """
    planned_sec = F.sum("planned_sec")
    production = filter_runs_with_counts(runs).agg(
        F.count("*").alias("order_count"),
        sum_or_zero("good_units").alias("total_good_units"),
        safe_divide(F.sum("good_units"), F.sum("actual_units")).alias("overall_yield"),
        safe_divide(
            F.sum(F.col("good_units") * F.col("standard_cycle_time_sec")), planned_sec
        ).alias("oee"),
        safe_divide(F.sum("run_sec"), planned_sec).alias("availability"),
    )
    maintenance = summarize_maintenance(work_orders).select(
        "failures", "mttr_hours", "planned_ratio"
    )
    return cross_join_summaries(
        production,
        compute_quality_metrics(inspections).select("defect_rate"),
        maintenance,
    )
