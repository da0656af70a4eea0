"""Defect rate metrics and Pareto analysis of losses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.functions.arithmetic import safe_divide, sum_or_zero
from shopfloor.functions.business import is_failure, is_production_sample
from shopfloor.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    make_struct,
)
from shopfloor.operators.frames import union_all
from shopfloor.operators.lookup import lookup
from shopfloor.operators.ordering import running_totals


def compute_quality_metrics(
    inspections: DataFrame, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Compute defect rate, PPM, first-pass yield and pass rate per group, excluding setup checks and empty samples."""
    defect_rate = safe_divide(F.sum("defects_found"), F.sum("sample_size"))
    return (
        inspections.filter(is_production_sample())
        .groupBy(*by)
        .agg(
            F.count("*").alias("total_inspections"),
            sum_or_zero("sample_size").alias("total_sampled"),
            sum_or_zero("defects_found").alias("total_defects"),
            defect_rate.alias("defect_rate"),
            (defect_rate * 1e6).alias("defect_ppm"),
            (1 - defect_rate).alias("first_pass_yield"),
            safe_divide(F.count_if(F.col("pass_fail") == "P"), F.count("*")).alias(
                "pass_rate"
            ),
        )
    )


def extract_losses(
    inspections: DataFrame, stops: DataFrame, work_orders: DataFrame
) -> DataFrame:
    """Union defective units, downtime minutes and failures into rows of ``chart``, ``category`` and ``amount``."""
    defects = _loss_struct(
        "defects", "defect_type_code", "defects_found", codes.OTHER_DEFECT
    )
    stop_reasons = _loss_struct(
        "stop_reasons", "reason_code", "downtime_minutes", codes.UNKNOWN_REASON
    )
    stop_machines = _loss_struct("stop_machines", "machine_id", "downtime_minutes")
    failure_modes = _loss_struct(
        "failure_modes", "failure_code", 1, codes.OTHER_FAILURE
    )
    return union_all(
        [
            inspections.select(F.inline(F.array(defects))),
            stops.select(F.inline(F.array(stop_reasons, stop_machines))),
            work_orders.filter(is_failure()).select(F.inline(F.array(failure_modes))),
        ]
    )


def compute_pareto(losses: DataFrame) -> DataFrame:
    """Rank each chart's categories by total amount, with share and cumulative share. Only positive totals are kept.

    A chart can have one category per machine, so a single distributed running total is computed across all charts.
    Each chart then subtracts the offset accumulated before its first row.
    """
    category_totals = (
        losses.groupBy("chart", "category")
        .agg(F.sum("amount").alias("amount"))
        .filter(F.col("amount") > 0)
    )
    sort_keys = ["chart", F.desc("amount"), "category"]
    ranked = running_totals(
        category_totals, sort_keys, {"row": F.lit(1), "so_far": F.col("amount")}
    )
    chart_stats = ranked.groupBy("chart").agg(
        (F.min("row") - 1).alias("rows_before"),
        F.min(F.col("so_far") - F.col("amount")).alias("amount_before"),
        F.sum("amount").alias("total"),
    )
    pareto_columns = {
        "rank_no": (F.col("row") - F.col("rows_before")).cast("int"),
        "share": safe_divide("amount", "total"),
        "cumulative_share": safe_divide(
            F.col("so_far") - F.col("amount_before"), "total"
        ),
    }
    return (
        lookup(ranked, chart_stats, "chart")
        .select(*category_totals.columns, *alias_columns(pareto_columns))
        .orderBy("chart", "rank_no")
    )


def _loss_struct(
    chart: str, category: str, amount: str | int, default_category: str | None = None
) -> Column:
    decimal_amount = as_column(amount).cast("decimal(14,2)")
    return make_struct(
        chart=chart,
        category=F.coalesce(category, F.lit(default_category)),
        amount=decimal_amount,
    )
