"""Production output, scrap, schedule attainment and on-time delivery metrics."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import safe_divide, sum_or_zero
from shopfloor.functions.business import due_time, is_complete
from shopfloor.functions.columns import ColumnOrName, as_column
from shopfloor.operators.lookup import lookup

DELIVERY_TARGET_PCT = 98


def summarize_production(
    orders: DataFrame, products: DataFrame, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Aggregate units, yield and scrap per group for completed orders with an end time.

    Scrap is valued at the product's standard material cost.
    """
    completed_orders = orders.filter(is_complete() & F.col("actual_end").isNotNull())
    unit_totals = {
        kind: sum_or_zero(f"{kind}_units")
        for kind in ("planned", "actual", "good", "scrap")
    }
    return (
        lookup(
            completed_orders,
            products.select("product_code", "standard_material_cost"),
            "product_code",
        )
        .groupBy(*by)
        .agg(
            F.count("*").alias("total_production_orders"),
            *(
                total.alias(f"total_{kind}_units")
                for kind, total in unit_totals.items()
            ),
            safe_divide(unit_totals["good"], unit_totals["actual"]).alias(
                "overall_yield"
            ),
            safe_divide(unit_totals["scrap"], unit_totals["actual"]).alias(
                "scrap_rate"
            ),
            F.sum(
                F.coalesce("scrap_units", F.lit(0)) * F.col("standard_material_cost")
            ).alias("scrap_cost"),
        )
    )


def compute_on_time_rate(
    df: DataFrame,
    due_at: ColumnOrName,
    completed_at: ColumnOrName,
    by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Count ``due``, ``on_time``, ``late`` and ``undone`` rows per group and compute the on-time ``rate``."""
    due_at = as_column(due_at)
    completed_at = as_column(completed_at)
    return (
        df.filter(due_at.isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("due"),
            F.count_if(completed_at <= due_at).alias("on_time"),
            F.count_if(completed_at > due_at).alias("late"),
            F.count_if(completed_at.isNull()).alias("undone"),
        )
        .withColumn("rate", safe_divide("on_time", "due"))
    )


def compute_schedule_attainment(
    orders: DataFrame, as_of: datetime, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Compute the on-time completion rate of orders due before ``as_of``, excluding cancelled orders."""
    due_orders = orders.filter((due_time() < as_of) & (F.col("status") != "Cancelled"))
    rates = compute_on_time_rate(
        due_orders, due_time(), F.when(is_complete(), F.col("actual_end")), by
    ).drop("late", "undone")
    return rates.withColumnsRenamed(
        {"due": "scheduled_orders", "on_time": "on_time_orders", "rate": "attainment"}
    )


def compute_on_time_delivery(
    shipments: DataFrame, today: date, by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Compute the percentage of non-cancelled shipments due before ``today`` that arrived by the requested date."""
    due_shipments = shipments.filter(
        (F.col("requested_date") < today) & (F.col("status") != "Cancelled")
    )
    measures = {
        "on_time_pct": safe_divide(F.col("on_time") * 100, "due"),
        "meets_target": F.col("on_time") * 100 >= F.col("due") * DELIVERY_TARGET_PCT,
    }
    column_prefixes = {
        "due": "total",
        "on_time": "on_time",
        "late": "late",
        "undone": "undelivered",
    }
    rates = (
        compute_on_time_rate(due_shipments, "requested_date", "delivery_date", by)
        .drop("rate")
        .withColumns(measures)
    )
    return rates.withColumnsRenamed(
        {name: f"{prefix}_shipments" for name, prefix in column_prefixes.items()}
    )
