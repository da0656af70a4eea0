"""Estimated revenue, cost and margin. Monetary amounts are summed as exact decimals."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import percent, rounded_ratio
from shopfloor.operators.lookup import lookup
from shopfloor.reports.production import overall_yield_pct
from shopfloor.warehouse.calendar import filter_to_calendar_range

# No source system records unit production cost, so it is estimated as this fraction of the unit price.
COST_RATIO = Decimal("0.6")

MONTH = ["year", "month"]


def daily_sales(
    fact_production: DataFrame, dim_product: DataFrame, cost_ratio: Decimal = COST_RATIO
) -> DataFrame:
    """Sum revenue from good units and the cost of all units by order start date, excluding unknown products."""
    priced_df = lookup(
        fact_production,
        dim_product.select("product_key", "unit_price"),
        "product_key",
        "inner",
    )
    daily_df = priced_df.groupBy("date_key").agg(
        F.sum(F.col("good_units") * F.col("unit_price")).alias("revenue"),
        (F.sum(F.col("actual_units") * F.col("unit_price")) * F.lit(cost_ratio)).alias(
            "production_cost"
        ),
    )
    return filter_to_calendar_range(daily_df)


def monthly_summary(sales: DataFrame, fact_maintenance: DataFrame) -> DataFrame:
    """Aggregate revenue, costs and gross margin by month. Parts costs on days without production are excluded."""
    parts_cost_df = fact_maintenance.groupBy("date_key").agg(
        F.sum("parts_cost").alias("spares")
    )
    daily_df = sales.join(parts_cost_df, "date_key", "left").fillna({"spares": 0})
    return daily_df.groupBy(*MONTH).agg(
        F.sum("revenue").alias("total_revenue"),
        F.sum("production_cost").alias("total_production_cost"),
        F.sum("spares").alias("total_maintenance_cost"),
        F.sum(F.col("revenue") - F.col("production_cost") - F.col("spares")).alias(
            "gross_margin"
        ),
    )


def profitability(summary: DataFrame) -> DataFrame:
    """Add the gross margin percentage and year-to-date gross margin to the monthly summary."""
    return summary.withColumns(
        {
            "gross_margin_pct": percent("gross_margin", "total_revenue"),
            "ytd_gross_margin": F.sum("gross_margin").over(
                Window.partitionBy("year").orderBy("month")
            ),
        }
    )


def yearly_review(
    fact_production: DataFrame, monthly_profitability: DataFrame
) -> DataFrame:
    """Return output and yield per year, latest first. The margin is the year-to-date peak, not the year-end value."""
    production_df = (
        filter_to_calendar_range(fact_production)
        .groupBy("year")
        .agg(
            F.sum("good_units").alias("total_production"),
            overall_yield_pct().alias("yearly_yield_pct"),
        )
    )
    peak_margin_df = monthly_profitability.groupBy("year").agg(
        F.max("ytd_gross_margin").alias("total_gross_margin")
    )
    return production_df.join(peak_margin_df, "year", "left").orderBy(F.desc("year"))


def cost_per_unit(
    sales: DataFrame, fact_production: DataFrame, dim_machine: DataFrame
) -> DataFrame:
    """Return monthly production cost divided by the units produced on known machines, latest month first."""
    costs_df = sales.groupBy(*MONTH).agg(
        F.sum("production_cost").alias("total_production_cost")
    )
    matched_df = lookup(
        filter_to_calendar_range(fact_production),
        dim_machine.select("machine_key"),
        "machine_key",
        "inner",
    )
    units_df = matched_df.groupBy(*MONTH).agg(
        F.sum("actual_units").alias("total_units_produced")
    )
    return (
        costs_df.join(units_df, MONTH, "left")
        .withColumn(
            "cost_per_unit",
            rounded_ratio("total_production_cost", "total_units_produced", 2),
        )
        .orderBy(*map(F.desc, MONTH))
    )
