"""Spare parts stock levels derived from inventory movements. With no opening balance, they can be negative."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import safe_divide, rounded_ratio
from shopfloor.functions.dates import date_from_key
from shopfloor.warehouse.calendar import filter_to_calendar_range, to_date_key

DAYS_PER_MONTH = 30

# Sentinel days-of-cover value for a spare part with no consumption.
UNLIMITED_COVER = 999.0


def stock_status(fact_inventory: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Return the stock level and last movement date for each spare part with at least one movement."""
    return (
        _stock_levels(fact_inventory)
        .join(dim_item, "product_key")
        .select(
            "product_id",
            "product_name",
            "category",
            "current_stock_level",
            "last_movement_date",
        )
    )


def turnover(fact_inventory: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Return the quantity issued per part and month, and the current stock's days of cover at that month's rate."""
    monthly_issues_df = (
        filter_to_calendar_range(_stock_issues(fact_inventory))
        .groupBy("product_key", "year", "month")
        .agg(F.sum("quantity").alias("total_issued"))
    )
    days_of_cover = _days_of_cover(F.col("total_issued"), F.lit(DAYS_PER_MONTH)).alias(
        "estimated_days_of_inventory"
    )
    return (
        monthly_issues_df.join(_stock_levels(fact_inventory), "product_key")
        .join(dim_item, "product_key")
        .select(
            "product_id",
            "year",
            "month",
            "total_issued",
            "current_stock_level",
            days_of_cover,
        )
    )


def stockout_risk(
    fact_inventory: DataFrame,
    dim_item: DataFrame,
    as_of_date: date,
    lookback_days: int = 30,
) -> DataFrame:
    """Estimate days until stockout per recently used part, soonest first. Usage is averaged over days with issues."""
    usage_df = (
        _stock_issues(fact_inventory)
        .filter(F.col("date_key") >= to_date_key(as_of_date - timedelta(lookback_days)))
        .groupBy("product_key")
        .agg(
            F.sum("quantity").alias("issued"),
            F.count_distinct("date_key").alias("days_used"),
        )
    )
    return (
        usage_df.join(_stock_levels(fact_inventory), "product_key")
        .join(dim_item, "product_key")
        .select(
            "product_id",
            "product_name",
            "current_stock_level",
            safe_divide("issued", "days_used").alias("avg_daily_usage"),
            _days_of_cover(F.col("issued"), F.col("days_used")).alias(
                "estimated_days_until_stockout"
            ),
        )
        .orderBy("estimated_days_until_stockout")
    )


def _stock_issues(fact_inventory: DataFrame) -> DataFrame:
    return fact_inventory.filter(F.col("stock_effect") < 0)


def _stock_levels(fact_inventory: DataFrame) -> DataFrame:
    return (
        filter_to_calendar_range(fact_inventory)
        .groupBy("product_key")
        .agg(
            F.sum(F.col("quantity") * F.col("stock_effect")).alias(
                "current_stock_level"
            ),
            date_from_key(F.max("date_key")).alias("last_movement_date"),
        )
    )


def _days_of_cover(issued_quantity: Column, period_days: Column) -> Column:
    days_of_cover = rounded_ratio(
        F.col("current_stock_level") * period_days, issued_quantity, 1
    )
    return F.when(issued_quantity > 0, days_of_cover).otherwise(UNLIMITED_COVER)
