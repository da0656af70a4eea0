"""Map operational tables to the warehouse's column names and codes. Each input must have one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.business import (
    due_time,
    is_failure,
    is_planned_work,
    yield_pct,
)
from shopfloor.functions.columns import map_values
from shopfloor.functions.dates import date_key, time_key, utc_date
from shopfloor.operators.lookup import lookup

# Maps source inventory movement types to warehouse codes.
MOVEMENT_CODES = {
    "GOODS_RECEIPT": "RECEIPT",
    "GOODS_ISSUE": "ISSUE",
    "STOCK_TRANSFER": "TRANSFER",
    "RETURN": "ADJUSTMENT",
}

# Change in stock per unit moved. Other movement types do not affect stock.
STOCK_EFFECT = {"GOODS_RECEIPT": 1, "GOODS_ISSUE": -1, "RETURN": 1}

AUDIT_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


def machines(df: DataFrame) -> DataFrame:
    return df.select(
        "machine_id",
        "machine_name",
        "machine_type_code",
        "line_code",
        "is_active",
        *AUDIT_TIMESTAMP_COLUMNS,
    )


def products(df: DataFrame) -> DataFrame:
    renamed_df = df.withColumnsRenamed(
        {"product_code": "product_id", "product_category": "category"}
    )
    return renamed_df.select(
        "product_id", "product_name", "category", "unit_price", *AUDIT_TIMESTAMP_COLUMNS
    )


def employees(df: DataFrame) -> DataFrame:
    renamed_df = df.withColumnsRenamed(
        {"role_code": "role", "shift_assignment": "shift_code"}
    )
    employee_cols = (
        "employee_id",
        "first_name",
        "last_name",
        "role",
        "shift_code",
        "hire_date",
        "is_active",
    )
    return renamed_df.select(*employee_cols, *AUDIT_TIMESTAMP_COLUMNS)


def items(spare_parts: DataFrame) -> DataFrame:
    """Rename spare part columns to the product column names used by the inventory reports."""
    column_mapping = {
        "part_code": "product_id",
        "part_description": "product_name",
        "part_category": "category",
    }
    return spare_parts.withColumnsRenamed(column_mapping).select(
        *column_mapping.values(), "unit_cost"
    )


def orders(df: DataFrame) -> DataFrame:
    """Stage orders of any status, deriving ``date_key`` from ``actual_start``."""
    return df.select(
        "order_id",
        _date_key("actual_start"),
        "machine_id",
        F.col("product_code").alias("product_id"),
        "status",
        "planned_start",
        due_time().alias("planned_end"),
        "actual_start",
        "actual_end",
        "planned_units",
        "actual_units",
        "good_units",
        "scrap_units",
        yield_pct().alias("yield_pct"),
        *AUDIT_TIMESTAMP_COLUMNS,
    )


def readings(df: DataFrame) -> DataFrame:
    return df.select(
        "reading_id",
        _date_key("reading_timestamp"),
        time_key("reading_timestamp").alias("time_key"),
        "machine_id",
        "sensor_type",
        F.col("value").cast("double").alias("reading_value"),
        "reading_timestamp",
    )


def inspections(df: DataFrame) -> DataFrame:
    return df.select(
        "inspection_id",
        _date_key("inspection_timestamp"),
        "machine_id",
        "order_id",
        "inspector_id",
        "defect_type_code",
        F.col("pass_fail").eqNullSafe("P").alias("inspection_passed"),
    )


def with_product(staged_inspections: DataFrame, staged_orders: DataFrame) -> DataFrame:
    """Add the ``product_id`` of the inspected order."""
    return lookup(
        staged_inspections, staged_orders.select("order_id", "product_id"), "order_id"
    )


def work_orders(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("work_order_id").alias("log_id"),
        _date_key("downtime_start"),
        "machine_id",
        "technician_id",
        "downtime_minutes",
        F.when(is_planned_work(), "PREVENTIVE")
        .when(is_failure(), "BREAKDOWN")
        .alias("maintenance_type"),
    )


def with_parts_cost(
    staged_work_orders: DataFrame, source_movements: DataFrame, key: str = "log_id"
) -> DataFrame:
    """Add ``parts_cost``: the cost of spare parts issued to the work order, net of returns."""
    signed_cost = map_values(
        "movement_type",
        {"GOODS_ISSUE": F.col("total_cost"), "RETURN": -F.col("total_cost")},
    )
    costs_df = source_movements.groupBy(F.col("work_order_id").alias(key)).agg(
        F.sum(signed_cost).alias("parts_cost")
    )
    return staged_work_orders.join(costs_df, key, "left").fillna({"parts_cost": 0})


def stage_movements(df: DataFrame) -> DataFrame:
    """Stage movements. Unmapped types pass through with a ``stock_effect`` of 0, even if they match a warehouse code."""
    return df.select(
        "movement_id",
        date_key("movement_date").alias("date_key"),
        F.col("part_code").alias("product_id"),
        F.coalesce(map_values("movement_type", MOVEMENT_CODES), "movement_type").alias(
            "movement_type"
        ),
        F.col("qty").alias("quantity"),
        F.coalesce(map_values("movement_type", STOCK_EFFECT), F.lit(0)).alias(
            "stock_effect"
        ),
    )


def _date_key(timestamp_col: str) -> Column:
    return date_key(utc_date(timestamp_col)).alias("date_key")
