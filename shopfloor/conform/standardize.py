"""Unit standardization, default codes and derived columns."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.functions.arithmetic import safe_divide, rounded_ratio
from shopfloor.functions.business import is_failure, is_planned_work, measurement_mm
from shopfloor.functions.columns import make_struct
from shopfloor.functions.dates import MINUTE, to_micros, micros_between
from shopfloor.operators.lookup import lookup
from shopfloor.sources.catalog import MOVEMENTS, STOPS, WORK_ORDERS, TableSpec

DAYS_PER_YEAR = 365.25


def tenure_years(as_of_date: date) -> Column:
    """Return the years since an employee's hire date, rounded to two decimal places."""
    return rounded_ratio(F.datediff(F.lit(as_of_date), "hire_date"), DAYS_PER_YEAR, 2)


def fill_missing_failure_codes(work_orders: DataFrame) -> DataFrame:
    """Fill null failure codes with the default for breakdowns. Other work orders do not require a code."""
    return work_orders.withColumn(
        "failure_code",
        F.coalesce("failure_code", F.when(is_failure(), codes.OTHER_FAILURE)),
    )


def with_order_product(
    inspections: DataFrame, orders: DataFrame, how: str = "left"
) -> DataFrame:
    """Look up ``product_code`` from the inspected order, since inspections do not include it."""
    return lookup(
        inspections, orders.select("order_id", "product_code"), "order_id", how
    )


def standardize_measurements(
    inspections: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add the measurement in mm, its deviation from nominal and the PPM defect rate, and fill missing defect codes."""
    nominal_sizes = products.select("product_code", "measurement_nominal")
    value_mm = F.round(measurement_mm(), 6)
    standardized_cols = {
        "defect_type_code": F.coalesce(
            "defect_type_code", F.when(F.col("defects_found") > 0, codes.OTHER_DEFECT)
        ),
        "measurement_mm": value_mm,
        "measurement_deviation": value_mm - F.col("measurement_nominal"),
        "defect_rate_ppm": safe_divide(F.col("defects_found") * 1e6, "sample_size"),
    }
    joined_df = lookup(
        with_order_product(inspections, orders), nominal_sizes, "product_code"
    )
    return joined_df.withColumns(standardized_cols).select(
        *dict.fromkeys([*inspections.columns, *standardized_cols])
    )


def get_derived_columns() -> dict[TableSpec, dict[str, Column]]:
    """Return expressions that recompute manually entered columns, by table. Each is null if its inputs are missing."""
    minutes = rounded_ratio(
        micros_between("downtime_start", "downtime_end"), to_micros(MINUTE), 2
    ).cast("decimal(14,2)")
    return {
        STOPS: {
            "downtime_minutes": minutes,
            "is_planned": F.when(is_planned_work(), True).when(is_failure(), False),
        },
        WORK_ORDERS: {"downtime_minutes": minutes},
        MOVEMENTS: {"total_cost": F.round(F.col("qty") * F.col("unit_cost"), 4)},
    }


def apply_derived_columns(
    df: DataFrame, derived_cols: Mapping[str, Column]
) -> DataFrame:
    """Overwrite columns with their derived values, falling back to the stored value where the derived one is null."""
    return df.withColumns(
        {name: F.coalesce(expr, name) for name, expr in derived_cols.items()}
    )


def find_derived_mismatches(
    df: DataFrame, key: str, derived_cols: Mapping[str, Column]
) -> DataFrame:
    """Return one row per stored value that is null or differs from a non-null derived value. Booleans become 1 or 0."""
    comparisons = (
        make_struct(
            column_name=name,
            stored_value=F.col(name).cast("double"),
            derived_value=expr.cast("double"),
            disagrees=expr.isNotNull() & ~expr.eqNullSafe(F.col(name)),
        )
        for name, expr in derived_cols.items()
    )
    comparison_df = df.select(
        F.col(key).cast("string").alias("row_id"), F.inline(F.array(*comparisons))
    )
    return comparison_df.filter("disagrees").drop("disagrees")
