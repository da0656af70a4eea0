"""Add dimension keys to staged fact rows. Unmatched rows get a null key; lookups never drop or duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.asof import asof_join
from shopfloor.operators.dimensions import UNKNOWN_KEY
from shopfloor.operators.lookup import lookup


def build_fact_production(
    orders: DataFrame, dim_machine: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Add dimension keys to orders, using the product version current at load time regardless of the order date."""
    current_products = dim_product.filter("is_current").select(
        "product_id", "product_key", F.col("valid_from").alias("product_valid_from")
    )
    return lookup(
        _with_machine_key(orders, dim_machine), current_products, "product_id"
    ).drop("product_id")


def sensor_readings(readings: DataFrame, dim_machine: DataFrame) -> DataFrame:
    return _with_machine_key(readings, dim_machine)


def quality(
    inspections: DataFrame,
    dim_machine: DataFrame,
    dim_product: DataFrame,
    dim_employee: DataFrame,
) -> DataFrame:
    current_products = dim_product.filter("is_current").select(
        "product_id", "product_key"
    )
    fact_df = _with_dimension_key(
        _with_machine_key(inspections, dim_machine), current_products
    )
    return _with_dimension_key(
        fact_df, _get_employee_keys_for_role(dim_employee, "inspector")
    )


def build_fact_maintenance(
    work_orders: DataFrame, dim_machine: DataFrame, dim_employee: DataFrame
) -> DataFrame:
    return _with_dimension_key(
        _with_machine_key(work_orders, dim_machine),
        _get_employee_keys_for_role(dim_employee, "technician"),
    )


def build_fact_inventory(movements: DataFrame, dim_item: DataFrame) -> DataFrame:
    """Add spare part keys to stock movements. Movements have no supplier ID, so all use the unknown supplier key."""
    fact_df = _with_dimension_key(
        movements, dim_item.select("product_id", "product_key")
    )
    return fact_df.withColumn("supplier_key", F.lit(UNKNOWN_KEY))


def compare_historical_and_current_revenue(
    orders: DataFrame, product_versions: DataFrame, current_products: DataFrame
) -> DataFrame:
    """Compute each started order's revenue at the price in effect when it started and at the current price.

    Incremental loads keep an order's old price while a full refresh uses the current one, so the difference is what a
    rebuild would restate.
    """
    started_orders = orders.filter(F.col("actual_start").isNotNull())
    price_history = product_versions.select(
        "product_code",
        F.col("updated_at").alias("product_valid_from"),
        F.col("unit_price").alias("price_then"),
    )
    priced_orders = asof_join(
        started_orders.select("order_id", "product_code", "actual_start", "good_units"),
        price_history,
        ["product_code"],
        "actual_start",
        "product_valid_from",
        inclusive=True,
    )
    return lookup(
        priced_orders,
        current_products.select("product_code", "unit_price"),
        "product_code",
    ).select(
        "order_id",
        "product_code",
        "product_valid_from",
        (F.col("good_units") * F.col("price_then")).alias("revenue_then"),
        (F.col("good_units") * F.col("unit_price")).alias("revenue_now"),
    )


def _with_machine_key(df: DataFrame, dim_machine: DataFrame) -> DataFrame:
    return lookup(
        df, dim_machine.select("machine_id", "machine_key"), "machine_id"
    ).drop("machine_id")


def _get_employee_keys_for_role(dim_employee: DataFrame, role: str) -> DataFrame:
    return (
        dim_employee.filter("is_current")
        .select("employee_id", "employee_key")
        .toDF(f"{role}_id", f"{role}_key")
    )


def _with_dimension_key(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add the surrogate key from a (natural key, surrogate key) lookup table. Unmatched natural keys become null."""
    natural_key, surrogate_key = lookup_df.columns
    return lookup(df, lookup_df, natural_key).withColumn(
        natural_key, F.when(F.col(surrogate_key).isNotNull(), F.col(natural_key))
    )
