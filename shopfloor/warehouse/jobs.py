"""Warehouse jobs that read a directory of extracts, write their models under ``target`` and return the results."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.clock import AS_OF, month_starts_before
from shopfloor.operators.frames import decimals_as_doubles, union_all
from shopfloor.plans.lake import open_source
from shopfloor.sources.catalog import MACHINES, MOVEMENTS, ORDERS, PRODUCTS, WORK_ORDERS
from shopfloor.sources.extracts import Extracts
from shopfloor.sources.folders import output_folder
from shopfloor.sources.tables import Table
from shopfloor.warehouse import calendar, facts, failure_modes, partners
from shopfloor.warehouse.build import DIMENSIONS_OF, PARTNER_FACTS, Warehouse
from shopfloor.warehouse.integrity import check_warehouse


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Build all dimensions and facts, and return their row counts and each fact's date range."""
    warehouse = Warehouse(spark, output_folder(spark, target))
    warehouse.build(Extracts(spark, data_dir), full_refresh=full_refresh)
    return warehouse.describe()


def warehouse_test_suite(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Bring the warehouse up to date, then test its keys, relationships and accepted values."""
    warehouse = Warehouse(spark, output_folder(spark, target))
    warehouse.build(Extracts(spark, data_dir))
    return check_warehouse(warehouse)


def dim_machine_load(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Load the machines that existed two months ago, then upsert all machines, preserving existing surrogate keys."""
    machines = Extracts(spark, data_dir).current(MACHINES)
    warehouse = Warehouse(spark, output_folder(spark, target))
    warehouse.merge_machines(
        machines.filter(F.col("created_at") < month_starts_before(as_of, 2)[0])
    )
    warehouse.merge_machines(machines)
    return warehouse["dim_machine"].select(
        "machine_id",
        "machine_key",
        "machine_name",
        "machine_type_code",
        "line_code",
        "is_active",
    )


def dim_product_history(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
    months: int = 3,
) -> DataFrame:
    """Build the SCD Type 2 history of product names, categories and prices from month-start and current snapshots."""
    return decimals_as_doubles(
        _backfill(spark, data_dir, target, "dim_product", as_of, months).drop(
            "created_at"
        )
    )


def dim_employee_history(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
    months: int = 2,
) -> DataFrame:
    """Build the SCD Type 2 history of employee roles and shifts from month-start and current snapshots."""
    history = _backfill(spark, data_dir, target, "dim_employee", as_of, months)
    return history.drop("hire_date", "is_active", "created_at")


def partner_dimensions_load(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load customers and suppliers from the rows that reference them, and count shipments or movements per member."""
    warehouse = Warehouse(spark, output_folder(spark, target))
    warehouse.load_partners(open_source(spark, data_dir))
    return union_all(
        partners.count_facts_per_member(role, warehouse[f"dim_{role}"], warehouse[fact])
        for role, fact in PARTNER_FACTS.items()
    ).withColumn("member_key", F.col("member_key").cast("long"))


def failure_mode_attribution(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Add failure code keys to work orders, and report downtime and cost by failure code, machine type and month."""
    source = open_source(spark, data_dir)
    output_dir = f"{output_folder(spark, target)}/failure_modes"
    work_orders = source.current(WORK_ORDERS)
    dimension = Table(spark, f"{output_dir}/dim_failure_code").replace(
        failure_modes.dim_failure_code(work_orders)
    )
    fact_df = failure_modes.build_keyed_work_orders(
        work_orders, source.current(MOVEMENTS), dimension
    )
    stored_df = Table(spark, f"{output_dir}/fact_work_orders").replace(fact_df)
    return decimals_as_doubles(
        failure_modes.aggregate_by_failure_mode(
            stored_df, dimension, source.current(MACHINES)
        )
    )


def fact_production_load(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
    months: int = 2,
) -> DataFrame:
    """Backfill the production fact month by month. Each order keeps the product version from its last load."""
    return _backfill(spark, data_dir, target, "fact_production", as_of, months).select(
        "order_id",
        "date_key",
        "machine_key",
        "product_key",
        "product_valid_from",
        "planned_units",
        "actual_units",
        "good_units",
        "scrap_units",
        "yield_pct",
        "updated_at",
    )


def fact_sensor_readings_load(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
    months: int = 2,
) -> DataFrame:
    """Backfill the telemetry fact month by month. Late readings behind the watermark require a full refresh."""
    return _backfill(
        spark, data_dir, target, "fact_sensor_readings", as_of, months
    ).select(
        "reading_id",
        "date_key",
        "time_key",
        "machine_key",
        "sensor_type",
        "reading_value",
        "reading_timestamp",
    )


def fact_quality_load(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the inspection fact, referencing the current version of each product and inspector."""
    return _build(spark, data_dir, target, "fact_quality").select(
        "inspection_id",
        "date_key",
        "machine_key",
        "product_key",
        "product_id",
        "inspector_key",
        "inspector_id",
        "defect_type_code",
        "inspection_passed",
    )


def fact_maintenance_load(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the maintenance fact, including the net cost of spare parts per work order."""
    return decimals_as_doubles(
        _build(spark, data_dir, target, "fact_maintenance")
    ).select(
        "log_id",
        "date_key",
        "machine_key",
        "technician_key",
        "technician_id",
        "downtime_minutes",
        "maintenance_type",
        "parts_cost",
    )


def fact_inventory_load(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rebuild the stock movement fact with spare part keys and the warehouse's movement codes."""
    return decimals_as_doubles(
        _build(spark, data_dir, target, "fact_inventory")
    ).select(
        "movement_id",
        "date_key",
        "product_key",
        "product_id",
        "supplier_key",
        "movement_type",
        "quantity",
    )


def production_calendar(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the date dimension and return it with the number of orders started on each day."""
    dates = _build(spark, data_dir, target, "dim_date").drop(
        "day_of_year", "fiscal_quarter", "fiscal_week"
    )
    return calendar.with_order_start_counts(
        dates, Extracts(spark, data_dir).current(ORDERS)
    )


def orders_at_historic_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each started order's revenue at historical and current prices to show what a rebuild would restate."""
    source = Extracts(spark, data_dir)
    revenue_df = facts.compare_historical_and_current_revenue(
        source.current(ORDERS), source.raw(PRODUCTS), source.current(PRODUCTS)
    )
    return decimals_as_doubles(revenue_df)


def _build(
    spark: SparkSession, data_dir: str, target: str | None, model: str
) -> DataFrame:
    warehouse = Warehouse(spark, output_folder(spark, target))
    warehouse.build(Extracts(spark, data_dir), [model, *DIMENSIONS_OF.get(model, ())])
    return warehouse[model]


def _backfill(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    model: str,
    as_of: datetime,
    months: int,
) -> DataFrame:
    """Replay the source month by month. Machines have no history, so all of them are loaded beforehand."""
    source = Extracts(spark, data_dir)
    warehouse = Warehouse(spark, output_folder(spark, target))
    models = {model, *DIMENSIONS_OF.get(model, ())}
    warehouse.build(source, models & {"dim_machine"})
    for snapshot in source.month_by_month(as_of, months):
        warehouse.build(snapshot, models - {"dim_machine"})
    return warehouse[model]
