"""Tests for the star schema across successive loads."""

import pytest
from pyspark.sql import functions as F

from shopfloor.sources.catalog import (
    EMPLOYEES,
    MACHINES,
    ORDERS,
    PRODUCTS,
    READINGS,
    SHIFTS,
    SHIPMENTS,
)
from shopfloor.sources.extracts import Extracts
from shopfloor.sources.tables import Table
from shopfloor.warehouse import jobs
from shopfloor.warehouse.build import Warehouse
from shopfloor.warehouse.integrity import check_warehouse
from tests.rows import (
    BASE_TIME,
    minutes_after_base,
    collect_sorted,
    crashing,
    machine,
    order,
    product,
    make_reading,
)
from tests.sql_twins import assert_same_rows, run_sql, get_reference_sql_path


@pytest.fixture
def build(spark, plant, tmp_path):
    """Return a function that builds models from source rows, using a fresh Warehouse to simulate a new process."""

    def build_models(
        tables: dict, *models: str, full_refresh: bool = False
    ) -> Warehouse:
        Warehouse(spark, str(tmp_path)).build(
            Extracts(spark, plant(tables)), models, full_refresh
        )
        return Warehouse(spark, str(tmp_path))

    return build_models


def test_machine_surrogate_keys_are_stable_across_source_updates_and_deletes(build):
    build({MACHINES: [machine("M5"), machine("M3")]}, "dim_machine")
    for _ in range(2):
        warehouse = build(
            {MACHINES: [machine("M3", line_code="L2"), machine("M4"), machine("M1")]},
            "dim_machine",
        )
        stored_rows = collect_sorted(
            warehouse["dim_machine"], "machine_key", "machine_id", "line_code"
        )
        assert stored_rows == [
            (1, "M3", "L2"),
            (2, "M5", "L1"),
            (3, "M1", "L1"),
            (4, "M4", "L1"),
        ]


def test_scd2_versions_only_newer_updates_and_keeps_missing_products_current(build):
    for price, updated_at in (
        (10, BASE_TIME),
        (12, minutes_after_base(60)),
        (13, minutes_after_base(60)),
        (9, minutes_after_base(30)),
    ):
        build(
            {PRODUCTS: [product(unit_price=price, updated_at=updated_at)]},
            "dim_product",
        )
    versions = collect_sorted(
        build({}, "dim_product")["dim_product"],
        "unit_price",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert versions == [
        (10, BASE_TIME, minutes_after_base(60), False),
        (12, minutes_after_base(60), None, True),
    ]


def test_full_refresh_reprices_existing_orders_and_loads_late_arriving_readings(build):
    models = "dim_machine", "dim_product", "fact_production", "fact_sensor_readings"
    build(
        {PRODUCTS: [product()], ORDERS: [order()], READINGS: [make_reading(1)]}, *models
    )
    next_batch = {
        PRODUCTS: [product(updated_at=minutes_after_base(9))],
        ORDERS: [order()],
        READINGS: [make_reading(1), make_reading(2, minutes_after_base(-1))],
    }
    for full_refresh, valid_from, reading_ids in (
        (False, BASE_TIME, [1]),
        (True, minutes_after_base(9), [1, 2]),
    ):
        warehouse = build(next_batch, *models, full_refresh=full_refresh)
        assert collect_sorted(warehouse["fact_production"], "product_valid_from") == [
            valid_from
        ]
        assert (
            collect_sorted(warehouse["fact_sensor_readings"], "reading_id")
            == reading_ids
        )


def test_rerun_completes_interrupted_build_and_integrity_checks_detect_corruption(
    spark, awkward_dir, tmp_path
):
    with crashing(Table, "_apply", after_calls=4):
        jobs.warehouse_build(spark, awkward_dir, target=str(tmp_path))
    rebuilt_df = jobs.warehouse_build(spark, awkward_dir, target=str(tmp_path))
    assert_same_rows(
        rebuilt_df,
        run_sql(get_reference_sql_path(jobs.warehouse_build).read_text(), awkward_dir),
    )

    warehouse = Warehouse(spark, str(tmp_path))

    def get_failed_checks() -> set:
        return set(
            collect_sorted(
                check_warehouse(warehouse).filter("NOT passed"),
                "model",
                "column_name",
                "test_name",
            )
        )

    baseline_failures = get_failed_checks()
    warehouse.tables["dim_machine"].rewrite(
        warehouse["dim_machine"].withColumn("machine_key", F.lit(1))
    )
    assert get_failed_checks() - baseline_failures == {
        ("dim_machine", "machine_key", "unique"),
        ("fact_production", "machine_key", "relationships"),
    }


def test_partners_and_shifts_load_from_source_with_stable_keys_and_persist_after_build(
    spark, plant, build, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    for names in ({7: "Old"}, {7: " New ", 1: None}):
        rows = [
            {
                "shipment_id": row_id,
                "customer_id": row_id,
                "customer_name": names[row_id],
            }
            for row_id in names
        ]
        warehouse.load_partners(Extracts(spark, plant({SHIPMENTS: rows})))
    shift = {
        "shift_code": "DAY",
        "shift_start_time": "07:00:00",
        "shift_end_time": "19:00:00",
    }
    warehouse.load_shifts(Extracts(spark, plant({SHIFTS: [shift]})))
    built_warehouse = build({}, "dim_customer", "dim_shift")
    customers = collect_sorted(built_warehouse["dim_customer"].drop("region"))
    assert customers == [
        (-1, "UNKNOWN", "Unknown Customer"),
        (1, "7", "New"),
        (2, "1", None),
    ]
    assert collect_sorted(built_warehouse["dim_shift"]) == [(1, *shift.values())]


def test_staging_preserves_order_timestamps_and_employment_fields(build):
    employee = {
        "employee_id": "E1",
        "hire_date": BASE_TIME.date(),
        "is_active": False,
        "updated_at": BASE_TIME,
    }
    models = "dim_machine", "dim_product", "dim_employee", "fact_production"
    warehouse = build(
        {ORDERS: [order(created_at=minutes_after_base(-9))], EMPLOYEES: [employee]},
        *models
    )
    timestamps = collect_sorted(
        warehouse["fact_production"],
        "created_at",
        "planned_start",
        "planned_end",
        "actual_end",
    )
    assert timestamps == [
        (
            minutes_after_base(-9),
            BASE_TIME,
            minutes_after_base(450),
            minutes_after_base(450),
        )
    ]
    assert collect_sorted(warehouse["dim_employee"], "hire_date", "is_active") == [
        (BASE_TIME.date(), False)
    ]


def test_unknown_model_raises_value_error(build):
    with pytest.raises(ValueError, match="dim_weather"):
        build({}, "dim_weather")
