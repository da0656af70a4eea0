"""Tests for incremental loads and failure recovery across the bronze, silver and gold layers."""

import logging
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from shopfloor.kpis.jobs import oee_summary
from shopfloor.plans import bronze, silver
from shopfloor.plans.inbox import reconcile_row_counts, load_inbox_to_warehouse
from shopfloor.plans.lake import Lake, run_etl
from shopfloor.sources.catalog import (
    MACHINES,
    MOVEMENTS,
    ORDERS,
    PRODUCTS,
    READINGS,
    STOPS,
    WORK_ORDERS,
)
from shopfloor.sources.extracts import Extracts
from shopfloor.sources.files import write_dataset
from shopfloor.sources.tables import MonthlyTable, Table
from shopfloor.telemetry.jobs import sustained_breaches
from shopfloor.validation.expectations import ExpectationFailedError
from shopfloor.warehouse.build import Warehouse
from tests.rows import (
    BASE_TIME,
    minutes_after_base,
    parse_utc,
    collect_sorted,
    crashing,
    machine,
    movement,
    order,
    make_reading,
    stop,
    work_order,
)
from tests.sql_twins import assert_same_rows


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


@pytest.fixture
def source(spark, plant):
    return lambda tables: Extracts(spark, plant(tables))


def test_bronze_adds_audit_columns_and_partitions_by_load_date(source, lake):
    run_etl(source({MACHINES: [machine()]}), lake, ["bronze"], [MACHINES])
    ((loaded_at, source_name),) = collect_sorted(
        lake.bronze(MACHINES).read(), bronze.LOADED_AT, bronze.SOURCE
    )
    partition_path = f"load_year={loaded_at.year}/load_month={loaded_at.month}/load_day={loaded_at.day}"
    assert source_name == "extracts"
    assert Path(lake.root, "bronze/machines", partition_path).is_dir()
    assert not lake.silver(MACHINES).exists()


def test_rerun_recovers_from_crash_after_bronze(source, lake):
    run_etl(source({ORDERS: [order()]}), lake, specs=[ORDERS])
    updated_extracts = source(
        {ORDERS: [order(), order(good_units=50, updated_at=minutes_after_base(1))]}
    )
    with crashing(silver, "upsert_staged"):
        run_etl(updated_extracts, lake, specs=[ORDERS])
    run_etl(updated_extracts, lake, specs=[ORDERS])
    assert lake.bronze(ORDERS).count() == 2
    assert collect_sorted(lake.current(ORDERS), "yield_pct") == [50.0]
    assert collect_sorted(lake.gold().read(), "good_produced") == [50]


def test_failed_batch_is_dead_lettered_without_advancing_watermark(source, lake):
    table = lake.bronze(MACHINES)
    bronze.load_increment(source({MACHINES: [machine()]}), table, lake.dead_letters())
    updated_extracts = source(
        {MACHINES: [machine(), machine("M2", updated_at=minutes_after_base(1))]}
    )
    with crashing(Table, "append_staged"):
        bronze.load_increment(updated_extracts, table, lake.dead_letters())
    (dead_letter_dir,) = Path(lake.root, "dead_letters/machines").iterdir()
    assert "crash" in (dead_letter_dir / "error.txt").read_text()
    assert collect_sorted(
        lake.spark.read.parquet(str(dead_letter_dir / "rows")), "machine_id"
    ) == ["M2"]
    assert bronze.load_increment(updated_extracts, table, lake.dead_letters()) == (
        BASE_TIME,
        1,
    )


def test_full_refresh_removes_rows_deleted_from_source(source, lake):
    run_etl(
        source({MACHINES: [machine("M1"), machine("M2")]}),
        lake,
        ["bronze", "silver"],
        [MACHINES],
    )
    run_etl(
        source({MACHINES: [machine("M2")]}),
        lake,
        ["bronze", "silver"],
        [MACHINES],
        full_refresh=True,
    )
    assert collect_sorted(lake.bronze(MACHINES).read(), "machine_id") == ["M2"]
    assert collect_sorted(lake.current(MACHINES), "machine_id") == ["M2"]


def test_failed_expectation_raises_in_strict_mode_and_warns_otherwise(
    source, lake, caplog
):
    invalid_extracts = source({ORDERS: [order(good_units=120)]})
    with pytest.raises(ExpectationFailedError, match="yield_pct"):
        run_etl(invalid_extracts, lake, specs=[ORDERS], strict=True)
    assert not lake.silver(ORDERS).exists()
    with caplog.at_level(logging.WARNING):
        run_etl(invalid_extracts, lake, specs=[ORDERS])
    assert "1 of 1 rows fail" in caplog.text
    assert collect_sorted(lake.current(ORDERS), "yield_pct") == [120.0]


def test_reread_open_propagates_closed_stop_to_gold(source, lake):
    closed_stop = stop(downtime_end=minutes_after_base(144), downtime_minutes=144)
    for stop_row, expected_oee, expected_bronze_count in (
        (stop(), 76.5, 1),
        (closed_stop, 68.85, 2),
        (closed_stop, 68.85, 2),
    ):
        extracts = source({ORDERS: [order()], STOPS: [stop_row]})
        run_etl(
            extracts,
            lake,
            specs=[ORDERS, STOPS],
            late_data=bronze.LateDataPolicy(reread_open=True),
        )
        assert (
            collect_sorted(lake.gold().read(), "oee_percentage"),
            lake.bronze(STOPS).count(),
        ) == ([expected_oee], expected_bronze_count)


@pytest.mark.parametrize(
    ("late_data", "stored"),
    [({}, [1]), ({"lookback_hours": 1}, [1, 2]), ({"by_arrival": True}, [1, 2, 3])],
)
def test_late_readings_load_to_silver_once_according_to_late_data_policy(
    source, lake, late_data, stored
):
    late_readings = [
        make_reading(
            reading_id, minutes_after_base(minutes), received_at=minutes_after_base(9)
        )
        for reading_id, minutes in ((2, -59), (3, -60))
    ]
    for batch in ([], late_readings, late_readings):
        extracts = source({READINGS: [make_reading(1), *batch]})
        run_etl(
            extracts,
            lake,
            ["bronze", "silver"],
            [READINGS],
            late_data=bronze.LateDataPolicy(**late_data),
        )
    for layer in (lake.bronze, lake.silver):
        assert collect_sorted(layer(READINGS).read(), "reading_id") == stored


def test_run_skips_silver_reads_without_new_data_and_rewrites_only_changed_gold_partitions(
    source, lake
):
    january_order = order("O0", actual_start=parse_utc("2026-01-05"))
    specs = [ORDERS, STOPS, READINGS]
    unchanged_extracts = source(
        {ORDERS: [january_order, order()], STOPS: [stop()], READINGS: [make_reading(1)]}
    )
    run_etl(unchanged_extracts, lake, specs=specs)
    with mock.patch.object(
        MonthlyTable,
        "_read_folders",
        side_effect=AssertionError("silver or gold was read"),
    ):
        run_etl(unchanged_extracts, lake, specs=specs)
    january_files = set(Path(lake.gold().path, "stored_month=202601").iterdir())
    run_etl(
        source(
            {
                ORDERS: [
                    order(
                        actual_start=parse_utc("2026-02-03"),
                        updated_at=minutes_after_base(1),
                    )
                ]
            }
        ),
        lake,
        specs=specs,
    )
    assert collect_sorted(lake.gold().read(), "production_date") == [
        date(2026, 1, 5),
        date(2026, 2, 3),
    ]
    assert set(Path(lake.gold().path, "stored_month=202601").iterdir()) == january_files


def test_reports_from_lake_match_reports_from_extracts(spark, awkward_dir, lake):
    specs = [MACHINES, PRODUCTS, ORDERS, STOPS, READINGS]
    arrival_policy = bronze.LateDataPolicy(by_arrival=True)
    run_etl(
        Extracts(spark, awkward_dir),
        lake,
        ["bronze", "silver"],
        specs,
        late_data=arrival_policy,
    )
    for job in (oee_summary, sustained_breaches):
        assert_same_rows(job(spark, lake.root), job(spark, awkward_dir))


def test_inbox_files_load_to_fact_tables_exactly_once_after_crash(
    spark, source, lake, tmp_path_factory
):
    inbox = tmp_path_factory.mktemp("inbox")
    warehouse = Warehouse(spark, f"{lake.root}/warehouse")
    run_etl(
        source({MACHINES: [machine(asset_tag_number="T1")]}),
        lake,
        ["bronze", "silver"],
        [MACHINES],
    )
    work_orders = [
        work_order("W1", machine_id="T1"),
        work_order("W2", downtime_minutes=-1),
    ]
    extracts = source(
        {
            WORK_ORDERS: work_orders,
            READINGS: [make_reading(1), make_reading(1), make_reading(2, value=9999)],
        }
    )
    write_dataset(extracts.raw(WORK_ORDERS), f"{inbox}/maintenance_logs/monday", "csv")
    write_dataset(extracts.raw(READINGS), f"{inbox}/sensor_readings/monday", "parquet")
    with crashing(bronze.BronzeTable, "append_staged"):
        load_inbox_to_warehouse(str(inbox), lake, warehouse)
    load_inbox_to_warehouse(str(inbox), lake, warehouse)
    late_extracts = source(
        {READINGS: [make_reading(3, minutes_after_base(-60), machine_id="STRANGER")]}
    )
    write_dataset(
        late_extracts.raw(READINGS), f"{inbox}/sensor_readings/tuesday", "parquet"
    )
    run_etl(source({}), lake, ["bronze", "silver"], [WORK_ORDERS, READINGS])
    load_inbox_to_warehouse(str(inbox), lake, warehouse)
    counts = collect_sorted(reconcile_row_counts(lake, warehouse).drop("event_date"))
    assert counts == [("maintenance_logs", 2, 1, 1, 0), ("sensor_readings", 4, 1, 2, 1)]


def test_silver_transforms_are_noops_when_input_columns_are_missing(frame):
    df = frame([("O1", 5)], "order_id string, good_units int")
    assert collect_sorted(silver.categorize_stops(silver.add_yield(df))) == [("O1", 5)]


def test_unknown_layer_raises(source, lake):
    with pytest.raises(ValueError, match="platinum"):
        run_etl(source({}), lake, ["platinum"])


def test_lookback_loads_late_readings_once_and_skips_those_outside_window(
    spark, source, tmp_path
):
    lookback_minutes = 48 * 60
    readings = [
        make_reading(1),
        make_reading(2, minutes_after_base(1 - lookback_minutes), sensor_type=""),
        make_reading(3, minutes_after_base(-lookback_minutes)),
    ]
    for batch in ([make_reading(1)], readings * 2, readings):
        table = bronze.telemetry_table(spark, str(tmp_path))
        bronze.load_with_lookback(
            source({READINGS: batch}).raw(READINGS), "test", table
        )
    assert collect_sorted(table.read(), "reading_id", "sensor_type") == [
        (1, "temperature"),
        (2, ""),
    ]
