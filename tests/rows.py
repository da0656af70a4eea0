"""Source row factories with overridable defaults, and helpers for inspecting test results."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrame


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


BASE_TIME = parse_utc("2026-03-10 06:30")


def minutes_after_base(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def machine(machine_id: str = "M1", **overrides) -> dict:
    defaults = {
        "machine_name": "Lathe",
        "machine_type_code": "MCH-LATHE",
        "line_code": "L1",
        "plant_code": "A",
    }
    return (
        {
            "machine_id": machine_id,
            "is_active": True,
            "created_at": BASE_TIME,
            "updated_at": BASE_TIME,
        }
        | defaults
        | overrides
    )


def product(product_code: str = "P1", **overrides) -> dict:
    defaults = {
        "product_name": "Cam",
        "product_category": "Marine",
        "standard_cycle_time_sec": 150,
        "unit_price": 10,
    }
    return (
        {"product_code": product_code, "updated_at": BASE_TIME} | defaults | overrides
    )


def order(order_id: str = "O1", **overrides) -> dict:
    defaults = {
        "machine_id": "M1",
        "product_code": "P1",
        "shift_code": "SHIFT-A",
        "status": "Complete",
    }
    timestamps = {
        "planned_start": BASE_TIME,
        "actual_start": BASE_TIME,
        "actual_end": minutes_after_base(450),
        "updated_at": BASE_TIME,
    }
    return (
        {
            "order_id": order_id,
            "planned_units": 100,
            "actual_units": 100,
            "good_units": 90,
        }
        | defaults
        | timestamps
        | overrides
    )


def stop(event_id: str = "D1", **overrides) -> dict:
    defaults = {
        "machine_id": "M1",
        "order_id": "O1",
        "event_type": "Unplanned",
        "is_planned": False,
    }
    return (
        {"event_id": event_id, "downtime_start": BASE_TIME, "created_at": BASE_TIME}
        | defaults
        | overrides
    )


def work_order(work_order_id: str = "W1", **overrides) -> dict:
    defaults = {
        "machine_id": "M1",
        "event_type": "Unplanned",
        "downtime_start": BASE_TIME,
        "created_at": BASE_TIME,
    }
    return {"work_order_id": work_order_id} | defaults | overrides


def make_inspection(inspection_id: str = "Q1", **overrides) -> dict:
    defaults = {
        "order_id": "O1",
        "machine_id": "M1",
        "inspection_type_code": "FINAL",
        "inspection_timestamp": BASE_TIME,
    }
    return (
        {
            "inspection_id": inspection_id,
            "sample_size": 10,
            "defects_found": 0,
            "pass_fail": "P",
        }
        | defaults
        | overrides
    )


def movement(movement_id: int, movement_type: str, qty: int, **overrides) -> dict:
    defaults = {
        "part_code": "S1",
        "movement_date": BASE_TIME.date(),
        "created_at": BASE_TIME,
    }
    return (
        {"movement_id": movement_id, "movement_type": movement_type, "qty": qty}
        | defaults
        | overrides
    )


def make_reading(
    reading_id: int, timestamp: datetime = BASE_TIME, value: float = 40, **overrides
) -> dict:
    defaults = {
        "machine_id": "M1",
        "sensor_type": "temperature",
        "is_anomaly_flagged": False,
        "received_at": timestamp,
    }
    return (
        {
            "reading_id": reading_id,
            "reading_timestamp": timestamp,
            "value": round(Decimal(value), 6),
        }
        | defaults
        | overrides
    )


def listed(df: DataFrame, *columns: str) -> list:
    """Collect rows in DataFrame order as tuples with UTC timestamps, or as bare values for a single column."""
    table = (df.select(*columns) if columns else df).toArrow()
    values = [column.to_pylist() for column in table.columns]
    return values[0] if len(values) == 1 else list(zip(*values, strict=True))


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect rows like ``listed``, sorted in ascending order with nulls first."""
    return listed(df.orderBy(*(columns or df.columns)), *columns)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    records_written = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            records_written += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        stack += map(node.children().apply, range(node.children().size()))
    return records_written


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def crashing(owner: object, name: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a function to raise after ``after_calls`` successful calls, and assert the block fails with that error."""
    original = getattr(owner, name)
    remaining_calls = iter(range(after_calls))

    def call_or_crash(*args, **kwargs):
        if next(remaining_calls, None) is None:
            raise SimulatedCrash("crash for the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, name, call_or_crash), pytest.raises(
        Exception, match="crash for the test"
    ):
        yield
