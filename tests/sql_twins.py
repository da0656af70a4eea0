"""Helpers for comparing job output with an independent reference implementation in DuckDB SQL."""

import math
import sys
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shopfloor.sources.catalog import SHIPMENTS, STANDARD_TABLES


def get_reference_sql_path(job: Callable) -> Path:
    """Return the job's reference SQL path, under ``sql/`` next to its module. Not every job has a SQL equivalent."""
    return (
        Path(sys.modules[job.__module__].__file__).parent
        / "sql"
        / f"{job.__name__}.sql"
    )


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the tables in ``data_dir`` and any extra tables passed by name."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for spec in (*STANDARD_TABLES, SHIPMENTS):
            path = Path(data_dir, f"{spec.name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(spec.name)
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(
            map(_agree, got, wanted)
        ), f"{actual.column_names}:\n{got} instead of\n{wanted}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "instant" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in sorted_table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _agree(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
