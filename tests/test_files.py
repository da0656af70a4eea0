"""Tests for file import and export. All names and malformed records are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from shopfloor.plans import imports
from shopfloor.sources import files
from shopfloor.sources.catalog import (
    EMPLOYEES,
    INSPECTIONS,
    MACHINES,
    WORK_ORDERS,
    TableSpec,
)
from shopfloor.sources.extracts import Extracts
from shopfloor.validation.quarantine import QuarantineStore
from tests.rows import BASE_TIME, collect_sorted, make_inspection, machine, work_order
from tests.sql_twins import assert_same_rows


def write_spreadsheet_csv(
    path: Path, spec: TableSpec, rows: list[dict], *extra_lines: str
) -> str:
    """Write a spreadsheet-style CSV with title-case headers, reversed column order and CRLF line endings."""
    columns = spec.schema.names[::-1]
    header = ",".join(f" {name.replace('_', ' ').title()}" for name in columns)
    lines = [
        header,
        *(",".join(str(row.get(name, "")) for name in columns) for row in rows),
        *extra_lines,
    ]
    path.write_bytes("\r\n".join(lines).encode())
    return str(path)


@pytest.mark.parametrize("file_format", files.FORMATS)
def test_round_trip_preserves_values(spark, awkward_dir, tmp_path, file_format):
    df = Extracts(spark, awkward_dir).raw(WORK_ORDERS)
    files.write_dataset(df, f"{tmp_path}/out", file_format)
    expected = df.replace("", None) if file_format == "csv" else df
    assert_same_rows(
        files.read_dataset(spark, f"{tmp_path}/out", file_format, df.schema), expected
    )


def test_json_has_iso_timestamps_and_explicit_nulls(spark, frame, tmp_path):
    files.write_dataset(
        frame([(BASE_TIME, None)], "time timestamp, note string"),
        f"{tmp_path}/out",
        "json",
    )
    (line,) = collect_sorted(spark.read.text(f"{tmp_path}/out"))
    assert json.loads(line) == {"time": "2026-03-10T06:30:00.000000Z", "note": None}


@pytest.mark.parametrize("read", [files.read_csv, files.read_json_lines])
def test_missing_file_raises(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, f"{tmp_path}/nothing", INSPECTIONS.schema)


@pytest.mark.parametrize(
    ("file_format", "text"),
    [("csv", "Part Code,Qty\nS1,2"), ("json", '{"Part Code":"S1","Qty":2}')],
)
def test_infers_schema_when_none_is_declared(spark, tmp_path, file_format, text):
    (tmp_path / "delivery").write_text(text)
    assert collect_sorted(
        files.read_with_inferred_schema(spark, str(tmp_path), file_format),
        "part_code",
        "qty",
    ) == [("S1", 2)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_preserves_multiline_values_and_quoted_empty_strings(
    spark, tmp_path, line_end
):
    lines = ["id,note", '1,"a\r\nb\nc"', '2,""', "3,", ""]
    (tmp_path / "night shift.csv").write_bytes(line_end.join(lines).encode())
    df = files.read_csv(
        spark, str(tmp_path), StructType.fromDDL("id int, note string"), keep_empty=True
    )
    assert collect_sorted(df, "id", "note") == [(1, "a\r\nb\nc"), (2, ""), (3, None)]


def test_missing_column_raises(spark, tmp_path):
    (tmp_path / "short.csv").write_text("Id\n1\n")
    with pytest.raises(ValueError, match="lacks the columns name"):
        files.read_csv(spark, str(tmp_path), StructType.fromDDL("id int, name string"))


def test_inconsistent_column_order_across_files_raises(spark, tmp_path):
    (tmp_path / "monday.csv").write_text("a,b\n1,2\n")
    (tmp_path / "tuesday.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_csv(
            spark, str(tmp_path), StructType.fromDDL("a int, b int")
        ).collect()


def test_work_order_import_resolves_asset_tags_fills_defaults_and_validates(
    spark, plant, tmp_path
):
    machines = [
        machine("M1", asset_tag_number="T1"),
        *(machine(machine_id, asset_tag_number="T2") for machine_id in ("M2", "M3")),
    ]
    work_orders = [
        work_order("W1", machine_id="T1", downtime_end="open"),
        work_order("W2", machine_id="T2", event_type="Planned"),
        work_order("W3", event_type="", downtime_start="soon", downtime_minutes=-1),
    ]
    store = QuarantineStore(spark, str(tmp_path), WORK_ORDERS)
    path = write_spreadsheet_csv(tmp_path / "in.csv", WORK_ORDERS, work_orders)
    imports.import_work_orders(
        spark, path, Extracts(spark, plant({MACHINES: machines})).raw(MACHINES), store
    )
    accepted = collect_sorted(
        store.accepted(), "machine_id", "failure_code", "downtime_start", "downtime_end"
    )
    assert accepted == [
        ("M1", "FC-OTHER", BASE_TIME, None),
        ("T2", None, BASE_TIME, None),
    ]
    assert collect_sorted(store.quarantined(), "reasons") == [
        "downtime_start,event_type,downtime_minutes"
    ]


def test_roster_import_overwrites_and_drops_names_even_from_malformed_rows(
    spark, tmp_path
):
    employee = {
        "first_name": "Secret",
        "last_name": "Secret",
        "role_code": "QA-TECH",
        "shift_assignment": "SHIFT-A",
    }
    store = QuarantineStore(spark, str(tmp_path), EMPLOYEES)
    for employee_id in ("E1", "E2"):
        roster = [employee | {"employee_id": employee_id, "hire_date": "2024-10-01"}]
        path = write_spreadsheet_csv(
            tmp_path / f"{employee_id}.csv",
            EMPLOYEES,
            roster,
            ",".join(["Secret"] * 13),
        )
        imports.import_roster(spark, path, date(2026, 4, 1), store)
    assert collect_sorted(store.accepted(), "employee_id", "tenure_years") == [
        ("E2", 1.5)
    ]
    assert collect_sorted(store.quarantined(), "reasons")[0].startswith("malformed")
    assert "Secret" not in str(spark.read.parquet(store.path).collect())


def test_each_json_line_is_accepted_or_quarantined_with_reason(spark, tmp_path):
    records = [
        make_inspection("Q1", defect_description=""),
        make_inspection("Q2", defects_found=11),
        make_inspection("Q3"),
    ]
    valid_line, invalid_line, full_line = (
        json.dumps(record, default=str) for record in records
    )
    (tmp_path / "in.json").write_text(
        "\n".join([full_line[:60], valid_line, invalid_line])
    )
    store = QuarantineStore(spark, str(tmp_path), INSPECTIONS)
    imports.import_inspections(spark, f"{tmp_path}/in.json", store)
    assert collect_sorted(store.accepted(), "inspection_id", "defect_description") == [
        ("Q1", "")
    ]
    rejected = collect_sorted(store.quarantined(), "reasons", files.MALFORMED)
    assert rejected == [("defects_found", None), ("malformed", full_line[:60])]
