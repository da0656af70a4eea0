"""Synthetic test data for a small plant, with as many edge cases as the tables' key constraints allow.

Values are drawn from short lists so that ties, nulls, zero divisors and boundary values occur frequently.
"""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shopfloor import codes
from shopfloor.sources import catalog
from shopfloor.sources.catalog import TableSpec

ONE_MICROSECOND = timedelta(microseconds=1)

# Month starts, window boundaries, a Sunday, a DST transition, and days exactly one week apart.
DAYS = [
    datetime.fromisoformat(day).replace(tzinfo=UTC)
    for day in """2025-11-30 2025-12-01 2025-12-31 2026-01-01 2026-01-15 2026-01-22 2026-01-25 2026-01-31 2026-02-01
    2026-02-15 2026-02-22 2026-03-01 2026-03-02 2026-03-08 2026-03-24 2026-03-25 2026-03-31 2026-04-01""".split()
]
EXTREME_DATES = [
    datetime(year, 1, day, tzinfo=UTC)
    for year, day in ((1969, 5), (2020, 1), (2030, 1), (2030, 2))
]
TIMES_OF_DAY = [
    -ONE_MICROSECOND,
    ONE_MICROSECOND,
    *(timedelta(minutes=n) for n in (0, 0, 50, 60, 360, 375, 835, 840, 1335, 1430)),
]

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "null",
    "#1",
    'a,"b"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf\r",
    "￮",
    "🔧",
]

MACHINES = ["M1", "M2", "M3", "m1", "M1 ", "￮", "🔧"]
MACHINE_IDS = [
    *MACHINES,
    *["M1"] * 5,
    "M2",
    "ALIAS-1",
    "ALIAS-2",
    "SHARED",
    "STRANGER",
    "",
]
PRODUCTS = ["P1", "P2", "P3", "p1", "P4", "P5"]
EMPLOYEES = [f"E{i}" for i in range(12)]
PARTS = [f"S{i}" for i in range(12)]
SUPPLIERS = ["V1", "V1", "V1", None, "UNKNOWN", "v1", ""]
DEFECTS = ["REWORK", "DFT-OTHER", "DFT-A", "dft-a", "UNKNOWN", "￮", "🔧"]
EVENT_TYPES = [*codes.EVENT_TYPES, "Planned", "Planned", "Unplanned", "planned", ""]

# Values at and near the thresholds of each sensor type.
SENSOR_VALUES = {
    "temperature": "5 20 40.1 65 80 80.000001 81 81 95 96",
    "vibration": "0 0.5 2 2.3 3 4.5 7.1 7.2 7.2 -1",
    "pressure": "1699.999999 1700 2000 2300 2300.000001 2400 2400 2400",
    "power": "0 -60 60 60.000001 61 61 61 121",
    "rpm": "200 8000 0.1",
    "coolant_flow": "20 18 17 8",
    "cutting_force": "0 900 1000 1500 3000",
    "POWER": "70",
    "": "1",
}


def write_tables(output_dir: Path, tables: dict[TableSpec, list[dict]]) -> str:
    """Write Parquet extracts to a directory. Omitted tables are empty and omitted columns are null."""
    for spec in {*catalog.STANDARD_TABLES, catalog.SHIPMENTS, *tables}:
        table = pa.Table.from_pylist(tables.get(spec, []), to_arrow_schema(spec.schema))
        pq.write_table(table, output_dir / f"{spec.name}.parquet")
    return str(output_dir)


class EdgeCasePlantGenerator(random.Random):
    """Generator of edge-case source tables, deterministic for a given seed."""

    def tables(self) -> dict[TableSpec, list[dict]]:
        return {
            catalog.MACHINES: list(map(self.machine, MACHINES)),
            catalog.PRODUCTS: self.versions(self.product, PRODUCTS),
            catalog.EMPLOYEES: self.versions(self.employee, [*EMPLOYEES, ""]),
            catalog.DEFECT_TYPES: list(map(self.defect_type, DEFECTS)),
            catalog.SPARE_PARTS: list(map(self.spare_part, PARTS)),
            catalog.PM_SCHEDULES: list(map(self.schedule, range(20))),
            catalog.ORDERS: self.versions(self.order, [f"O{i}" for i in range(250)]),
            catalog.STOPS: self.with_copies(list(map(self.stop, range(300)))),
            catalog.INSPECTIONS: self.inspections(),
            catalog.WORK_ORDERS: list(map(self.work_order, range(200))),
            catalog.MOVEMENTS: list(map(self.movement, range(-2, 300))),
            catalog.READINGS: self.with_copies(self.readings()),
            catalog.SHIPMENTS: self.versions(self.shipment, list(range(600))),
        }

    def pick(self, *options):
        return self.choice(options)

    def amount(self, options: str) -> Decimal | None:
        value = self.choice(options.split())
        return None if value == "null" else Decimal(value)

    def note(self) -> str | None:
        return self.pick(None, None, "long " * 5000, *EDGE_CASE_STRINGS)

    def recent_instant(self) -> datetime:
        return self.choice(DAYS) + self.choice(TIMES_OF_DAY)

    def instant(self) -> datetime:
        return self.choice(DAYS * 3 + EXTREME_DATES) + self.choice(TIMES_OF_DAY)

    def end_after(self, start: datetime) -> datetime | None:
        minutes = self.pick(
            None, -3000, -30, 0, 0.005, 5, 10, 60, 450, 450, 450, 1440, 4000
        )
        return None if minutes is None else start + timedelta(minutes=minutes)

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def versions(self, row_factory, keys: list[str]) -> list[dict]:
        changes = sorted(
            {
                (key, self.recent_instant())
                for key in keys
                for _ in range(self.randint(1, 4))
            }
        )
        return self.with_copies(
            [
                row_factory(key) | {"created_at": DAYS[0], "updated_at": updated_at}
                for key, updated_at in changes
            ]
        )

    def machine(self, machine_id: str) -> dict:
        alias_cols = ("scada_tag_name", "asset_tag_number", "erp_work_center_code")
        return {
            name: self.pick(None, "ALIAS-1", "ALIAS-2", "SHARED", "SHARED", "M2", "")
            for name in alias_cols
        } | {
            "machine_id": machine_id,
            "machine_name": self.pick("Lathe", "Mill", "Press", "🔧", "￮"),
            "machine_type_code": self.pick("MCH-MILL", "MCH-LATHE", "MCH-SAW"),
            "line_code": self.pick("L1", "L2", "L3"),
            "plant_code": self.pick("A", "B"),
            "rated_capacity_per_hour": self.amount("null 0 10"),
            "is_active": self.pick(True, False),
            "pressure_setpoint": self.amount("null 0 2000 2000 2000"),
            "rated_power": self.amount("null 50 50 50"),
            "created_at": self.instant(),
            "updated_at": self.recent_instant(),
        }

    def product(self, code: str) -> dict:
        return {
            "product_code": code,
            "product_name": self.pick("Cam", "Cam", "cam", "Yoke Ø7"),
            "product_family": "Drives",
            "product_category": self.pick("Farming", "Marine"),
            "standard_cycle_time_sec": self.amount("0 150 33.333"),
            "standard_material_cost": self.amount("null 2.0255 -1"),
            "standard_labor_cost": self.amount("null 0 -1"),
            "unit_price": self.amount("null 0 10 10.05 66.03"),
            "measurement_nominal": self.amount("null 25.4"),
            "spec_lower": self.amount("null 25.3 0"),
            "spec_upper": self.amount("null 25.5 99"),
            "is_active": True,
            "erp_material_code": self.pick(None, "MAT-1", "MAT-2"),
        }

    def employee(self, employee_id: str) -> dict:
        return {
            "employee_id": employee_id,
            "first_name": self.pick(None, "Zoë", "A, B"),
            "last_name": self.pick(None, "Ünknown"),
            "role_code": self.pick("QA-TECH", "MNT-TECH", "qa-tech", ""),
            "role_name": "Hand",
            "department_code": self.pick("DEPT-QA", "QA"),
            "shift_assignment": self.pick("SHIFT-A", "SHIFT-C", ""),
            "skill_level": self.pick(None, "Junior", " Expert", ""),
            "training_certifications": self.note(),
            "hire_date": self.pick(None, self.instant().date()),
            "is_active": self.pick(True, False),
            "is_automated": False,
        }

    def defect_type(self, code: str) -> dict:
        return {
            "defect_type_code": code,
            "defect_type_name": code.title(),
            "defect_category": self.pick("Surface", "surface"),
            "severity_level": self.pick("Major", "Fatal"),
            "is_customer_escape_risk": self.pick(True, False),
            "is_active": True,
        }

    def spare_part(self, code: str) -> dict:
        return {
            "part_code": code,
            "part_description": self.choice(EDGE_CASE_STRINGS),
            "part_category": self.pick(None, "Seals", "misc"),
            "stock_qty": self.amount("-2 0 5 5.01"),
            "reorder_point": self.amount("null -1 5 5"),
            "lead_time_days": self.pick(None, -1, 0, 30),
            "unit_cost": self.amount("null -1 1.76"),
            "supplier_code": SUPPLIERS[PARTS.index(code) % len(SUPPLIERS)],
            "updated_at": self.recent_instant(),
        }

    def schedule(self, schedule_id: int) -> dict:
        return {
            "pm_schedule_id": schedule_id,
            "machine_id": self.choice(MACHINE_IDS),
            "pm_type": "Oil",
            "interval_days": self.pick(None, 0, 3, 4, 7),
            "interval_hours": self.amount("null 0 250"),
            "last_performed_date": self.pick(
                None, self.instant().date(), EXTREME_DATES[-1].date()
            ),
            "next_due_date": self.pick(
                None, *(DAYS[-1].date() + timedelta(days) for days in (-4, -3, 3, 4))
            ),
            "is_active": self.pick(True, True, False),
            "created_at": DAYS[0],
            "updated_at": self.recent_instant(),
        }

    def order(self, order_id: str) -> dict:
        planned_start = self.instant()
        actual_start = self.pick(
            None, planned_start, planned_start, planned_start, self.instant()
        )
        unit_count_cols = ("actual_units", "good_units", "scrap_units", "rework_units")
        return {
            name: self.pick(None, -1, 0, 1, 29, 160, 201, 800, 20000)
            for name in unit_count_cols
        } | {
            "order_id": order_id,
            "machine_id": self.choice(MACHINE_IDS),
            "product_code": self.pick(*PRODUCTS, "P1", "P1", "P1", "TRIAL"),
            "shift_code": self.pick(*codes.SHIFT_START_HOURS, "SHIFT-X"),
            "operator_id": self.pick(None, "AGENCY", *EMPLOYEES),
            "planned_start": planned_start,
            "planned_end": self.end_after(planned_start),
            "actual_start": actual_start,
            "actual_end": self.end_after(actual_start or planned_start),
            "planned_units": self.pick(-1, 0, 160, 800),
            "status": self.pick(
                *codes.ORDER_STATUSES, "Complete", "Complete", "Complete", "COMPLETE"
            ),
            "erp_order_id": self.pick(
                None, "", f"PL{self.randrange(150)}", f"PL{self.randrange(150)}"
            ),
        }

    def downtime(self) -> dict:
        start = self.instant()
        return {
            "machine_id": self.choice(MACHINE_IDS),
            "event_type": self.choice(EVENT_TYPES),
            "downtime_start": start,
            "downtime_end": self.end_after(start),
            "downtime_minutes": self.amount("null -30 0 0.01 0.3 1.8 10 60 450 2000"),
            "created_at": self.recent_instant(),
        }

    def stop(self, index: int) -> dict:
        return self.downtime() | {
            "event_id": f"D{index}",
            "order_id": self.pick(None, *(f"O{self.randrange(270)}" for _ in range(4))),
            "reason_code": self.pick(
                None,
                "",
                " ",
                "UNKNOWN",
                "mech-jam",
                "PM-TOOL",
                " SETUP",
                "NO-MAT",
                "RPM",
            ),
            "reason_description": self.note(),
            "reported_by": self.pick(None, "AGENCY", "E1"),
            "is_planned": self.pick(True, False),
        }

    def work_order(self, index: int) -> dict:
        return self.downtime() | {
            "work_order_id": f"W{index}",
            "technician_id": self.pick(None, "AGENCY", *EMPLOYEES),
            "failure_code": self.pick(None, "", "FC-SEAL", "FC-OTHER"),
            "description": self.note(),
            "repair_cost": self.amount("null -1 77.14"),
            "root_cause": self.note(),
            "pm_schedule_id": self.pick(None, 1, 2, self.randrange(25)),
        }

    def movement(self, movement_id: int) -> dict:
        return {
            "movement_id": movement_id,
            "part_code": self.pick("CASH", " S1", *PARTS),
            "work_order_id": self.pick(
                None, f"W{self.randrange(220)}", f"W{self.randrange(20)}", self.note()
            ),
            "movement_type": self.pick(
                *codes.MOVEMENT_TYPES,
                "GOODS_ISSUE",
                "WRITE_OFF",
                "ISSUE",
                "ADJUSTMENT",
                "",
            ),
            "qty": self.amount("-1 0 0.0005 1 3 8 40"),
            "unit_cost": self.amount("null -0.1 0.1 1.76"),
            "total_cost": self.amount("null -59.06 0 0.1 1.76"),
            "movement_date": self.instant().date(),
            "created_at": self.recent_instant(),
        }

    def shipment(self, shipment_id: int) -> dict:
        requested_date = self.instant().date()
        return {
            "shipment_id": shipment_id,
            "customer_id": self.pick(None, -1, 1, 1, self.randrange(200)),
            "customer_name": self.pick(None, None, "\ttab", *EDGE_CASE_STRINGS),
            "customer_region": self.pick(None, "", " ", "Inland", " Coastal "),
            "order_id": self.pick(None, *(f"O{self.randrange(270)}" for _ in range(4))),
            "product_code": self.choice(PRODUCTS),
            "quantity": self.pick(0, 5),
            "shipped_at": self.instant(),
            "requested_date": self.pick(None, *[requested_date] * 5),
            "delivery_date": self.pick(
                None, *(requested_date + timedelta(days) for days in (-1, 0, 0, 1))
            ),
            "status": self.pick(
                "In Transit", "Delivered", "Delivered", "Cancelled", "cancelled"
            ),
        }

    def inspections(self) -> list[dict]:
        def generate_inspection() -> dict:
            unit, values = self.pick(
                *[("mm", "25.4 25.4 25.4 25.4 25.41 25.39 25.42 25.5 27 null")] * 6,
                (" CM ", "2.54"),
                ("um", "25400.0005 25400"),
                ("in", "1 1.000025"),
                (self.pick(None, "ft", "\tmm"), "3"),
            )
            return {
                "order_id": f"O{self.pick(1, self.randrange(270))}",
                "machine_id": self.choice(MACHINE_IDS),
                "inspector_id": self.pick(
                    None, "AGENCY", "E1", "E1", "E1", self.choice(EMPLOYEES)
                ),
                "inspection_type_code": self.pick(*codes.INSPECTION_TYPES, "AUDIT"),
                "inspection_timestamp": self.instant(),
                "sample_size": self.pick(-1, 0, 3, 32, 128),
                "defects_found": self.pick(-1, 0, 0, 1, 4),
                "defect_type_code": self.pick(None, None, "", "DFT-NEW", *DEFECTS),
                "defect_description": self.note(),
                "measurement_value": self.amount(values),
                "measurement_unit": unit,
                "pass_fail": self.pick("P", "P", "F", "p", ""),
            }

        submissions = self.with_copies([generate_inspection() for _ in range(1200)])
        return [
            row | {"inspection_id": f"Q{i}", "created_at": self.recent_instant()}
            for i, row in enumerate(submissions)
        ]

    def readings(self) -> list[dict]:
        intervals = [
            timedelta(seconds=seconds)
            for seconds in (0, 0.5, 30, 30, 30, 60, 300, 300.000001)
        ]
        delays = [
            timedelta(minutes=minutes)
            for minutes in (-5, 0, 1, 1, 15, 60, 1440, 2880, 9000)
        ]
        rows = []
        for _ in range(450):
            machine_id = self.choice(MACHINE_IDS)
            sensor_type = self.pick(*SENSOR_VALUES, "vibration", "temperature")
            event_time = self.instant() - self.choice(intervals)
            for _ in range(self.pick(1, 2, 8, 30)):
                value = self.amount(
                    self.pick("-999 9999", *[SENSOR_VALUES[sensor_type]] * 15)
                )
                rows.append(
                    {
                        "machine_id": machine_id,
                        "sensor_type": sensor_type,
                        "sensor_unit": self.pick("C", "c"),
                        "value": value,
                        "reading_timestamp": event_time,
                        "is_anomaly_flagged": self.random() < 0.2,
                        "data_quality_score": self.amount("null 0 1 2.55"),
                        "received_at": event_time
                        + self.choice(delays)
                        + self.pick(0, 0, 1, -1) * ONE_MICROSECOND,
                    }
                )
                event_time += self.choice(intervals)
        return [
            row | {"reading_id": i}
            for i, row in enumerate(self.sample(rows, len(rows)))
        ]
