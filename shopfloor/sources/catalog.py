"""Catalog of the operational tables: their declared schemas, keys and time columns."""

from dataclasses import dataclass
from enum import Enum, auto
from functools import cached_property

from pyspark.sql.types import StructType


class DuplicateKind(Enum):
    """How to interpret rows with the same primary key in a table extract."""

    NEVER = auto()
    COPIES = auto()
    VERSIONS = auto()


@dataclass(frozen=True)
class TableSpec:
    """Definition of an operational table. The first column is the primary key.

    ``mark`` is the watermark column for incremental loads; tables without one are always loaded in full.
    ``dated_by`` is set for tables that grow over time and determines each row's monthly partition.
    ``closed_by`` is the column that is null while a record is open; it may be set without advancing the watermark.
    """

    name: str
    ddl: str
    mark: str | None = None
    dated_by: str | None = None
    repeats: DuplicateKind = DuplicateKind.NEVER
    received: str | None = None
    closed_by: str | None = None

    @property
    def key(self) -> str:
        return self.ddl.split()[0]

    @property
    def identity(self) -> list[str]:
        """The primary key, plus the event time if it is immutable, so lookups scan only one monthly partition."""
        return (
            [self.key, self.dated_by]
            if self.repeats is DuplicateKind.COPIES
            else [self.key]
        )

    @property
    def arrival(self) -> str | None:
        """The column that records when a row became visible in the source."""
        return self.received or self.mark

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)


PRODUCTION_LINES = TableSpec(
    "production_lines",
    """line_code string, line_name string, plant_code string, primary_operation string, shift_pattern string,
    oee_target decimal(5,4), is_active boolean""",
)
SHIFTS = TableSpec(
    "shifts",
    """shift_code string, shift_name string, shift_start_time string, shift_end_time string,
    shift_duration_hours decimal(4,2), planned_production_hours decimal(4,2), plant_code string""",
)
MACHINES = TableSpec(
    "machines",
    """machine_id string, machine_name string, machine_type_code string, line_code string, plant_code string,
    manufacturer string, model_number string, rated_capacity_per_hour decimal(10,2), install_date date,
    is_active boolean, scada_tag_name string, asset_tag_number string, erp_work_center_code string,
    pressure_setpoint decimal(10,2), rated_power decimal(10,2), created_at timestamp, updated_at timestamp""",
    mark="updated_at",
)
PRODUCTS = TableSpec(
    "products",
    """product_code string, product_name string, product_family string, product_category string,
    standard_cycle_time_sec decimal(10,3), standard_material_cost decimal(15,4),
    standard_labor_cost decimal(15,4), unit_price decimal(10,2), measurement_nominal decimal(12,6),
    spec_lower decimal(12,6), spec_upper decimal(12,6), is_active boolean, erp_material_code string,
    created_at timestamp, updated_at timestamp""",
    mark="updated_at",
    repeats=DuplicateKind.VERSIONS,
)
EMPLOYEES = TableSpec(
    "employees",
    """employee_id string, first_name string, last_name string, role_code string, role_name string,
    department_code string, shift_assignment string, skill_level string, training_certifications string,
    hire_date date, is_active boolean, is_automated boolean, created_at timestamp, updated_at timestamp""",
    mark="updated_at",
    repeats=DuplicateKind.VERSIONS,
)
DEFECT_TYPES = TableSpec(
    "defect_types",
    """defect_type_code string, defect_type_name string, defect_category string, severity_level string,
    is_customer_escape_risk boolean, description string, is_active boolean""",
)
SPARE_PARTS = TableSpec(
    "spare_parts",
    """part_code string, part_description string, part_category string, stock_qty decimal(10,2),
    reorder_point decimal(10,2), lead_time_days int, unit_cost decimal(15,4), supplier_code string,
    updated_at timestamp""",
    mark="updated_at",
)
PM_SCHEDULES = TableSpec(
    "pm_schedules",
    """pm_schedule_id bigint, machine_id string, pm_type string, interval_days int, interval_hours decimal(10,2),
    last_performed_date date, next_due_date date, is_active boolean, created_at timestamp, updated_at timestamp""",
    mark="updated_at",
)
ORDERS = TableSpec(
    "production_orders",
    """order_id string, machine_id string, product_code string, shift_code string, operator_id string,
    planned_start timestamp, planned_end timestamp, actual_start timestamp, actual_end timestamp,
    planned_units int, actual_units int, good_units int, scrap_units int, rework_units int, status string,
    erp_order_id string, created_at timestamp, updated_at timestamp""",
    mark="updated_at",
    dated_by="actual_start",
    repeats=DuplicateKind.VERSIONS,
)
STOPS = TableSpec(
    "downtime_events",
    """event_id string, machine_id string, order_id string, event_type string, reason_code string,
    reason_description string, downtime_start timestamp, downtime_end timestamp, downtime_minutes decimal(10,2),
    reported_by string, is_planned boolean, created_at timestamp""",
    mark="created_at",
    dated_by="downtime_start",
    closed_by="downtime_end",
    repeats=DuplicateKind.COPIES,
)
INSPECTIONS = TableSpec(
    "quality_inspections",
    """inspection_id string, order_id string, machine_id string, inspector_id string, inspection_type_code string,
    inspection_timestamp timestamp, sample_size int, defects_found int, defect_type_code string,
    defect_description string, measurement_value decimal(12,6), measurement_unit string, pass_fail string,
    created_at timestamp""",
    mark="created_at",
    dated_by="inspection_timestamp",
)
WORK_ORDERS = TableSpec(
    "maintenance_logs",
    """work_order_id string, machine_id string, technician_id string, event_type string, failure_code string,
    description string, downtime_start timestamp, downtime_end timestamp, downtime_minutes decimal(10,2),
    repair_cost decimal(15,4), root_cause string, pm_schedule_id bigint, created_at timestamp""",
    mark="created_at",
    dated_by="downtime_start",
    closed_by="downtime_end",
)
MOVEMENTS = TableSpec(
    "material_movements",
    """movement_id bigint, part_code string, work_order_id string, movement_type string, qty decimal(10,4),
    unit_cost decimal(15,4), total_cost decimal(15,4), movement_date date, created_by string,
    created_at timestamp""",
    mark="created_at",
    dated_by="created_at",
)
READINGS = TableSpec(
    "sensor_readings",
    """reading_id bigint, machine_id string, sensor_type string, sensor_unit string, value decimal(14,6),
    reading_timestamp timestamp, is_anomaly_flagged boolean, data_quality_score decimal(4,3),
    received_at timestamp""",
    mark="reading_timestamp",
    dated_by="reading_timestamp",
    repeats=DuplicateKind.COPIES,
    received="received_at",
)
SHIPMENTS = TableSpec(
    "shipments",
    """shipment_id bigint, customer_id bigint, customer_name string, customer_region string, order_id string,
    product_code string, quantity int, shipped_at timestamp, requested_date date, delivery_date date, status string,
    created_at timestamp, updated_at timestamp""",
    mark="updated_at",
    dated_by="shipped_at",
    repeats=DuplicateKind.VERSIONS,
)

MASTER_TABLES = (MACHINES, PRODUCTS, EMPLOYEES, DEFECT_TYPES, SPARE_PARTS, PM_SCHEDULES)
ACTIVITY_TABLES = (ORDERS, STOPS, INSPECTIONS, WORK_ORDERS, MOVEMENTS, READINGS)
STANDARD_TABLES = MASTER_TABLES + ACTIVITY_TABLES

# Not every plant has tables for lines, shifts or shipments, so they are read only on request.
LAYOUT_TABLES = (PRODUCTION_LINES, SHIFTS)

TABLES_BY_NAME = {
    spec.name: spec for spec in (*LAYOUT_TABLES, *STANDARD_TABLES, SHIPMENTS)
}
