"""Row-level validation rules for the operational tables."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.sources import catalog


class Rule(NamedTuple):
    """A named condition, given as Spark SQL or a Column. As with a SQL CHECK constraint, a null result passes."""

    name: str
    condition: str | Column

    def is_broken(self) -> Column:
        condition = (
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )
        return condition.eqNullSafe(False)


def present(column: str) -> Rule:
    return Rule(column, f"{column} IS NOT NULL")


def one_of(column: str, values: Iterable[str]) -> Rule:
    return Rule(column, f"{column} IN ({', '.join(map(repr, values))})")


def positive(column: str) -> Rule:
    return Rule(column, f"{column} > 0")


def at_least(column: str, lower_bound: str | float = 0) -> Rule:
    """Require ``column >= lower_bound``, where the bound is a number or a column name."""
    return Rule(column, f"{column} >= {lower_bound}")


def at_most(column: str, upper_bound: str | float) -> Rule:
    """Require ``column <= upper_bound``, where the bound is a number or a column name."""
    return Rule(column, f"{column} <= {upper_bound}")


def within(column: str, lower_bound: str | float, upper_bound: str | float) -> Rule:
    return Rule(column, f"{column} BETWEEN {lower_bound} AND {upper_bound}")


def required(rule: Rule) -> Rule:
    """Wrap a rule so that it also fails when its condition is null. The condition must be a SQL string."""
    return Rule(rule.name, f"({rule.condition}) IS TRUE")


SCHEMA_RULES = {
    catalog.PRODUCTION_LINES: (within("oee_target", 0, 1),),
    catalog.SHIFTS: (
        positive("planned_production_hours"),
        at_least("shift_duration_hours", "planned_production_hours"),
    ),
    catalog.MACHINES: (
        one_of("machine_type_code", codes.MACHINE_TYPES),
        positive("rated_capacity_per_hour"),
    ),
    catalog.PRODUCTS: (
        positive("standard_cycle_time_sec"),
        at_least("standard_material_cost"),
        at_least("standard_labor_cost"),
    ),
    catalog.EMPLOYEES: (
        one_of("role_code", codes.ROLES),
        one_of("department_code", codes.DEPARTMENTS),
        one_of("skill_level", codes.SKILL_LEVELS),
    ),
    catalog.DEFECT_TYPES: (
        one_of("defect_category", codes.DEFECT_CATEGORIES),
        one_of("severity_level", codes.SEVERITIES),
    ),
    catalog.SPARE_PARTS: (
        one_of("part_category", codes.PART_CATEGORIES),
        at_least("stock_qty"),
        at_least("reorder_point"),
        at_least("lead_time_days"),
        at_least("unit_cost"),
    ),
    catalog.PM_SCHEDULES: (
        positive("interval_days"),
        positive("interval_hours"),
        Rule("interval_set", "coalesce(interval_days, interval_hours) IS NOT NULL"),
    ),
    catalog.ORDERS: (
        one_of("status", codes.ORDER_STATUSES),
        positive("planned_units"),
        at_least("actual_units"),
        at_least("good_units"),
        at_least("scrap_units"),
        at_least("rework_units"),
        at_least("actual_end", "actual_start"),
    ),
    catalog.STOPS: (
        one_of("event_type", codes.EVENT_TYPES),
        at_least("downtime_minutes"),
        at_least("downtime_end", "downtime_start"),
    ),
    catalog.INSPECTIONS: (
        one_of("inspection_type_code", codes.INSPECTION_TYPES),
        at_least("sample_size"),
        within("defects_found", 0, "sample_size"),
        one_of("pass_fail", codes.INSPECTION_RESULTS),
    ),
    catalog.WORK_ORDERS: (
        one_of("event_type", codes.EVENT_TYPES),
        at_least("downtime_minutes"),
        at_least("downtime_end", "downtime_start"),
        at_least("repair_cost"),
    ),
    catalog.MOVEMENTS: (
        one_of("movement_type", codes.MOVEMENT_TYPES),
        positive("qty"),
        at_least("unit_cost"),
    ),
    catalog.READINGS: (
        one_of("sensor_type", codes.SENSOR_TYPES),
        one_of("sensor_unit", codes.SENSOR_UNITS),
        within("data_quality_score", 0, 1),
    ),
}
