"""Import files from upstream systems. Each import overwrites its accepted and quarantined rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.conform.identity import resolve_machines
from shopfloor.conform.standardize import fill_missing_failure_codes, tenure_years
from shopfloor.sources.catalog import EMPLOYEES, INSPECTIONS, WORK_ORDERS
from shopfloor.sources.files import MALFORMED, read_csv, read_json_lines
from shopfloor.validation.quarantine import QuarantineStore, with_rejection_reasons
from shopfloor.validation.rules import at_least, at_most, one_of, present, required

WORK_ORDER_RULES = (
    present("work_order_id"),
    present("machine_id"),
    present("downtime_start"),
    required(one_of("event_type", codes.EVENT_TYPES)),
    at_least("downtime_minutes"),
)
ROSTER_RULES = (
    present("employee_id"),
    present("shift_assignment"),
    required(one_of("role_code", codes.ROLES)),
)
INSPECTION_RULES = (
    required(at_most("defects_found", "sample_size")),
    required(one_of("pass_fail", codes.INSPECTION_RESULTS)),
)

PERSONAL_COLUMNS = ("first_name", "last_name")


def import_work_orders(
    spark: SparkSession,
    path: str,
    machines: DataFrame,
    store: QuarantineStore,
    line_sep: str | None = None,
) -> None:
    """Import the maintenance system's CSV export, which may identify a machine by its asset tag."""
    raw_df = read_csv(spark, path, WORK_ORDERS.schema, line_sep)
    resolved_df = resolve_machines(raw_df, machines, "asset_tag_number").select(
        *raw_df.columns
    )
    store.replace(
        with_rejection_reasons(
            fill_missing_failure_codes(resolved_df), WORK_ORDER_RULES
        )
    )


def import_roster(
    spark: SparkSession,
    path: str,
    as_of_date: date,
    store: QuarantineStore,
    line_sep: str | None = None,
) -> None:
    """Import the CSV roster, adding employee tenure and dropping columns that contain personal names (PII).

    In a malformed record a name could be in any column, so all fields are nulled and only the rejection is kept.
    """
    raw_df = read_csv(spark, path, EMPLOYEES.schema, line_sep)
    redacted_columns = {
        name: F.when(F.col(MALFORMED).isNull(), F.col(name))
        for name in EMPLOYEES.schema.names
    }
    validated_df = with_rejection_reasons(
        raw_df.withColumns(redacted_columns), ROSTER_RULES
    )
    store.replace(
        validated_df.drop(*PERSONAL_COLUMNS, MALFORMED).withColumn(
            "tenure_years", tenure_years(as_of_date)
        )
    )


def import_inspections(spark: SparkSession, path: str, store: QuarantineStore) -> None:
    """Import inspections from JSON Lines. Malformed records are quarantined with their raw text."""
    store.replace(
        with_rejection_reasons(
            read_json_lines(spark, path, INSPECTIONS.schema), INSPECTION_RULES
        )
    )
