"""Data integrity tests for the star schema. A failing test does not stop the others from running."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.columns import make_struct
from shopfloor.operators.frames import union_all
from shopfloor.validation.audits import (
    ForeignKey,
    count_rule_violations,
    count_orphans,
    profile_key,
)
from shopfloor.validation.rules import present
from shopfloor.warehouse.build import Warehouse
from shopfloor.warehouse.staging import MOVEMENT_CODES

# Columns that must be unique and non-null.
KEYS = (
    ("dim_date", "date_key"),
    ("dim_machine", "machine_key"),
    ("dim_machine", "machine_id"),
    ("dim_product", "product_key"),
    ("dim_employee", "employee_key"),
    ("fact_production", "order_id"),
    ("fact_quality", "inspection_id"),
    ("fact_maintenance", "log_id"),
    ("fact_inventory", "movement_id"),
    ("fact_sensor_readings", "reading_id"),
)
REQUIRED_COLUMNS = {
    "fact_production": ("date_key", "machine_key", "product_key", "yield_pct")
}
RELATIONSHIPS = (
    ForeignKey("fact_production", "date_key", "dim_date", "date_key"),
    ForeignKey("fact_production", "machine_key", "dim_machine", "machine_key"),
    ForeignKey("fact_production", "product_key", "dim_product", "product_key"),
    ForeignKey("fact_quality", "date_key", "dim_date", "date_key"),
)
ACCEPTED_VALUES = {("fact_inventory", "movement_type"): tuple(MOVEMENT_CODES.values())}


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Run all integrity tests and return the number of ``failures`` per model, column and test.

    'not_null' and 'relationships' count rows; 'unique' and 'accepted_values' count distinct offending values.
    """
    results = [
        *(_run_key_tests(warehouse[model], model, column) for model, column in KEYS),
        *(
            _run_not_null_tests(warehouse[model], model, columns)
            for model, columns in REQUIRED_COLUMNS.items()
        ),
        *(
            _run_accepted_values_test(warehouse[model], model, column, values)
            for (model, column), values in ACCEPTED_VALUES.items()
        ),
        _run_relationship_tests(warehouse),
    ]
    return union_all(results).withColumn("passed", F.col("failures") == 0)


def _run_key_tests(df: DataFrame, model: str, column: str) -> DataFrame:
    unique = _build_outcome_struct(model, column, "unique", F.col("repeated_keys"))
    not_null = _build_outcome_struct(model, column, "not_null", F.col("null_rows"))
    return profile_key(df, [column]).select(F.inline(F.array(unique, not_null)))


def _run_not_null_tests(
    df: DataFrame, model: str, columns: tuple[str, ...]
) -> DataFrame:
    outcome = _build_outcome_struct(
        model, F.col("rule_name"), "not_null", F.col("failed_rows")
    )
    return (
        count_rule_violations(df, [present(column) for column in columns])
        .select(outcome)
        .select("outcome.*")
    )


def _run_accepted_values_test(
    df: DataFrame, model: str, column: str, accepted_values: tuple[str, ...]
) -> DataFrame:
    outcome = _build_outcome_struct(
        model, column, "accepted_values", F.count_distinct(column)
    )
    return (
        df.filter(~F.col(column).isin(*accepted_values))
        .agg(outcome)
        .select("outcome.*")
    )


def _run_relationship_tests(warehouse: Warehouse) -> DataFrame:
    models = {
        model: warehouse[model]
        for fk in RELATIONSHIPS
        for model in (fk.child_table, fk.parent_table)
    }
    outcome = _build_outcome_struct(
        F.col("child_table"),
        F.col("child_column"),
        "relationships",
        F.col("orphan_rows"),
    )
    return count_orphans(models, RELATIONSHIPS).select(outcome).select("outcome.*")


def _build_outcome_struct(
    model: str | Column, column: str | Column, test_name: str, failures: Column
) -> Column:
    return make_struct(
        model=model, column_name=column, test_name=test_name, failures=failures
    ).alias("outcome")
