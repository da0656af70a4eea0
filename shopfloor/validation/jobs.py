"""Data quality jobs that run on a directory of source extracts."""

from collections.abc import Mapping, Sequence
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.frames import (
    decimals_as_doubles,
    with_labels,
    literal_rows,
    union_all,
)
from shopfloor.sources import catalog
from shopfloor.sources.catalog import (
    MACHINES,
    ORDERS,
    PRODUCTS,
    READINGS,
    STOPS,
    TableSpec,
)
from shopfloor.sources.extracts import Extracts, Source
from shopfloor.sources.folders import output_folder
from shopfloor.sources.tables import Table
from shopfloor.validation import audits, expectations, faults
from shopfloor.validation.quarantine import (
    REASONS_COLUMN,
    QuarantineStore,
    validate_readings,
)
from shopfloor.validation.rules import SCHEMA_RULES, Rule, one_of


def expectation_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    config: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the expectations in a TOML config against the raw tables. Defaults to the bundled config."""
    source = Extracts(spark, data_dir)
    config_file = Path(config) if config else files(__package__) / "source_checks.toml"
    checks = expectations.parse_expectations(config_file.read_text(encoding="utf-8"))
    tables = {
        name: source.raw(catalog.TABLES_BY_NAME[name])
        for name in {check.table for check in checks}
    }
    return literal_rows(
        spark,
        expectations.run_expectations(tables, checks, strict),
        expectations.RESULT_SCHEMA,
    )


def foreign_key_audit(
    spark: SparkSession, data_dir: str, *, lines_and_shifts: bool = False
) -> DataFrame:
    """Count orphaned rows in the raw tables for each foreign key."""
    specs = catalog.STANDARD_TABLES + (
        catalog.LAYOUT_TABLES if lines_and_shifts else ()
    )
    tables = {spec.name: Extracts(spark, data_dir).raw(spec) for spec in specs}
    return audits.count_orphans(
        tables, [fk for fk in audits.FOREIGN_KEYS if fk.parent_table in tables]
    )


def transaction_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw transactions and readings that violate each value, range or timestamp-order rule."""
    results_df = _audit_rules(
        Extracts(spark, data_dir),
        {spec: SCHEMA_RULES[spec] for spec in catalog.ACTIVITY_TABLES},
    )
    return results_df.withColumnRenamed("rule_name", "column_name")


def master_rule_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    lines_and_shifts: bool = False,
    plants: tuple[str, ...] = (),
) -> DataFrame:
    """Count violations of each rule in the raw master data. Also check plant codes against ``plants``, if given."""
    specs = catalog.MASTER_TABLES + (catalog.LAYOUT_TABLES if lines_and_shifts else ())
    plant_rules = (one_of("plant_code", plants),) if plants else ()
    rules = {
        spec: SCHEMA_RULES[spec]
        + (plant_rules if "plant_code" in spec.schema.names else ())
        for spec in specs
    }
    return _audit_rules(Extracts(spark, data_dir), rules)


def key_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and duplicates in the keys that other systems rely on, excluding superseded row versions."""
    source = Extracts(spark, data_dir)
    machines = source.raw(MACHINES)
    readings = source.raw(READINGS)
    constraints = (
        (MACHINES, machines, "scada_tag_name", ["scada_tag_name"]),
        (MACHINES, machines, "asset_tag_number", ["asset_tag_number"]),
        (
            PRODUCTS,
            source.current(PRODUCTS),
            "erp_material_code",
            ["erp_material_code"],
        ),
        (ORDERS, source.current(ORDERS), "erp_order_id", ["erp_order_id"]),
        (STOPS, source.raw(STOPS), "event_id", ["event_id"]),
        (READINGS, readings, "primary", ["reading_id", "reading_timestamp"]),
        (
            READINGS,
            readings,
            "sensor_instant",
            ["machine_id", "sensor_type", "reading_timestamp"],
        ),
    )
    return union_all(
        with_labels(
            audits.profile_key(df, key_columns), table_name=spec.name, key_name=key_name
        )
        for spec, df, key_name, key_columns in constraints
    )


def sensor_quarantine(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write valid and invalid readings to separate partitions, and return the invalid ones with rejection reasons."""
    source = Extracts(spark, data_dir)
    store = QuarantineStore(spark, output_folder(spark, target), READINGS)
    store.replace(validate_readings(source.current(READINGS), source.current(MACHINES)))
    return decimals_as_doubles(
        store.quarantined().select(
            "reading_id", "machine_id", "sensor_type", "value", REASONS_COLUMN
        )
    )


def sensor_fault_injection(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    seed: int = 42,
    blank_rate: float = 0.15,
    outlier_rate: float = 0.02,
    duplicate_rate: float = 0.001,
) -> DataFrame:
    """Write a copy of the telemetry with injected nulls, outliers and duplicates, and report faults per reading."""
    readings = (
        Extracts(spark, data_dir)
        .current(READINGS)
        .withColumn("original_value", F.col("value"))
    )
    faulty_df = (
        readings.transform(
            faults.inject_nulls, READINGS.key, "data_quality_score", blank_rate, seed
        )
        .transform(
            faults.inject_outliers,
            READINGS.key,
            "value",
            "is_anomaly_flagged",
            outlier_rate,
            seed,
        )
        .transform(faults.inject_duplicates, READINGS.key, duplicate_rate, seed)
    )
    stored_df = Table(
        spark, f"{output_folder(spark, target)}/faulty/{READINGS.name}"
    ).replace(faulty_df)
    return decimals_as_doubles(stored_df.filter(~F.col("is_copy"))).select(
        "reading_id",
        "original_value",
        "value",
        "is_anomaly_flagged",
        "data_quality_score",
        "was_blanked",
        "was_scaled",
        "copies",
    )


def _audit_rules(
    source: Source, rules: Mapping[TableSpec, Sequence[Rule]]
) -> DataFrame:
    return union_all(
        with_labels(
            audits.count_rule_violations(source.raw(spec), rules[spec]),
            table_name=spec.name,
        )
        for spec in rules
    )
