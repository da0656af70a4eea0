"""Jobs that reconcile and standardize a directory of extracts. Output tables are written under ``target``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.clock import AS_OF
from shopfloor.conform import identity, standardize
from shopfloor.conform.schedules import get_schedule_updates
from shopfloor.functions.business import is_failure
from shopfloor.operators.dedupe import collapse_resubmissions
from shopfloor.operators.dimensions import build_scd1_dimension, with_key_or_unknown
from shopfloor.operators.frames import decimals_as_doubles, with_labels, union_all
from shopfloor.operators.merge import insert_if_absent, upsert
from shopfloor.session import map_concurrently
from shopfloor.sources.catalog import (
    DEFECT_TYPES,
    INSPECTIONS,
    MACHINES,
    ORDERS,
    PM_SCHEDULES,
    PRODUCTS,
    WORK_ORDERS,
    TableSpec,
)
from shopfloor.sources.extracts import Extracts
from shopfloor.sources.folders import materialize, output_folder
from shopfloor.sources.tables import Table
from shopfloor.warehouse.failure_modes import dim_failure_code


def resolve_machine_ids(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write four tables with aliases resolved to machine ids, and report how each source id was matched."""
    source = Extracts(spark, data_dir)
    output_dir = output_folder(spark, target)

    def resolve_table(spec: TableSpec) -> DataFrame:
        resolved = identity.resolve_machines(
            source.raw(spec), source.current(MACHINES), identity.ALIAS_COLUMNS[spec]
        )
        saved_df = Table(spark, f"{output_dir}/resolved/{spec.name}").replace(resolved)
        return with_labels(
            identity.summarize_resolution(saved_df), table_name=spec.name
        )

    return union_all(map_concurrently(spark, resolve_table, identity.ALIAS_COLUMNS))


def inspection_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate inspections resubmitted under a new id, keeping the first submission and counting the copies."""
    deduped_df = collapse_resubmissions(
        Extracts(spark, data_dir).raw(INSPECTIONS), ["created_at", "inspection_id"]
    )
    return deduped_df.select(
        "inspection_id", "order_id", "inspection_timestamp", "created_at", "copies"
    )


def derived_field_repair(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write stops, work orders and movements with recomputed derived columns, and return the mismatches."""
    source = Extracts(spark, data_dir)
    output_dir = output_folder(spark, target)
    derived_cols_by_table = standardize.get_derived_columns()

    def repair_table(spec: TableSpec) -> DataFrame:
        df = source.current(spec)
        derived_cols = derived_cols_by_table[spec]
        Table(spark, f"{output_dir}/repaired/{spec.name}").replace(
            standardize.apply_derived_columns(df, derived_cols)
        )
        return with_labels(
            standardize.find_derived_mismatches(df, spec.key, derived_cols),
            table_name=spec.name,
        )

    return union_all(map_concurrently(spark, repair_table, derived_cols_by_table))


def standardize_inspections(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write inspections in millimetres with a defect type surrogate key. Unmatched codes map to the unknown member."""
    source = Extracts(spark, data_dir)
    output_dir = output_folder(spark, target)
    defect_types = Table(spark, f"{output_dir}/dim_defect_type").replace(
        build_scd1_dimension(
            source.current(DEFECT_TYPES), DEFECT_TYPES.key, "defect_type_sk"
        )
    )
    standardized_df = standardize.standardize_measurements(
        *map(source.current, (INSPECTIONS, ORDERS, PRODUCTS))
    )
    keyed_df = with_key_or_unknown(
        standardized_df, defect_types, DEFECT_TYPES.key, "defect_type_sk"
    )
    return decimals_as_doubles(
        Table(spark, f"{output_dir}/standardized/{INSPECTIONS.name}").replace(keyed_df)
    ).select(
        "inspection_id",
        "measurement_mm",
        "measurement_deviation",
        "defect_type_code",
        "defect_type_sk",
        "defect_rate_ppm",
    )


def dim_failure_code_load(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite the failure code dimension with the codes in use, their frequency and typical repair time."""
    failures = Extracts(spark, data_dir).current(WORK_ORDERS).filter(is_failure())
    return Table(spark, f"{output_folder(spark, target)}/dim_failure_code").replace(
        dim_failure_code(failures)
    )


def catalog_insert_if_absent(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Insert new products from a two-month-old snapshot, then the current one twice; report which load added each."""
    product_catalog = Table(spark, f"{output_folder(spark, target)}/product_catalogue")
    oldest_snapshot, *_, current_snapshot = Extracts(spark, data_dir).month_by_month(
        as_of, 2
    )
    for load_no, source in enumerate(
        (oldest_snapshot, current_snapshot, current_snapshot), start=1
    ):
        insert_if_absent(
            product_catalog,
            source.current(PRODUCTS).withColumn("load_no", F.lit(load_no)),
            [PRODUCTS.key],
        )
    return decimals_as_doubles(
        product_catalog.read().select(
            "product_code", "product_name", "unit_price", "updated_at", "load_no"
        )
    )


def pm_schedule_update(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Update the stored maintenance schedules from completed work orders, and flag the rows updated by this run."""
    source = Extracts(spark, data_dir)
    keys = [PM_SCHEDULES.key]
    schedules = Table(spark, f"{output_folder(spark, target)}/{PM_SCHEDULES.name}")
    upsert(schedules, source.current(PM_SCHEDULES), keys, newest_by=["updated_at"])
    updates = materialize(
        get_schedule_updates(schedules.read(), source.current(WORK_ORDERS), as_of)
    )
    upsert(schedules, updates, keys)
    flagged_df = schedules.read().join(
        updates.select(*keys, F.lit(True).alias("was_updated")), keys, "left"
    )
    return flagged_df.fillna({"was_updated": False}).select(
        "pm_schedule_id",
        "machine_id",
        "last_performed_date",
        "next_due_date",
        "updated_at",
        "was_updated",
    )
