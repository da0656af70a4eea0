"""Silver layer: cleaned and validated rows, deduplicated by key. A failed data quality check never drops a row."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from shopfloor import codes
from shopfloor.clock import EPOCH, to_utc_date
from shopfloor.functions.business import stop_category, yield_pct
from shopfloor.operators.cleaning import (
    enforce_types,
    fill_missing,
    normalize_column_names,
)
from shopfloor.operators.dedupe import first_per_key
from shopfloor.operators.merge import upsert_staged
from shopfloor.operators.sizing import scans_sized_for
from shopfloor.plans.bronze import FEED_PREFIX, LOADED_AT, SOURCE, BronzeTable
from shopfloor.sources.catalog import ORDERS, READINGS, STOPS, TableSpec
from shopfloor.sources.tables import Table
from shopfloor.validation.expectations import Expectation, run_expectations

CHECKS = (
    Expectation(ORDERS.name, "between", "yield_pct", minimum=0, maximum=100),
    Expectation(STOPS.name, "not_null", "machine_id"),
    Expectation(STOPS.name, "not_null", "downtime_category"),
    Expectation(READINGS.name, "not_null", "value"),
)


def add_yield(orders: DataFrame) -> DataFrame:
    """Add ``yield_pct``. Return the input unchanged if either unit count column is missing."""
    has_counts = {"good_units", "actual_units"} <= set(orders.columns)
    return orders.withColumn("yield_pct", yield_pct()) if has_counts else orders


def categorize_stops(stops: DataFrame) -> DataFrame:
    """Fill missing reason codes, then add ``downtime_category``, so stops without a reason map to 'Other'.

    Return the input unchanged if it has no ``reason_code`` column.
    """
    if "reason_code" not in stops.columns:
        return stops
    filled_df = fill_missing(stops, {"reason_code": codes.UNKNOWN_REASON})
    return filled_df.withColumn("downtime_category", stop_category("reason_code"))


def type_values(readings: DataFrame) -> DataFrame:
    return enforce_types(readings, {"value": DoubleType()})


TRANSFORMS: dict[TableSpec, Callable[[DataFrame], DataFrame]] = {
    ORDERS: add_yield,
    STOPS: categorize_stops,
    READINGS: type_values,
}


def clean(
    spec: TableSpec, bronze_rows: DataFrame, dealt_for: Table | None = None
) -> DataFrame:
    """Normalize column names, deduplicate to the latest row per key and apply the table-specific transform.

    If ``dealt_for`` is given, the result is repartitioned to match that table's file layout.
    """
    df = normalize_column_names(bronze_rows)
    order_by = [
        F.desc(name) for name in _version_columns(spec) if name in df.columns
    ] or [spec.key]
    df = (
        dealt_for.deal(df, [spec.key], order_by)
        if dealt_for
        else first_per_key(df, [spec.key], order_by)
    )
    return TRANSFORMS[spec](df) if spec in TRANSFORMS else df


def check(spec: TableSpec, rows: DataFrame, strict: bool = False) -> None:
    """Run the table's checks and log the counts. In strict mode a failure raises ``ExpectationFailedError``."""
    run_expectations(
        {spec.name: rows},
        [expectation for expectation in CHECKS if expectation.table == spec.name],
        strict,
    )


def rebuild(
    spec: TableSpec, bronze_rows: DataFrame, silver_table: Table, strict: bool = False
) -> None:
    """Overwrite a silver table. Rows that fail a strict check are never published."""
    with (
        scans_sized_for(silver_table.spark, bronze_rows.count()),
        silver_table.stage(
            clean(spec, bronze_rows, silver_table), is_dealt=True
        ) as staged,
    ):
        check(spec, staged.rows, strict)
        silver_table.replace_by_staged(staged)


def run_full_refresh(
    bronze_table: BronzeTable, silver_table: Table, strict: bool = False
) -> None:
    """Rebuild a silver table from its entire bronze table and record a checkpoint for ``run_incremental_merge``."""
    last_loaded_at = bronze_table.high_water_mark(LOADED_AT)
    rebuild(bronze_table.spec, bronze_table.read(), silver_table, strict)
    silver_table.record_progress("bronze", last_loaded_at or EPOCH)


def run_incremental_merge(
    bronze_table: BronzeTable, silver_table: Table, strict: bool = False
) -> None:
    """Merge the bronze rows loaded since the last checkpoint into silver, so cost scales with the new data.

    Bronze scan tasks are sized by row count. Tasks sized by bytes would spill before the shuffle.
    """
    spec = bronze_table.spec
    last_loaded_at = bronze_table.high_water_mark(LOADED_AT)
    checkpoint = silver_table.progress("bronze") or EPOCH
    if last_loaded_at and last_loaded_at > checkpoint:
        with scans_sized_for(
            bronze_table.spark,
            bronze_table.loaded_since(to_utc_date(checkpoint)).count(),
        ):
            merge(
                spec,
                bronze_table.loaded_after(checkpoint).filter(
                    ~F.col(SOURCE).startswith(FEED_PREFIX)
                ),
                silver_table,
                strict,
            )
        silver_table.record_progress("bronze", last_loaded_at)


def merge(
    spec: TableSpec, bronze_rows: DataFrame, silver_table: Table, strict: bool = False
) -> None:
    """Clean and validate rows that carry load metadata, then upsert them into silver by key."""
    with silver_table.stage(
        clean(spec, bronze_rows, silver_table), is_dealt=True
    ) as staged:
        check(spec, staged.rows, strict)
        upsert_staged(silver_table, staged, spec.identity, _version_columns(spec))


def _version_columns(spec: TableSpec) -> list[str]:
    """Return the columns that order versions of a key. Closable rows have no version, so the latest load wins."""
    return (
        [spec.mark]
        if spec.mark == "updated_at"
        else [LOADED_AT] if spec.closed_by else []
    )
