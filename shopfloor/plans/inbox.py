"""Ingest upstream files from an inbox (landing zone) into the lake and load them into the warehouse.

The inbox has a directory per table: work orders as CSV, inspections as JSON Lines and telemetry as Parquet. Bronze
keeps every raw row. Each ID is then written once, either to quarantine with its rejection reasons or to silver and
its fact table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.conform.identity import ALIAS_COLUMNS, resolve_machines
from shopfloor.functions.dates import date_from_key, add_duration, utc_date
from shopfloor.operators.frames import with_labels, union_all
from shopfloor.operators.lookup import broadcast_if_small
from shopfloor.operators.merge import insert_if_absent
from shopfloor.operators.sizing import scans_sized_for
from shopfloor.plans import bronze, silver
from shopfloor.plans.imports import INSPECTION_RULES, WORK_ORDER_RULES
from shopfloor.plans.lake import Lake
from shopfloor.session import map_concurrently
from shopfloor.sources.catalog import (
    INSPECTIONS,
    MACHINES,
    READINGS,
    WORK_ORDERS,
    TableSpec,
)
from shopfloor.sources.extracts import Source
from shopfloor.sources.files import ISO_TIMES, read_csv, read_json_lines
from shopfloor.sources.folders import Folder
from shopfloor.streaming import feeds
from shopfloor.validation.quarantine import (
    CLOCK_TOLERANCE,
    REASONS_COLUMN,
    with_rejection_reasons,
)
from shopfloor.validation.rules import Rule, present
from shopfloor.warehouse.build import DIMENSIONS_OF, Warehouse

FACT_TABLE_BY_SPEC = {
    WORK_ORDERS: "fact_maintenance",
    INSPECTIONS: "fact_quality",
    READINGS: "fact_sensor_readings",
}


@dataclass(frozen=True)
class FeedLake(Lake):
    """A lake that stores the feed tables and reads all other tables from ``masters``."""

    masters: Source | None = None

    def current(self, spec: TableSpec, after: datetime | None = None) -> DataFrame:
        is_in_lake = self.masters is None or spec in FACT_TABLE_BY_SPEC
        return (
            super().current(spec, after)
            if is_in_lake
            else self.masters.current(spec, after)
        )


def load_inbox_to_warehouse(inbox: str, lake: Lake, warehouse: Warehouse) -> None:
    """Ingest new inbox files and update the three fact tables. Reruns and restarts are idempotent.

    Each file or directory of work orders or inspections is one batch, which must be complete when it appears.
    """
    steps = (
        partial(_ingest_readings_stream, inbox, lake),
        partial(
            _ingest_files, inbox, lake, WORK_ORDERS, partial(read_csv, keep_empty=True)
        ),
        partial(_ingest_files, inbox, lake, INSPECTIONS, read_json_lines),
    )
    Folder(lake.spark, f"{lake.root}/silver").create()
    map_concurrently(lake.spark, lambda step: step(), steps)
    warehouse.build(
        lake,
        {
            model
            for fact in FACT_TABLE_BY_SPEC.values()
            for model in (fact, *DIMENSIONS_OF[fact])
        },
    )


def reconcile_row_counts(lake: Lake, warehouse: Warehouse) -> DataFrame:
    """Count bronze, quarantined and fact rows per feed and day, plus fact rows with a null machine key."""
    labeled_dfs = []
    for spec, fact in FACT_TABLE_BY_SPEC.items():
        event_date = utc_date(spec.dated_by).alias("event_date")
        labeled_dfs.append(
            with_labels(
                lake.bronze(spec).read().select(event_date),
                source_table=spec.name,
                store="bronze",
            )
        )
        if (quarantine_table := lake.quarantine(spec)).exists():
            labeled_dfs.append(
                with_labels(
                    quarantine_table.read().select(event_date),
                    source_table=spec.name,
                    store="quarantined",
                )
            )
        fact_df = warehouse[fact].select(
            date_from_key("date_key").alias("event_date"), "machine_key"
        )
        labeled_dfs.append(with_labels(fact_df, source_table=spec.name, store="fact"))
    counts = (
        F.count_if(F.col("store") == store).alias(f"{store}_rows")
        for store in ("bronze", "quarantined", "fact")
    )
    null_key_count = F.count_if(
        (F.col("store") == "fact") & F.col("machine_key").isNull()
    ).alias("unkeyed_rows")
    return (
        union_all(labeled_dfs)
        .groupBy("source_table", "event_date")
        .agg(*counts, null_key_count)
    )


def _ingest_files(
    inbox: str, lake: Lake, spec: TableSpec, read: Callable[..., DataFrame]
) -> None:
    folder = Folder(lake.spark, f"{inbox}/{spec.name}")
    for name in folder.names():
        if not lake.bronze(spec).has_receipt(name):
            _ingest_batch(
                lake, spec, name, read(lake.spark, (folder / name).path, spec.schema)
            )


def _ingest_readings_stream(inbox: str, lake: Lake) -> None:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not lake.bronze(READINGS).has_receipt(f"batch-{batch_id}"):
            _ingest_batch(lake, READINGS, f"batch-{batch_id}", batch_df)

    if Folder(lake.spark, f"{inbox}/{READINGS.name}").exists():
        writer = feeds.read_file_stream(
            lake.spark, inbox, READINGS
        ).writeStream.foreachBatch(process_batch)
        feeds.run(
            [
                writer.option(
                    "checkpointLocation", f"{lake.root}/checkpoints/{READINGS.name}"
                )
            ]
        )


def _ingest_batch(
    lake: Lake, spec: TableSpec, batch_name: str, batch_df: DataFrame
) -> None:
    """Ingest a batch, writing bronze last with a commit marker. Earlier steps are idempotent and rerun on restart."""
    bronze_table = lake.bronze(spec)
    with bronze_table.stage(
        bronze.add_load_metadata(batch_df, f"{bronze.FEED_PREFIX}{batch_name}")
    ) as staged:
        validated_df = with_rejection_reasons(staged.rows, _get_validation_rules(spec))
        # A malformed record may have no ID, so quarantined rows are keyed by a hash of all source columns.
        hashed_df = validated_df.withColumn(
            "record_hash",
            F.sha2(F.to_json(F.struct(*batch_df.columns), ISO_TIMES), 256),
        )
        insert_if_absent(
            lake.quarantine(spec),
            hashed_df.filter(F.col(REASONS_COLUMN).isNotNull()),
            ["record_hash"],
        )
        accepted_df = validated_df.filter(F.col(REASONS_COLUMN).isNull())
        if spec in ALIAS_COLUMNS:
            accepted_df = resolve_machines(
                accepted_df,
                broadcast_if_small(lake.current(MACHINES)),
                ALIAS_COLUMNS[spec],
            )
        with scans_sized_for(lake.spark, staged.rows.count()):
            silver.merge(
                spec,
                accepted_df.select(*bronze.schema_with_load_metadata(spec).names),
                lake.silver(spec),
            )
        bronze_table.append_staged(staged, receipt=batch_name)


def _get_validation_rules(spec: TableSpec) -> Sequence[Rule]:
    if spec is WORK_ORDERS:
        return WORK_ORDER_RULES
    if spec is INSPECTIONS:
        return (present(spec.key), *INSPECTION_RULES)
    return (
        Rule("fault_value", ~F.col("value").isin(*codes.SENSOR_FAULT_VALUES)),
        Rule(
            "future_timestamp",
            F.col("reading_timestamp") <= add_duration("received_at", CLOCK_TOLERANCE),
        ),
    )
