"""Data lake layout and ETL orchestration."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.clock import EPOCH
from shopfloor.functions.dates import start_of_day
from shopfloor.operators.frames import compute_bounds, literal_rows
from shopfloor.plans import bronze, gold, silver
from shopfloor.session import map_concurrently
from shopfloor.sources.catalog import (
    ORDERS,
    STANDARD_TABLES,
    STOPS,
    DuplicateKind,
    TableSpec,
)
from shopfloor.sources.extracts import Extracts, Source
from shopfloor.sources.folders import Folder
from shopfloor.sources.tables import (
    UNDATED_PARTITION,
    MonthlyTable,
    Table,
    collect_distinct_months,
    open_table,
)

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Lake(Source):
    """Bronze, silver and gold layers under one root. As a source (e.g. for the warehouse), it exposes silver."""

    spark: SparkSession
    root: str
    name: str = "silver"
    changed_at = bronze.LOADED_AT
    has_daily_files = True

    def bronze(self, spec: TableSpec) -> bronze.BronzeTable:
        return bronze.BronzeTable(self.spark, f"{self.root}/bronze", spec)

    def silver(self, spec: TableSpec) -> Table:
        return open_table(self.spark, f"{self.root}/silver", spec)

    def gold(self) -> MonthlyTable:
        return MonthlyTable(
            self.spark,
            f"{self.root}/gold/{gold.DAILY_OEE}",
            start_of_day("production_date"),
        )

    def quarantine(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.root}/quarantine/{spec.name}")

    def dead_letters(self) -> Folder:
        return Folder(self.spark, f"{self.root}/dead_letters")

    def raw(self, spec: TableSpec) -> DataFrame:
        """Read a silver table (empty if never written). Raise if there is no silver layer, likely a wrong path."""
        table = self.silver(spec)
        if table.exists():
            return table.read()
        if not Folder(self.spark, f"{self.root}/silver").exists():
            raise FileNotFoundError(f"{self.root} has no silver layer")
        return silver.clean(
            spec, literal_rows(self.spark, [], bronze.schema_with_load_metadata(spec))
        )

    def row_counts(
        self, specs: Sequence[TableSpec] = STANDARD_TABLES
    ) -> dict[tuple[str, str], int]:
        """Return row counts keyed by layer and table name."""
        tables = {("bronze", spec.name): self.bronze(spec) for spec in specs}
        tables |= {("silver", spec.name): self.silver(spec) for spec in specs}
        tables["gold", gold.DAILY_OEE] = self.gold()
        return dict(
            zip(
                tables,
                map_concurrently(self.spark, Table.count, tables.values()),
                strict=True,
            )
        )

    def read_months(self, spec: TableSpec, months: Collection[int]) -> DataFrame:
        table = self.silver(spec)
        return table.read_months(months) if table.exists() else self.raw(spec)

    def refresh(
        self,
        summary: MonthlyTable,
        date_columns: Mapping[TableSpec, str],
        compute: Callable[[set[int]], DataFrame],
    ) -> None:
        """Recompute the month partitions of a summary whose silver inputs have changed since the last refresh.

        ``date_columns`` maps each table to its event time column. A correction can move a row to another month,
        and only bronze keeps that history, so the months of a changed row's earlier versions are recomputed too.
        """

        def detect_changes(spec: TableSpec) -> tuple[set[int], datetime | None]:
            bronze_table = self.bronze(spec)
            checkpoint = summary.progress(spec.name)
            self.silver(spec).recover()
            if (
                checkpoint
                and (bronze_table.high_water_mark(self.changed_at) or EPOCH)
                <= checkpoint
            ):
                return set(), None
            changed_df = versions_df = self.raw(spec).filter(
                F.col(self.changed_at) > (checkpoint or EPOCH)
            )
            if checkpoint and spec.repeats is not DuplicateKind.COPIES:
                versions_df = bronze_table.read().join(
                    changed_df, spec.key, "left_semi"
                )
            return (
                collect_distinct_months(versions_df, date_columns[spec]),
                compute_bounds(changed_df, [self.changed_at])[self.changed_at].greatest,
            )

        summary.recover()
        changes = dict(
            zip(
                date_columns,
                map_concurrently(self.spark, detect_changes, date_columns),
                strict=True,
            )
        )
        if months := set().union(*(months for months, _ in changes.values())) - {
            UNDATED_PARTITION
        }:
            summary.rewrite_months(compute(months), months)
        for spec, (_, new_checkpoint) in changes.items():
            if new_checkpoint:
                summary.record_progress(spec.name, new_checkpoint)

    def _one_per_key(self, spec: TableSpec, rows: DataFrame) -> DataFrame:
        return rows


class LakeExtractSource(Lake):
    """A source that projects and casts a lake's silver tables to the source system schemas."""

    changed_at = None

    def raw(self, spec: TableSpec) -> DataFrame:
        return (
            super()
            .raw(spec)
            .select(*(F.col(field.name).cast(field.dataType) for field in spec.schema))
        )


def open_source(spark: SparkSession, path: str) -> Source:
    """Open a lake or an extract directory. Lake tables are already cleaned, so reports can skip deduplication."""
    return (
        LakeExtractSource(spark, path)
        if Folder(spark, f"{path}/silver").exists()
        else Extracts(spark, path)
    )


def run_etl(
    source: Source,
    lake: Lake,
    layers: Collection[str] = LAYERS,
    specs: Sequence[TableSpec] = STANDARD_TABLES,
    full_refresh: bool = False,
    strict: bool = False,
    late_data: bronze.LateDataPolicy = bronze.IGNORE_LATE_DATA,
) -> None:
    """Update the selected lake layers from the source.

    Every step resumes from persisted state, so a run can be repeated or restarted after a failure at any point.
    Tables load concurrently. If one fails, the others still finish, gold is skipped, and the error is raised.
    A failed data quality check raises only in ``strict`` mode.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(f"there is no layer named {', '.join(sorted(unknown_layers))}")

    def load_table(spec: TableSpec) -> None:
        bronze_table = lake.bronze(spec)
        is_full_load = full_refresh or spec.mark is None
        if "bronze" in layers and is_full_load:
            bronze.load_full(source, bronze_table, lake.dead_letters())
        elif "bronze" in layers:
            bronze.load_increment(source, bronze_table, lake.dead_letters(), late_data)
        if "silver" in layers and is_full_load:
            silver.run_full_refresh(bronze_table, lake.silver(spec), strict)
        elif "silver" in layers:
            silver.run_incremental_merge(bronze_table, lake.silver(spec), strict)

    def compute_daily_oee(months: set[int]) -> DataFrame:
        return gold.daily_machine_oee(
            lake.read_months(ORDERS, months), lake.read_months(STOPS, months)
        )

    if "silver" in layers:
        Folder(lake.spark, f"{lake.root}/silver").create()
    # The catalog lists small tables first; reverse it so the longest load does not start last.
    map_concurrently(lake.spark, load_table, reversed(specs))
    if "gold" in layers and full_refresh:
        lake.gold().rewrite(
            gold.daily_machine_oee(lake.current(ORDERS), lake.current(STOPS))
        )
    elif "gold" in layers:
        lake.refresh(
            lake.gold(),
            {spec: spec.dated_by for spec in (ORDERS, STOPS)},
            compute_daily_oee,
        )
