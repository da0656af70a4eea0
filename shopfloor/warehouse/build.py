"""Warehouse tables and their full and incremental loads."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.dimensions import (
    find_new_versions,
    build_scd2_dimension,
    with_stable_keys,
)
from shopfloor.operators.frames import compute_bounds, union_all
from shopfloor.operators.lookup import can_broadcast
from shopfloor.operators.merge import upsert, upsert_staged
from shopfloor.operators.sizing import scans_sized_for
from shopfloor.session import map_concurrently
from shopfloor.sources import catalog
from shopfloor.sources.extracts import Source
from shopfloor.sources.tables import StagedRows, Table, open_table
from shopfloor.warehouse import calendar, facts, partners, staging

FIXED_DIMENSIONS = {"dim_date": calendar.dim_date, "dim_time": calendar.dim_time}

# Default contents of these dimensions until ``load_shifts`` or ``load_partners`` populates them from source data.
DEFAULT_DIMENSIONS = {
    "dim_shift": calendar.dim_shift,
    "dim_customer": partners.placeholder_customers,
    "dim_supplier": partners.placeholder_suppliers,
}
DIMENSIONS = (
    "dim_machine",
    "dim_product",
    "dim_employee",
    "dim_item",
    *FIXED_DIMENSIONS,
    *DEFAULT_DIMENSIONS,
)

# The fact table that ``load_partners`` loads for each partner role.
PARTNER_FACTS = {"customer": "fact_shipments", "supplier": "fact_supplier_movements"}

# The dimensions that each fact table joins to for its surrogate keys.
DIMENSIONS_OF = {
    "fact_sensor_readings": ("dim_machine",),
    "fact_production": ("dim_machine", "dim_product"),
    "fact_quality": ("dim_machine", "dim_product", "dim_employee"),
    "fact_maintenance": ("dim_machine", "dim_employee"),
    "fact_inventory": ("dim_item",),
}
FACTS = tuple(DIMENSIONS_OF)
MODELS = DIMENSIONS + FACTS

# These facts are partitioned by time to limit how much a load rewrites. Lake sources use ingestion time as the
# watermark, so no rows are missed; other sources use the source table's watermark column.
INCREMENTAL_FACTS = {
    "fact_production": catalog.ORDERS,
    "fact_sensor_readings": catalog.READINGS,
}


class Warehouse:
    """The warehouse models stored under one root directory. Read a model with ``warehouse["dim_date"]``.

    Every load resumes from stored state, so a build can be safely rerun, or restarted after a failure at any point.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.tables = {
            model: Table(spark, f"{root}/{model}")
            for model in (*MODELS, *PARTNER_FACTS.values())
        }
        for fact, spec in INCREMENTAL_FACTS.items():
            self.tables[fact] = open_table(spark, root, spec, fact)

    def __getitem__(self, model: str) -> DataFrame:
        return self.tables[model].read()

    def build(
        self,
        source: Source,
        models: Collection[str] = MODELS,
        full_refresh: bool = False,
    ) -> None:
        """Load the selected dimensions concurrently, then the selected facts.

        ``full_refresh`` rebuilds the incremental facts, which picks up late-arriving rows behind the watermark and
        reprices old orders. Machine surrogate keys and snapshots are always preserved.
        """
        if unknown_models := set(models) - set(MODELS):
            raise ValueError(
                f"there is no model named {', '.join(sorted(unknown_models))}"
            )
        dim_models, fact_models = (
            [model for model in group if model in models]
            for group in (DIMENSIONS, FACTS)
        )
        map_concurrently(
            self.spark, lambda model: self._load_dimension(model, source), dim_models
        )
        map_concurrently(
            self.spark,
            lambda model: self._load_fact(model, source, full_refresh),
            fact_models,
        )

    def register_views(self) -> None:
        """Register each stored model as a temporary view with the same name."""
        for model, table in self.tables.items():
            if table.exists():
                table.read().createOrReplaceTempView(model)

    def describe(self) -> DataFrame:
        """Return the row count of each model and the date key range of each fact."""
        row_count = F.count("*").alias("row_count")
        date_bounds = F.min("date_key").alias("first_date_key"), F.max(
            "date_key"
        ).alias("last_date_key")
        return union_all(
            self[model].agg(
                F.lit(model).alias("model"),
                row_count,
                *(date_bounds if model in FACTS else ()),
            )
            for model in MODELS
        )

    def merge_machines(self, machines: DataFrame) -> None:
        """Upsert machines into ``dim_machine`` (SCD Type 1), preserving existing surrogate keys."""
        table = self.tables["dim_machine"]
        table.recover()
        existing_df = table.read() if table.exists() else None
        upsert(
            table,
            with_stable_keys(
                staging.machines(machines), existing_df, "machine_id", "machine_key"
            ),
            ["machine_id"],
        )

    def merge_snapshot(self, entity: str, snapshot_df: DataFrame) -> None:
        """Append new row versions from a staged snapshot to the history, and rebuild the SCD Type 2 dimension.

        The history is append-only, so a member that is missing from a snapshot keeps its current version open.
        """
        history = Table(self.spark, f"{self.root}/snapshots/{entity}")
        natural_key = f"{entity}_id"
        history.recover()
        history.append(
            find_new_versions(snapshot_df, history.read(), natural_key, "updated_at")
            if history.exists()
            else snapshot_df
        )
        dimension = build_scd2_dimension(
            history.read(), natural_key, "updated_at", f"{entity}_key"
        )
        self.tables[f"dim_{entity}"].replace(dimension)

    def load_shifts(self, source: Source) -> None:
        """Load the shift dimension from a source that has a shifts table."""
        self.tables["dim_shift"].replace(
            calendar.dim_shift(self.spark, source.current(catalog.SHIFTS))
        )

    def load_partners(self, source: Source) -> None:
        """Load the customer and supplier dimensions, and the shipment and stock movement facts that reference them."""
        shipments, spares, movements = map(
            source.current, (catalog.SHIPMENTS, catalog.SPARE_PARTS, catalog.MOVEMENTS)
        )
        inputs = {
            "customer": (
                partners.extract_customers(shipments),
                partners.with_customer_id(shipments),
            ),
            "supplier": (
                partners.extract_suppliers(spares),
                partners.with_supplier_id(movements, spares),
            ),
        }

        def load_partner_tables(role: str) -> None:
            partners.load(
                role,
                *inputs[role],
                self.tables[f"dim_{role}"],
                self.tables[PARTNER_FACTS[role]],
            )

        map_concurrently(self.spark, load_partner_tables, PARTNER_FACTS)

    def _load_dimension(self, model: str, source: Source) -> None:
        match model:
            case "dim_machine":
                self.merge_machines(source.current(catalog.MACHINES))
            case "dim_product":
                self.merge_snapshot(
                    "product", staging.products(source.current(catalog.PRODUCTS))
                )
            case "dim_employee":
                self.merge_snapshot(
                    "employee", staging.employees(source.current(catalog.EMPLOYEES))
                )
            case "dim_item":
                items = staging.items(source.current(catalog.SPARE_PARTS))
                self.tables[model].replace(
                    items.select(F.md5("product_id").alias("product_key"), "*")
                )
            case _ if model in FIXED_DIMENSIONS:
                self.tables[model].replace(FIXED_DIMENSIONS[model](self.spark))
            case _:
                self.tables[model].recover()
                if not self.tables[model].exists():
                    self.tables[model].append(DEFAULT_DIMENSIONS[model](self.spark))

    def _load_fact(self, model: str, source: Source, full_refresh: bool) -> None:
        table = self.tables[model]
        spec = INCREMENTAL_FACTS.get(model)
        if spec is None:
            table.replace(self._fact_rows(model, source))
            return
        watermark_column = source.changed_at or spec.mark
        changes_df = source.current(spec)
        # A watermark on the partitioning timestamp comes from the latest partition. Checkpoint others to avoid a scan.
        use_checkpoint = watermark_column != spec.dated_by
        if not full_refresh and (
            watermark := (
                table.progress(watermark_column)
                if use_checkpoint
                else table.high_water_mark(watermark_column)
            )
        ):
            changes_df = (
                changes_df.filter(F.col(watermark_column) > watermark)
                if source.changed_at
                else source.current(spec, after=watermark)
            )
        with self._stage_fact(model, source, changes_df) as staged:
            new_watermark = (
                use_checkpoint
                and compute_bounds(
                    changes_df if source.changed_at else staged.rows, [watermark_column]
                )[watermark_column].greatest
            )
            if full_refresh:
                table.replace_by_staged(staged)
            else:
                upsert_staged(table, staged, spec.identity)
        if new_watermark:
            table.record_progress(watermark_column, new_watermark)

    @contextmanager
    def _stage_fact(
        self, model: str, source: Source, changes_df: DataFrame
    ) -> Iterator[StagedRows]:
        """Stage fact rows. Telemetry already in daily files avoids a shuffle if ``dim_machine`` can be broadcast."""
        table = self.tables[model]
        if (
            model == "fact_sensor_readings"
            and source.has_daily_files
            and can_broadcast(self["dim_machine"])
        ):
            fact_df = facts.sensor_readings(
                staging.readings(changes_df), F.broadcast(self["dim_machine"])
            )
            source_row_count = source.current(catalog.READINGS).count()
            with (
                scans_sized_for(self.spark, source_row_count),
                table.stage(fact_df, is_dealt=True) as staged,
            ):
                yield staged
        else:
            with table.stage(self._fact_rows(model, source, changes_df)) as staged:
                yield staged

    def _fact_rows(
        self, model: str, source: Source, changes_df: DataFrame | None = None
    ) -> DataFrame:
        """Build fact rows from ``changes_df`` for an incremental fact, or from the full source otherwise."""
        dimensions = [self[dimension] for dimension in DIMENSIONS_OF[model]]
        match model:
            case "fact_sensor_readings":
                return facts.sensor_readings(staging.readings(changes_df), *dimensions)
            case "fact_production":
                return facts.build_fact_production(
                    staging.orders(changes_df), *dimensions
                )
            case "fact_quality":
                inspections = staging.inspections(source.current(catalog.INSPECTIONS))
                orders = staging.orders(source.current(catalog.ORDERS))
                return facts.quality(
                    staging.with_product(inspections, orders), *dimensions
                )
            case "fact_maintenance":
                work_orders = staging.work_orders(source.current(catalog.WORK_ORDERS))
                work_orders_with_cost = staging.with_parts_cost(
                    work_orders, source.current(catalog.MOVEMENTS)
                )
                return facts.build_fact_maintenance(work_orders_with_cost, *dimensions)
            case "fact_inventory":
                return facts.build_fact_inventory(
                    staging.stage_movements(source.current(catalog.MOVEMENTS)),
                    *dimensions,
                )
