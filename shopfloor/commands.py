"""Production pipeline commands that operate on persistent storage."""

from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from shopfloor.clock import AS_OF, to_utc_date
from shopfloor.kpis.selection import NO_FILTERS, Selection
from shopfloor.ml import joint_baseline
from shopfloor.ml.features import HORIZON_DAYS
from shopfloor.ml.prediction_log import FailureForecasts
from shopfloor.plans import imports
from shopfloor.plans.bronze import IGNORE_LATE_DATA, LateDataPolicy
from shopfloor.plans.inbox import reconcile_row_counts, load_inbox_to_warehouse
from shopfloor.plans.lake import LAYERS, Lake, open_source, run_etl
from shopfloor.plans.scorecard import Scorecard
from shopfloor.reports.publish import check_headline_ranges, publish_reports
from shopfloor.sources import catalog
from shopfloor.sources.database import Database
from shopfloor.sources.extracts import Extracts
from shopfloor.sources.tables import Table
from shopfloor.streaming import feeds
from shopfloor.streaming.app import STREAMS_REQUIRING_MACHINES, STREAMS, Streams
from shopfloor.validation.quarantine import QuarantineStore
from shopfloor.warehouse.build import MODELS, Warehouse
from shopfloor.warehouse.integrity import check_warehouse


def etl(
    spark: SparkSession,
    source: str,
    lake: str,
    *,
    layers: tuple[str, ...] = LAYERS,
    tables: tuple[str, ...] = tuple(spec.name for spec in catalog.STANDARD_TABLES),
    full_refresh: bool = False,
    strict: bool = False,
    late_data: LateDataPolicy = IGNORE_LATE_DATA,
) -> None:
    """Load the data lake from a directory of extracts or a JDBC URL."""
    data_source = (
        Database(spark, source)
        if source.startswith("jdbc:")
        else Extracts(spark, source)
    )
    specs = [catalog.TABLES_BY_NAME[name] for name in tables]
    run_etl(
        data_source, Lake(spark, lake), layers, specs, full_refresh, strict, late_data
    )


def build_warehouse(
    spark: SparkSession,
    lake: str,
    warehouse: str,
    *,
    models: tuple[str, ...] = MODELS,
    full_refresh: bool = False,
    with_partners: bool = False,
    with_shifts: bool = False,
) -> None:
    """Load the star schema from silver, optionally with partners and shifts (requires their tables in the lake)."""
    star_schema = Warehouse(spark, warehouse)
    source = Lake(spark, lake)
    if with_partners:
        star_schema.load_partners(source)
    if with_shifts:
        star_schema.load_shifts(source)
    star_schema.build(source, models, full_refresh)


def carry_inbox(
    spark: SparkSession, inbox: str, lake: str, warehouse: str
) -> DataFrame:
    """Load new work orders, inspections and telemetry from the inbox into fact tables and reconcile row counts."""
    stores = Lake(spark, lake), Warehouse(spark, warehouse)
    load_inbox_to_warehouse(inbox, *stores)
    return reconcile_row_counts(*stores)


def scorecard(
    spark: SparkSession, lake: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Refresh the daily machine scorecard from silver and return the rows for the selected dates and machine."""
    daily_scorecard = Scorecard(Lake(spark, lake))
    daily_scorecard.refresh()
    return daily_scorecard.read(selection)


def train_failure_model(
    spark: SparkSession,
    source: str,
    models: str,
    *,
    horizon_days: int = HORIZON_DAYS,
    as_of: datetime = AS_OF,
) -> None:
    """Train and save a new failure model version for a horizon, using lake or extract data as of a timestamp."""
    FailureForecasts(spark, models).train(
        open_source(spark, source), [horizon_days], as_of
    )


def predict_failures(
    spark: SparkSession,
    source: str,
    models: str,
    *,
    horizon_days: int = HORIZON_DAYS,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Log the saved model's predictions, backfill known outcomes, and report performance per model version."""
    forecasts = FailureForecasts(spark, models)
    data_source = open_source(spark, source)
    forecasts.score(data_source, [horizon_days], as_of)
    forecasts.fill_outcomes(data_source, as_of)
    return forecasts.report()


def joint_anomalies(
    spark: SparkSession,
    source: str,
    baselines: str,
    *,
    as_of: datetime = AS_OF,
    lookback_hours: float = 24.0,
) -> DataFrame:
    """Score telemetry in the lookback window against the joint baselines saved by cross_sensor_anomalies."""
    readings = open_source(spark, source).raw(catalog.READINGS)
    return joint_baseline.score_recent(
        readings, Table(spark, baselines).read(), as_of, lookback_hours
    )


def verify_warehouse(spark: SparkSession, warehouse: str) -> DataFrame:
    """Validate keys, referential integrity and accepted values in an existing star schema."""
    return check_warehouse(Warehouse(spark, warehouse)).orderBy(
        "passed", "model", "column_name"
    )


def publish(
    spark: SparkSession,
    warehouse: str,
    *,
    as_of: datetime = AS_OF,
    sql: str | None = None,
) -> DataFrame | None:
    """Refresh the warehouse reports and optionally run a SQL query against the reports and warehouse models."""
    star_schema = Warehouse(spark, warehouse)
    check_headline_ranges(
        publish_reports(star_schema, f"{warehouse}/reports", to_utc_date(as_of))
    )
    star_schema.register_views()
    return spark.sql(sql) if sql else None


def import_files(
    spark: SparkSession,
    kind: Literal["work_orders", "roster", "inspections"],
    path: str,
    lake: str,
    *,
    as_of: datetime = AS_OF,
) -> None:
    """Import external CSV or JSON files into the lake, quarantining invalid rows."""
    if kind == "work_orders":
        machines = Lake(spark, lake).current(catalog.MACHINES)
        imports.import_work_orders(
            spark, path, machines, QuarantineStore(spark, lake, catalog.WORK_ORDERS)
        )
    elif kind == "roster":
        imports.import_roster(
            spark,
            path,
            to_utc_date(as_of),
            QuarantineStore(spark, lake, catalog.EMPLOYEES),
        )
    else:
        imports.import_inspections(
            spark, path, QuarantineStore(spark, lake, catalog.INSPECTIONS)
        )


def stream(
    spark: SparkSession,
    name: Literal[STREAMS],
    inbox: str,
    lake: str,
    *,
    every_seconds: float | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Stream files from the inbox until all available data is processed, or indefinitely on a trigger interval."""
    streams = Streams(spark, inbox, f"{lake}/streams", max_batch_bytes)
    stream_args = (
        [Lake(spark, lake).current(catalog.MACHINES)]
        if name in STREAMS_REQUIRING_MACHINES
        else []
    )
    feeds.run(
        getattr(streams, name)(*stream_args),
        timedelta(seconds=every_seconds) if every_seconds else None,
    )


COMMANDS = (
    etl,
    build_warehouse,
    verify_warehouse,
    publish,
    carry_inbox,
    scorecard,
    import_files,
    stream,
    train_failure_model,
    predict_failures,
    joint_anomalies,
)
