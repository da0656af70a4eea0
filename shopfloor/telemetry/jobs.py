"""Telemetry jobs that read from an extract directory or a data lake. Output tables are written under ``target``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.clock import AS_OF
from shopfloor.functions.dates import Grain
from shopfloor.kpis.selection import NO_FILTERS, Selection
from shopfloor.operators.frames import decimals_as_doubles
from shopfloor.operators.paging import PAGE_SIZE, Page
from shopfloor.plans.lake import open_source
from shopfloor.sources.catalog import (
    DEFECT_TYPES,
    INSPECTIONS,
    MACHINES,
    ORDERS,
    READINGS,
    SHIPMENTS,
    STOPS,
)
from shopfloor.sources.folders import output_folder
from shopfloor.sources.tables import MonthlyTable, open_table
from shopfloor.telemetry import alarms, orders, precursors, readings, retention


def sensor_latest(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the latest reading for each machine and sensor type."""
    filtered_readings = selection.apply(
        open_source(spark, data_dir).raw(READINGS), "reading_timestamp"
    )
    return decimals_as_doubles(readings.get_latest_readings(filtered_readings))


def sensor_hourly_summary(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write hourly aggregates per sensor so that dashboards do not have to scan raw readings."""
    table = MonthlyTable(
        spark, f"{output_folder(spark, target)}/sensor_hourly_summary", "hour_start"
    )
    return table.replace(
        readings.hourly_summary(open_source(spark, data_dir).raw(READINGS))
    )


def sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five minutes between a sensor's consecutive readings."""
    return readings.detect_outages(open_source(spark, data_dir).raw(READINGS))


def sensor_percentile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's observed operating range, for reviewing its normal range and alarm thresholds."""
    return readings.compute_operating_bands(open_source(spark, data_dir).raw(READINGS))


def sensor_spec_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with machine attributes and a within-spec flag."""
    source = open_source(spark, data_dir)
    return decimals_as_doubles(
        readings.enrich_readings(source.raw(READINGS), source.current(MACHINES))
    )


def sustained_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained breaches of the temperature, vibration, pressure and power alarm thresholds."""
    source = open_source(spark, data_dir)
    return decimals_as_doubles(
        alarms.sustained_breaches(source.raw(READINGS), source.current(MACHINES))
    )


def alert_before_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sensor alert before each unplanned stop, with its lead time."""
    source = open_source(spark, data_dir)
    return alarms.alerts_before_stops(source.raw(STOPS), source.raw(READINGS))


def bearing_wear_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine-days that suggest bearing wear: vibration up over 15% and temperature up, week over week."""
    return precursors.bearing_wear(open_source(spark, data_dir).raw(READINGS))


def coolant_pump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine-days that suggest coolant pump wear: flow down over 10% and temperature up, week over week."""
    return precursors.coolant_pump_wear(open_source(spark, data_dir).raw(READINGS))


def hydraulic_seal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine-days that suggest a seal leak: pressure standard deviation more than doubled week over week."""
    return precursors.detect_seal_wear(open_source(spark, data_dir).raw(READINGS))


def tool_wear_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find machine-hours that suggest imminent tool failure: a cutting force spike with increased vibration."""
    return precursors.detect_tool_wear(open_source(spark, data_dir).raw(READINGS))


def order_sensor_profile(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize the process conditions during each order, for root cause analysis of defective batches."""
    source = open_source(spark, data_dir)
    return decimals_as_doubles(
        orders.build_sensor_profiles(
            source.current(ORDERS), source.raw(READINGS), as_of
        )
    )


def sensor_defect_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sensor readings with the defect rate for each machine type."""
    source = open_source(spark, data_dir)
    inspections = source.current(INSPECTIONS)
    machines = source.current(MACHINES)
    return orders.compute_defect_correlations(
        source.current(ORDERS), source.raw(READINGS), inspections, machines
    )


def shipment_quality_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each shipment to its order, inspections and vibration alarms to find suspect lots sent to customers."""
    source = open_source(spark, data_dir)
    tables = map(source.current, (SHIPMENTS, ORDERS, INSPECTIONS, DEFECT_TYPES))
    return orders.trace_shipments(*tables, source.raw(READINGS))


def order_energy(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = NO_FILTERS,
    by: tuple[str, ...] = ("order_id", "machine_id"),
    price: float = orders.PRICE_PER_KWH,
) -> DataFrame:
    """Compute energy usage per order. Where orders overlap, usage is allocated to the one that started last."""
    source = open_source(spark, data_dir)
    return decimals_as_doubles(
        orders.aggregate_order_energy(
            source.current(ORDERS), source.raw(READINGS), by, price, selection
        )
    )


def idle_energy_share(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = NO_FILTERS,
    grain: Grain = "day",
) -> DataFrame:
    """Compute the share of each machine's energy consumed while idle, per period (daily by default)."""
    source = open_source(spark, data_dir)
    filtered_readings = selection.apply(source.raw(READINGS), "reading_timestamp")
    return decimals_as_doubles(
        orders.compute_idle_energy(source.current(ORDERS), filtered_readings, grain)
    )


def sensor_history_page(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    sensor_type: str = "vibration",
    machine_id: str | None = None,
    start: datetime = datetime(2026, 1, 15, tzinfo=UTC),
    end: datetime = datetime(2026, 2, 15, tzinfo=UTC),
    page: int = 3,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write readings partitioned by month and return a page of one sensor type's history, using partition pruning."""
    requested_page = Page(page, page_size)
    table = open_table(spark, f"{output_folder(spark, target)}/history", READINGS)
    table.replace(open_source(spark, data_dir).current(READINGS))
    history = table.read_period(start, end).filter(F.col("sensor_type") == sensor_type)
    if machine_id is not None:
        history = history.filter(F.col("machine_id") == machine_id)
    projected = history.select("reading_id", "machine_id", "reading_timestamp", "value")
    return decimals_as_doubles(
        requested_page.newest_first(projected, ["reading_timestamp", "reading_id"])
    )


def sensor_retention_archive(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Load readings into a new live table, archive partitions older than 90 days, and count the rows in both tables."""
    output_dir = output_folder(spark)
    live = MonthlyTable(spark, f"{output_dir}/live", READINGS.dated_by, READINGS.schema)
    archive = MonthlyTable(
        spark, f"{output_dir}/archive", READINGS.dated_by, READINGS.schema
    )
    live.append(open_source(spark, data_dir).raw(READINGS))
    retention.archive_expired(live, archive, as_of)
    return retention.count_rows_per_month(live, archive)
