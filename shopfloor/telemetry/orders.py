"""Join readings to the orders running on each machine to analyze process conditions, energy usage and defects."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import (
    correlation,
    mean_from_millionths,
    millionths,
    safe_divide,
    sum_or_zero,
)
from shopfloor.functions.business import is_complete
from shopfloor.functions.columns import ColumnOrName, alias_columns
from shopfloor.functions.dates import Grain, period_start, utc_date
from shopfloor.functions.measures import max_measure, min_measure, row_count, total
from shopfloor.kpis.selection import NO_FILTERS, Selection
from shopfloor.operators.frames import compute_bounds
from shopfloor.operators.intervals import Intervals
from shopfloor.operators.lookup import lookup
from shopfloor.sources.folders import materialize
from shopfloor.telemetry.alarms import MAX_VIBRATION
from shopfloor.telemetry.readings import get_trusted_readings

PRICE_PER_KWH = 0.12


def get_sensor_stats_per_order(
    orders: DataFrame, readings: DataFrame, sensor_types: Collection[str] | None = None
) -> DataFrame:
    """Aggregate trusted readings per order and sensor type. Where orders overlap, a reading counts toward each."""
    measures = {
        "reading_count": row_count(),
        "flagged_count": row_count("is_anomaly_flagged"),
        "min_value": min_measure("value"),
        "millionths": total(millionths("value")),
        "max_value": max_measure("value"),
    }
    measurements = get_trusted_readings(readings, sensor_types)
    summary = _build_run_intervals(orders, readings).summarize(
        measurements, "reading_timestamp", measures, by=["sensor_type"]
    )
    mean = mean_from_millionths("millionths", "reading_count").alias("mean_value")
    return summary.select(
        "order_id",
        "sensor_type",
        "reading_count",
        "flagged_count",
        "min_value",
        mean,
        "max_value",
    )


def build_sensor_profiles(
    orders: DataFrame, readings: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute sensor statistics for each started order. Orders with no end time are treated as running until ``as_of``."""
    return get_sensor_stats_per_order(
        orders.withColumn("actual_end", F.coalesce("actual_end", F.lit(as_of))),
        readings,
    )


def compute_defect_correlations(
    orders: DataFrame, readings: DataFrame, inspections: DataFrame, machines: DataFrame
) -> DataFrame:
    """Correlate the mean readings of completed orders with their defect rates, per machine type and sensor type."""
    defect_rates = (
        inspections.filter(F.col("sample_size") > 0)
        .groupBy("order_id")
        .agg(
            safe_divide(F.sum("defects_found"), F.sum("sample_size")).alias(
                "defect_rate"
            )
        )
    )
    completed_orders = orders.filter(is_complete())
    return (
        get_sensor_stats_per_order(completed_orders, readings)
        .join(completed_orders.join(defect_rates, "order_id"), "order_id")
        .transform(
            lookup,
            machines.select("machine_id", "machine_type_code"),
            "machine_id",
            "inner",
        )
        .groupBy("machine_type_code", "sensor_type")
        .agg(
            F.count("*").alias("order_count"),
            F.avg("defect_rate").alias("mean_defect_rate"),
            correlation("mean_value", "defect_rate").alias("correlation"),
        )
    )


def aggregate_order_energy(
    orders: DataFrame,
    readings: DataFrame,
    by: Sequence[ColumnOrName] = ("order_id", "machine_id"),
    price: float = PRICE_PER_KWH,
    selection: Selection = NO_FILTERS,
) -> DataFrame:
    """Compute total energy, and energy and cost per good unit, for each group of ended orders, without double counting.

    ``selection`` filters orders by end time. Readings allocated to excluded orders are not reassigned.
    """
    selected_orders = selection.apply(
        orders.filter(F.col("actual_end") > F.col("actual_start")), "actual_end"
    )
    if selection != NO_FILTERS:
        bounds = compute_bounds(selected_orders, ["actual_start", "actual_end"])
        in_time_range = F.col("reading_timestamp").between(
            bounds["actual_start"].least, bounds["actual_end"].greatest
        )
        readings = Selection(machine_id=selection.machine_id).apply(
            readings.filter(in_time_range), "reading_timestamp"
        )
    energy_per_order = (
        _allocate_energy_to_orders(orders, readings)
        .groupBy("order_id")
        .agg(F.sum("reading_count").alias("reading_count"), F.sum("kwh").alias("kwh"))
    )
    metered_units = F.sum(F.when(F.col("kwh").isNotNull(), F.col("good_units")))
    kwh_per_unit = F.when(metered_units > 0, safe_divide(F.sum("kwh"), metered_units))
    measures = {
        "reading_count": sum_or_zero("reading_count"),
        "energy_kwh": F.sum("kwh"),
        "kwh_per_good_unit": kwh_per_unit,
        "cost_per_good_unit": kwh_per_unit * price,
    }
    return (
        selected_orders.join(energy_per_order, "order_id", "left")
        .groupBy(*by)
        .agg(*alias_columns(measures))
    )


def compute_idle_energy(
    orders: DataFrame, readings: DataFrame, grain: Grain = "day"
) -> DataFrame:
    """Compute total and idle (no order running) energy per machine and period, keyed by the period's start date."""
    idle_kwh = sum_or_zero(F.when(F.col("order_id").isNull(), F.col("kwh")))
    return (
        _allocate_energy_to_orders(orders, readings)
        .groupBy(
            "machine_id", period_start(utc_date("day"), grain).alias("reading_date")
        )
        .agg(
            F.sum("kwh").alias("total_kwh"),
            idle_kwh.alias("idle_kwh"),
            safe_divide(idle_kwh, F.sum("kwh")).alias("idle_share"),
        )
    )


def trace_shipments(
    shipments: DataFrame,
    orders: DataFrame,
    inspections: DataFrame,
    defect_types: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Enrich non-cancelled shipments with the machine, operator, shift and quality findings of their lot.

    Excess vibration during the order puts the lot on hold from ``hold_at``. A later passed inspection releases the
    hold; ``hold_open`` is true if the hold was not released before shipping.
    """
    breaches = get_trusted_readings(readings, ["vibration"]).filter(
        F.col("value") > F.lit(MAX_VIBRATION)
    )
    hold_measures = {"hold_at": max_measure("reading_timestamp")}
    holds = materialize(
        _build_run_intervals(orders, readings).summarize(
            breaches, "reading_timestamp", hold_measures
        )
    )
    escape_risks = defect_types.select("defect_type_code", "is_customer_escape_risk")
    releases_hold = (F.col("pass_fail") == "P") & (
        F.col("inspection_timestamp") > F.col("hold_at")
    )
    count_exprs = {
        "inspections": F.count("*"),
        "failed_inspections": F.count_if(F.col("pass_fail") == "F"),
        "escape_defects": F.sum(
            F.when(F.col("is_customer_escape_risk"), F.col("defects_found"))
        ),
    }
    findings = (
        lookup(lookup(inspections, escape_risks, "defect_type_code"), holds, "order_id")
        .groupBy("order_id")
        .agg(
            *alias_columns(count_exprs),
            F.min(F.when(releases_hold, F.col("inspection_timestamp"))).alias(
                "lifted_at"
            )
        )
    )
    trace_cols = ["is_traced", "machine_id", "operator_id", "shift_code"]
    traced_orders = orders.withColumn("is_traced", F.lit(True)).select(
        "order_id", *trace_cols
    )
    lots = (
        traced_orders.join(findings, "order_id", "left")
        .join(holds, "order_id", "left")
        .fillna(0, list(count_exprs))
    )
    is_hold_open = F.col("hold_at").isNotNull() & ~(
        F.col("lifted_at") < F.col("shipped_at")
    ).eqNullSafe(True)
    return (
        lookup(shipments.filter(F.col("status") != "Cancelled"), lots, "order_id")
        .withColumn("hold_open", F.when(F.col("is_traced"), is_hold_open))
        .fillna({"is_traced": False})
        .select(
            "shipment_id",
            "customer_id",
            "order_id",
            *trace_cols,
            *count_exprs,
            "hold_at",
            "hold_open"
        )
    )


def _build_run_intervals(orders: DataFrame, readings: DataFrame) -> Intervals:
    time_range = compute_bounds(readings, ["reading_timestamp"])["reading_timestamp"]
    return Intervals(
        orders,
        "machine_id",
        "order_id",
        "actual_start",
        "actual_end",
        time_range,
        block_starts="hour_start",
    )


def _allocate_energy_to_orders(orders: DataFrame, readings: DataFrame) -> DataFrame:
    """Allocate power readings to orders. Each reading is the energy consumed since the previous one, in kWh."""
    measures = {"reading_count": row_count(), "kwh": total("value")}
    return _build_run_intervals(orders, readings).allocate(
        get_trusted_readings(readings, ["power"]), "reading_timestamp", measures
    )
