"""Detect alarm threshold breaches and match sensor alerts to unplanned stops."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.columns import map_values
from shopfloor.functions.dates import HOUR, MINUTE, SECOND, elapsed_time
from shopfloor.functions.measures import max_measure, min_measure, row_count
from shopfloor.operators.asof import asof_join
from shopfloor.operators.lookup import broadcast_if_small, lookup
from shopfloor.operators.series import find_runs
from shopfloor.telemetry.readings import (
    MAX_READING_GAP,
    SENSOR_KEY,
    get_trusted_readings,
)

# Temperature and vibration thresholds are absolute; the others are fractions of the machine's setpoint and rated power.
MAX_TEMPERATURE = Decimal(80)
MAX_VIBRATION = Decimal("7.1")
MAX_PRESSURE_DEVIATION = Decimal("0.15")
MAX_POWER = Decimal("1.2")

SENSORS_WITH_LIMITS = ("temperature", "vibration", "pressure", "power")

# Brief excursions are normal for these sensors, so a breach must outlast the grace period to raise an alarm.
GRACE_PERIODS = {"pressure": timedelta(seconds=60), "power": timedelta(seconds=30)}


def sustained_breaches(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the threshold breaches that last long enough to raise an alarm."""
    return find_breach_runs(readings, machines).filter(is_sustained())


def is_sustained() -> Column:
    grace_seconds = map_values(
        "sensor_type",
        {sensor: period.total_seconds() for sensor, period in GRACE_PERIODS.items()},
    )
    return grace_seconds.isNull() | (F.col("duration_seconds") > grace_seconds)


def find_breach_runs(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Find runs of consecutive readings that breach a threshold. A threshold with a null baseline is never breached."""
    value = F.col("value")
    setpoint = F.col("pressure_setpoint")
    breach_conditions = {
        "temperature": value > F.lit(MAX_TEMPERATURE),
        "vibration": value > F.lit(MAX_VIBRATION),
        "pressure": F.abs(value - setpoint) > setpoint * F.lit(MAX_PRESSURE_DEVIATION),
        "power": value > F.col("rated_power") * F.lit(MAX_POWER),
    }
    baselines = broadcast_if_small(
        machines.select("machine_id", "pressure_setpoint", "rated_power")
    )
    enriched = lookup(
        get_trusted_readings(readings, SENSORS_WITH_LIMITS), baselines, "machine_id"
    )
    measures = {
        "reading_count": row_count(),
        "min_value": min_measure(value),
        "max_value": max_measure(value),
    }
    is_breach = map_values("sensor_type", breach_conditions)
    runs = find_runs(
        enriched,
        SENSOR_KEY,
        "reading_timestamp",
        is_breach,
        MAX_READING_GAP,
        measures,
        block="hour_start",
    )
    duration = elapsed_time("run_start", "run_end", SECOND)
    return runs.select(
        *SENSOR_KEY,
        "run_start",
        "run_end",
        duration.alias("duration_seconds"),
        *measures
    )


def alerts_before_stops(stops: DataFrame, readings: DataFrame) -> DataFrame:
    """As-of join each unplanned stop to its machine's latest flagged reading and compute the alert lead time."""
    unplanned_stops = (
        stops.filter(~F.col("is_planned"))
        .select("event_id", "machine_id", "downtime_start")
        .distinct()
    )
    alerts = readings.filter("is_anomaly_flagged").select(
        "machine_id",
        "reading_id",
        "sensor_type",
        F.col("reading_timestamp").alias("alert_timestamp"),
    )
    stops_with_alerts = asof_join(
        unplanned_stops,
        alerts,
        ["machine_id"],
        "downtime_start",
        "alert_timestamp",
        prefer=["alert_timestamp", "reading_id"],
        block=HOUR,
    )
    return stops_with_alerts.withColumn(
        "lead_minutes", elapsed_time("alert_timestamp", "downtime_start", MINUTE)
    )
