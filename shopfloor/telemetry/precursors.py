"""Detect sensor trends that tend to precede specific machine failures."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import (
    exact_mean,
    safe_divide,
    sample_stddev,
    remove_float_noise,
)
from shopfloor.functions.columns import alias_columns
from shopfloor.functions.dates import DAY, HOUR, floor_time, to_micros, utc_date
from shopfloor.telemetry.readings import get_trusted_readings, value_for_sensor_type

LOOKBACK_DAYS = 7

# Alert thresholds, as fractional changes from the previous week.
BEARING_VIBRATION_RISE = 0.15
PUMP_FLOW_DROP = 0.10
SEAL_SCATTER_RISE = 1.0
TOOL_FORCE_RISE = 0.25
TOOL_VIBRATION_RISE = 0.10


def bearing_wear(
    readings: DataFrame, limit: float = BEARING_VIBRATION_RISE
) -> DataFrame:
    """Return machine-days with vibration up by more than ``limit`` and temperature up, week over week."""
    means = {
        sensor: exact_mean(value_for_sensor_type(sensor))
        for sensor in ("vibration", "temperature")
    }
    changes = _get_week_over_week_stats(
        get_trusted_readings(readings, means), means
    ).select(
        "machine_id",
        "alert_date",
        _relative_change("vibration").alias("vibration_increase"),
        _change("temperature").alias("temperature_rise"),
    )
    return changes.filter(
        (remove_float_noise("vibration_increase") > limit)
        & (F.col("temperature_rise") > 0)
    )


def coolant_pump_wear(readings: DataFrame, limit: float = PUMP_FLOW_DROP) -> DataFrame:
    """Return machine-days with coolant flow down by more than ``limit`` and temperature up, week over week."""
    means = {
        sensor: exact_mean(value_for_sensor_type(sensor))
        for sensor in ("coolant_flow", "temperature")
    }
    changes = _get_week_over_week_stats(
        get_trusted_readings(readings, means), means
    ).select(
        "machine_id",
        "alert_date",
        (-_relative_change("coolant_flow")).alias("flow_decrease"),
        _change("temperature").alias("temperature_rise"),
    )
    return changes.filter(
        (remove_float_noise("flow_decrease") > limit) & (F.col("temperature_rise") > 0)
    )


def detect_seal_wear(
    readings: DataFrame, limit: float = SEAL_SCATTER_RISE
) -> DataFrame:
    """Return machine-days with pressure stddev up by more than ``limit`` week over week. Large deviations weigh most."""
    changes = _get_week_over_week_stats(
        get_trusted_readings(readings, ["pressure"]),
        {"pressure_stddev": sample_stddev("value")},
    ).select(
        "machine_id",
        "alert_date",
        "pressure_stddev",
        _relative_change("pressure_stddev").alias("scatter_increase"),
    )
    return changes.filter(remove_float_noise("scatter_increase") > limit)


def detect_tool_wear(
    readings: DataFrame,
    force_limit: float = TOOL_FORCE_RISE,
    vibration_limit: float = TOOL_VIBRATION_RISE,
) -> DataFrame:
    """Return machine-hours in which peak cutting force and mean vibration both spike above their baselines.

    A tool fails within a shift, so each hour is compared with the rolling mean of the preceding week's hourly values.
    """
    peak_force = F.max(value_for_sensor_type("cutting_force")).cast("double")
    metrics = {
        "force": peak_force,
        "vibration": exact_mean(value_for_sensor_type("vibration")),
    }
    hourly = (
        get_trusted_readings(readings, ["cutting_force", "vibration"])
        .groupBy(
            "machine_id", floor_time("reading_timestamp", HOUR).alias("hour_start")
        )
        .agg(*alias_columns(metrics))
    )
    machine_window = Window.partitionBy("machine_id").orderBy(
        F.unix_micros("hour_start")
    )
    lookback_window = machine_window.rangeBetween(-to_micros(LOOKBACK_DAYS * DAY), -1)
    changes = hourly.withColumns(
        {f"{name}_before": F.avg(name).over(lookback_window) for name in metrics}
    ).select(
        "machine_id",
        "hour_start",
        *(_relative_change(name).alias(f"{name}_increase") for name in metrics),
    )
    return changes.filter(
        (remove_float_noise("force_increase") > force_limit)
        & (remove_float_noise("vibration_increase") > vibration_limit)
    )


def _get_week_over_week_stats(
    readings: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute daily metrics per machine, along with their values exactly one week earlier (null if missing)."""
    daily = readings.groupBy(
        "machine_id", utc_date("reading_timestamp").alias("alert_date")
    ).agg(*alias_columns(metrics))
    lag_window = (
        Window.partitionBy("machine_id")
        .orderBy(F.unix_date("alert_date"))
        .rangeBetween(-LOOKBACK_DAYS, -LOOKBACK_DAYS)
    )
    return daily.withColumns(
        {f"{name}_before": F.max(name).over(lag_window) for name in metrics}
    )


def _change(name: str) -> Column:
    return F.col(name) - F.col(f"{name}_before")


def _relative_change(name: str) -> Column:
    return F.when(F.col(f"{name}_before") > 0, safe_divide(name, f"{name}_before") - 1)
