"""Daily machine and sensor features. Readings are aggregated by day before any window function is applied."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import (
    exact_mean,
    mean_from_millionths,
    millionths,
    safe_divide,
)
from shopfloor.functions.business import is_failure, is_planned_work
from shopfloor.functions.dates import utc_date
from shopfloor.operators.frames import union_all
from shopfloor.telemetry.readings import SENSOR_KEY, get_trusted_readings

WINDOW_DAYS = (7, 14, 30)
HORIZON_DAYS = 7


def trailing_window(window: WindowSpec, days: int) -> WindowSpec:
    """Limit a window ordered by day number to the last ``days`` calendar days, including the current row's day."""
    return window.rangeBetween(1 - days, 0)


def sensor_features(readings: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Compute rolling statistics and machine maintenance history for each sensor and day with readings.

    Means and variance weight each reading equally; the slope weights each day equally. No feature uses data from
    after the row's date.
    """
    daily_stats = (
        get_trusted_readings(readings)
        .groupBy(*SENSOR_KEY, utc_date("reading_timestamp").alias("feature_date"))
        .agg(
            F.count("*").alias("readings"),
            F.sum(millionths("value")).alias("millionths"),
            F.var_pop("value").alias("variance"),
            exact_mean("value").alias("mean"),
        )
        .transform(with_maintenance_history, work_orders, "feature_date")
        .withColumn("day_no", F.unix_date("feature_date"))
    )
    window = Window.partitionBy(*SENSOR_KEY).orderBy("day_no")
    window_7d = trailing_window(window, 7)
    rolling_means = {
        days: mean_from_millionths(
            *(
                F.sum(name).over(trailing_window(window, days))
                for name in ("millionths", "readings")
            )
        )
        for days in WINDOW_DAYS
    }
    return daily_stats.withColumn(
        "drift", F.col("mean") - F.first("mean").over(window)
    ).select(
        *SENSOR_KEY,
        "feature_date",
        F.col("mean").alias("mean_1d"),
        *(mean.alias(f"mean_{days}d") for days, mean in rolling_means.items()),
        _pooled_variance(window_7d).alias("variance_7d"),
        F.max("mean").over(window.rangeBetween(-1, -1)).alias("lag_1d"),
        safe_divide(rolling_means[7], rolling_means[30]).alias("ratio_7d_30d"),
        F.regr_slope("mean", "day_no").over(window_7d).alias("slope_7d"),
        "days_since_pm",
        "failures_30d",
    )


def with_maintenance_history(
    machine_days: DataFrame, work_orders: DataFrame, day: str
) -> DataFrame:
    """Add days since the last PM ended, days since the last failure started, and the 30-day failure count."""
    cumulative_window = _machine_day_window().rangeBetween(Window.unboundedPreceding, 0)

    def days_since(event_col: str) -> Column:
        return F.col("_day_no") - F.max(
            F.when(F.col(event_col) > 0, F.col("_day_no"))
        ).over(cumulative_window)

    features = {
        "days_since_pm": days_since("_pms"),
        "days_since_failure": days_since("_failures"),
        "failures_30d": _count_failures(trailing_window(_machine_day_window(), 30)),
    }
    return _with_maintenance_features(machine_days, work_orders, day, features)


def with_failure_label(
    machine_days: DataFrame,
    work_orders: DataFrame,
    day: str,
    label_col: str,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Add a boolean label for whether the machine fails in the ``horizon_days`` days after the row's date."""
    has_failure = (
        _count_failures(_machine_day_window().rangeBetween(1, horizon_days)) > 0
    )
    return _with_maintenance_features(
        machine_days, work_orders, day, {label_col: has_failure}
    )


def _machine_day_window() -> WindowSpec:
    return Window.partitionBy("machine_id").orderBy("_day_no")


def _count_failures(window: WindowSpec) -> Column:
    return F.coalesce(F.sum("_failures").over(window), F.lit(0))


def _with_maintenance_features(
    df: DataFrame, work_orders: DataFrame, day: str, features: Mapping[str, Column]
) -> DataFrame:
    """Add window features evaluated over the union of ``df`` and the PM and failure counts per machine-day."""
    event_time = F.when(is_planned_work(), F.col("downtime_end")).when(
        is_failure(), F.col("downtime_start")
    )
    event_counts = (
        work_orders.filter(event_time.isNotNull())
        .groupBy("machine_id", utc_date(event_time).alias(day))
        .agg(
            F.count_if(is_planned_work()).alias("_pms"),
            F.count_if(is_failure()).alias("_failures"),
        )
    )
    timeline = union_all([df, event_counts]).withColumn("_day_no", F.unix_date(day))
    return (
        timeline.withColumns(dict(features))
        .filter(F.col("_pms").isNull())
        .select(*df.columns, *features)
    )


def _pooled_variance(window: WindowSpec) -> Column:
    """Compute the sample variance of all readings in a window from within-day and between-day sums of squares.

    Daily means are centered on the sensor's first daily mean (``drift``) to limit floating-point cancellation.
    """
    daily_count = F.col("readings")
    drift = F.col("drift")
    total_count = F.sum(daily_count).over(window)
    ss_within = F.sum(daily_count * F.col("variance")).over(window)
    ss_between = (
        F.sum(daily_count * drift * drift).over(window)
        - F.sum(daily_count * drift).over(window) ** 2 / total_count
    )
    means_differ = F.min(drift).over(window) < F.max(drift).over(window)
    return safe_divide(
        ss_within + F.when(means_differ, ss_between).otherwise(0.0), total_count - 1
    )
