"""Multivariate anomaly detection: flag unusual combinations of sensor values, even if each looks normal on its own.

A machine's baseline is the mean and covariance of its sensors, and observations are scored by Mahalanobis distance
from it. The correlation matrix is factorized once per machine with column expressions, which keeps scoring cheap.
"""

import operator
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import reduce
from itertools import combinations
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import safe_divide, sample_stddev
from shopfloor.ml.anomaly import MONITORED_SENSORS
from shopfloor.operators.lookup import broadcast_if_small, lookup
from shopfloor.telemetry.readings import get_trusted_readings, value_for_sensor_type

# The 99th percentile of the chi-squared distribution, for one to four sensors.
SQUARED_LIMITS = (6.635, 9.210, 11.345, 13.277)

# A correlation matrix with a smaller determinant is near-singular, meaning that sensors are collinear.
MIN_DETERMINANT = 1e-6


def moments(readings: DataFrame) -> DataFrame:
    """Pivot monitored sensors into one row per machine and timestamp. Also grouping by hour avoids a shuffle."""
    sensor_cols = (
        F.max(value_for_sensor_type(sensor)).cast("double").alias(sensor)
        for sensor in MONITORED_SENSORS
    )
    grouped = get_trusted_readings(readings, MONITORED_SENSORS).groupBy(
        "machine_id", "hour_start", "reading_timestamp"
    )
    return grouped.agg(*sensor_cols).drop("hour_start")


def fit(train_df: DataFrame) -> DataFrame:
    """Fit each machine's baseline from the ``moments`` rows that have a value for all of its sensors.

    A sensor the machine lacks is treated as uncorrelated and fixed at its mean, so it does not affect the distance.
    """
    sensor_flags = train_df.groupBy("machine_id").agg(
        *((F.count(sensor) > 0).alias(f"has_{sensor}") for sensor in MONITORED_SENSORS)
    )
    statistics = (
        lookup(train_df, broadcast_if_small(sensor_flags), "machine_id")
        .filter(_is_complete())
        .groupBy("machine_id")
        .agg(
            *(F.avg(sensor).alias(f"mean_{sensor}") for sensor in MONITORED_SENSORS),
            *(
                sample_stddev(sensor).alias(f"stddev_{sensor}")
                for sensor in MONITORED_SENSORS
            ),
            *(
                F.covar_samp(*pair).alias("covariance_{}_{}".format(*pair))
                for pair in combinations(MONITORED_SENSORS, 2)
            ),
        )
    )
    baselines = _with_cholesky_factor(
        sensor_flags.join(statistics, "machine_id", "left")
    )
    determinant = prod(
        _cholesky_entry(sensor, sensor) ** 2 for sensor in MONITORED_SENSORS
    )
    all_have_variance = _all_fitted_sensors_satisfy(
        lambda sensor: F.col(f"stddev_{sensor}") > 0
    )
    return baselines.withColumn(
        "is_usable",
        (all_have_variance & (determinant >= MIN_DETERMINANT)).eqNullSafe(True),
    )


def score(observations: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute Mahalanobis ``distance`` and ``max_z`` per complete observation; null if the baseline is unusable."""
    z_scores = {
        sensor: _zero_if_unfitted(
            sensor,
            safe_divide(F.col(sensor) - F.col(f"mean_{sensor}"), f"stddev_{sensor}"),
        )
        for sensor in MONITORED_SENSORS
    }
    df = lookup(observations, baselines, "machine_id", "inner").filter(_is_complete())
    for index, sensor in enumerate(MONITORED_SENSORS):
        conditional_mean = sum(
            _cholesky_entry(sensor, other) * F.col(f"surprise_{other}")
            for other in MONITORED_SENSORS[:index]
        )
        df = df.withColumn(
            f"surprise_{sensor}",
            safe_divide(
                z_scores[sensor] - conditional_mean, _cholesky_entry(sensor, sensor)
            ),
        )
    squared_distance = F.when(
        F.col("is_usable"),
        sum(F.col(f"surprise_{sensor}") ** 2 for sensor in MONITORED_SENSORS),
    )
    sensor_count = sum(
        F.col(f"has_{sensor}").cast("int") for sensor in MONITORED_SENSORS
    )
    return df.select(
        "machine_id",
        "reading_timestamp",
        sensor_count.alias("sensor_count"),
        F.sqrt(squared_distance).alias("distance"),
        F.when(F.col("is_usable"), F.greatest(*map(F.abs, z_scores.values()))).alias(
            "max_z"
        ),
        (
            squared_distance > F.element_at(F.lit(list(SQUARED_LIMITS)), sensor_count)
        ).alias("is_anomaly"),
    )


def score_recent(
    readings: DataFrame,
    baselines: DataFrame,
    as_of: datetime,
    lookback_hours: float = 24,
) -> DataFrame:
    """Read and score only the readings in the ``lookback_hours`` before ``as_of``."""
    timestamp = F.col("reading_timestamp")
    return score(
        moments(
            readings.filter(
                (timestamp >= as_of - timedelta(hours=lookback_hours))
                & (timestamp < as_of)
            )
        ),
        baselines,
    )


def _with_cholesky_factor(baselines: DataFrame) -> DataFrame:
    """Add the lower-triangular Cholesky factor of the correlation matrix, computed column by column."""
    for index, pivot in enumerate(MONITORED_SENSORS):
        previous_sensors = MONITORED_SENSORS[:index]
        residual_variance = F.lit(1.0) - sum(
            _cholesky_entry(pivot, other) ** 2 for other in previous_sensors
        )
        baselines = baselines.withColumn(
            f"factor_{pivot}_{pivot}", F.sqrt(F.greatest(residual_variance, F.lit(0.0)))
        )
        for sensor in MONITORED_SENSORS[index + 1 :]:
            correlation = safe_divide(
                f"covariance_{pivot}_{sensor}",
                F.col(f"stddev_{pivot}") * F.col(f"stddev_{sensor}"),
            )
            dot_product = sum(
                _cholesky_entry(sensor, other) * _cholesky_entry(pivot, other)
                for other in previous_sensors
            )
            entry = safe_divide(
                _zero_if_unfitted(pivot, _zero_if_unfitted(sensor, correlation))
                - dot_product,
                _cholesky_entry(pivot, pivot),
            )
            baselines = baselines.withColumn(f"factor_{sensor}_{pivot}", entry)
    return baselines


def _cholesky_entry(row: str, column: str) -> Column:
    return F.col(f"factor_{row}_{column}")


def _zero_if_unfitted(sensor: str, value: Column) -> Column:
    return F.when(F.col(f"has_{sensor}"), value).otherwise(0.0)


def _all_fitted_sensors_satisfy(predicate: Callable[[str], Column]) -> Column:
    return reduce(
        operator.and_,
        (~F.col(f"has_{sensor}") | predicate(sensor) for sensor in MONITORED_SENSORS),
    )


def _is_complete() -> Column:
    return _all_fitted_sensors_satisfy(lambda sensor: F.col(sensor).isNotNull())
