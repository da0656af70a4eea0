"""Sensor reading summaries. Each transformation takes the raw readings table, including duplicates."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.functions.arithmetic import sample_stddev
from shopfloor.functions.business import is_reading_in_range
from shopfloor.functions.dates import HOUR, MINUTE, SECOND, elapsed_time, floor_time
from shopfloor.operators.dedupe import latest_per_key, prune_hot_keys
from shopfloor.operators.lookup import lookup
from shopfloor.operators.series import find_gaps
from shopfloor.operators.sizing import repartition_by_size

SENSOR_KEY = ["machine_id", "sensor_type"]

# A longer gap between readings counts as a sensor outage.
MAX_READING_GAP = 5 * MINUTE

# The rank error of an approximate quantile is at most the sensor's reading count divided by this value.
QUANTILE_ACCURACY = 4000
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}

# Older sensors do not report a quality score, so their readings default to the maximum.
DEFAULT_SCORE = {"data_quality_score": 1.0}


def is_measurement() -> Column:
    """Return whether a reading holds a measurement rather than a fault code."""
    return ~F.col("value").isin(*codes.SENSOR_FAULT_VALUES)


def value_for_sensor_type(sensor_type: str) -> Column:
    """Return the value for readings of the given sensor type, and null otherwise."""
    return F.when(F.col("sensor_type") == sensor_type, F.col("value"))


def first_writes(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by sensor and timestamp, keeping the first one written, and add ``hour_start``.

    The readings are repartitioned once, by machine and hour, so aggregations and windows by ``hour_start`` need no
    further shuffle and daily ones only a small one. Rows are counted first to size the partitions, since each task
    holds one in-memory entry per reading.
    """
    dedupe_key = [*SENSOR_KEY, "reading_timestamp"]
    value_cols = ["value", "is_anomaly_flagged"]
    return (
        prune_hot_keys(
            readings.select(*dedupe_key, "reading_id", *value_cols),
            dedupe_key,
            "reading_id",
        )
        .withColumn("hour_start", floor_time("reading_timestamp", HOUR))
        .transform(repartition_by_size, "machine_id", "hour_start")
        .groupBy(*dedupe_key, "hour_start")
        .agg(*(F.min_by(name, "reading_id").alias(name) for name in value_cols))
    )


def get_trusted_readings(
    readings: DataFrame, sensor_types: Collection[str] | None = None
) -> DataFrame:
    """Keep the first reading written per sensor and timestamp, then filter out fault codes."""
    if sensor_types is not None:
        readings = readings.filter(F.col("sensor_type").isin(*sensor_types))
    return first_writes(readings).filter(is_measurement())


def value_statistics() -> list[Column]:
    """Return aggregate expressions for the summary statistics of a group of readings."""
    value = F.col("value").cast("double")
    return [
        F.count("*").alias("reading_count"),
        F.count_if("is_anomaly_flagged").alias("flagged_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
        sample_stddev(value).alias("stddev_value"),
    ]


def hourly_summary(readings: DataFrame) -> DataFrame:
    """Aggregate trusted readings per sensor and UTC hour."""
    return (
        get_trusted_readings(readings)
        .groupBy(*SENSOR_KEY, "hour_start")
        .agg(*value_statistics())
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading for each sensor, even if it is a fault code."""
    latest = latest_per_key(
        readings, SENSOR_KEY, ["reading_timestamp", "reading_id"]
    ).fillna(DEFAULT_SCORE)
    return latest.select(
        *SENSOR_KEY,
        "reading_id",
        "reading_timestamp",
        "value",
        "sensor_unit",
        "is_anomaly_flagged",
        "data_quality_score",
    )


def detect_outages(readings: DataFrame) -> DataFrame:
    """Find gaps longer than ``MAX_READING_GAP`` between a sensor's readings. Gaps are reported, never filled."""
    gaps = find_gaps(readings, SENSOR_KEY, "reading_timestamp", MAX_READING_GAP)
    return gaps.withColumn("gap_seconds", elapsed_time("gap_start", "gap_end", SECOND))


def compute_operating_bands(readings: DataFrame) -> DataFrame:
    """Compute the min, max and approximate quantiles (from mergeable sketches) of each sensor's measurements."""
    value = F.col("value").cast("double")
    approx_quantiles = F.percentile_approx(
        value, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        readings.filter(is_measurement())
        .groupBy(*SENSOR_KEY)
        .agg(
            F.count("*").alias("reading_count"),
            F.min(value).alias("min_value"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
            F.max(value).alias("max_value"),
        )
    )


def enrich_readings(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Deduplicate readings, add the machine's type, line and plant, and flag values within their normal range."""
    machine_cols = ["machine_id", "machine_type_code", "line_code", "plant_code"]
    reading_cols = ["sensor_type", "value", "data_quality_score"]
    deduplicated = (
        readings.select("reading_id", "machine_id", *reading_cols)
        .distinct()
        .fillna(DEFAULT_SCORE)
    )
    return lookup(deduplicated, machines.select(*machine_cols), "machine_id").select(
        "reading_id",
        *machine_cols,
        *reading_cols,
        is_reading_in_range(codes.NORMAL_RANGES).alias("is_within_spec"),
    )
