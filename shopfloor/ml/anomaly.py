"""Unsupervised detection of days on which a machine deviates from its own baseline.

Each sensor's baseline level and range are estimated from quantiles, which are robust to a few outlier days in the
training period. Each day has two features for each of four sensors: the offset from the baseline and the spread.
The score increases with the feature vector's distance from a typical day, so several small deviations accumulate.
"""

import json
from dataclasses import dataclass, replace
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import utc_date
from shopfloor.ml.linear import Scaling
from shopfloor.operators.lookup import lookup
from shopfloor.sources.folders import Folder, materialize
from shopfloor.sources.tables import Table
from shopfloor.telemetry.readings import SENSOR_KEY, get_trusted_readings

MONITORED_SENSORS = ("temperature", "vibration", "pressure", "rpm")
FEATURES = tuple(
    f"{sensor}_{metric}"
    for sensor in MONITORED_SENSORS
    for metric in ("offset", "scatter")
)

# The fraction of training days that the threshold flags as anomalous.
CONTAMINATION = 0.05

# A sensor with fewer training days than this falls back to the baseline for its sensor type.
MIN_BASELINE_DAYS = 5

# A day counts as a source alert if the controllers flagged at least one in this many readings.
SOURCE_ALERT_ONE_IN = 20

# The minimum baseline range: one resolution step, so that a constant sensor still has a nonzero range.
_RESOLUTION = 1e-6


def daily_sensor_stats(readings: DataFrame) -> DataFrame:
    """Compute each monitored sensor's daily mean and standard deviation. The flag count is for evaluation only."""
    value = F.col("value").cast("double")
    return (
        get_trusted_readings(readings, MONITORED_SENSORS)
        .groupBy(*SENSOR_KEY, utc_date("reading_timestamp").alias("score_date"))
        .agg(
            F.avg(value).alias("level"),
            F.stddev_pop(value).alias("spread"),
            F.count("*").alias("readings"),
            F.count_if("is_anomaly_flagged").alias("flagged"),
        )
    )


@dataclass(frozen=True)
class AnomalyModel:
    """An anomaly detector. ``baselines`` has one row per sensor, and one per sensor type with a null ``machine_id``."""

    baselines: DataFrame
    scaling: Scaling
    threshold: float = 0.0

    @classmethod
    def fit(
        cls, training_stats: DataFrame, min_baseline_days: int = MIN_BASELINE_DAYS
    ) -> "AnomalyModel":
        baselines = materialize(_compute_baselines(training_stats, min_baseline_days))
        features = _build_features(training_stats, baselines)
        model = cls(baselines, Scaling.fit(features, FEATURES))
        (threshold,) = features.agg(
            F.percentile_approx(model._score(), 1 - CONTAMINATION)
        ).first()
        return model if threshold is None else replace(model, threshold=threshold)

    @classmethod
    def load(cls, folder: Folder) -> "AnomalyModel":
        params = json.loads((folder / "model.json").read_text())
        baselines = Table(folder.spark, (folder / "baselines").path).read()
        return cls(baselines, Scaling(params["moments"]), params["threshold"])

    def save(self, folder: Folder) -> None:
        Table(folder.spark, (folder / "baselines").path).replace(self.baselines)
        (folder / "model.json").write_text(
            json.dumps({"threshold": self.threshold, "moments": self.scaling.moments})
        )

    def score(self, daily_stats: DataFrame) -> DataFrame:
        """Compute an ``anomaly_score`` from -1 to 1 for each machine-day, and flag scores above the threshold."""
        scored = (
            _build_features(daily_stats, self.baselines)
            .withColumn("anomaly_score", self._score())
            .drop(*FEATURES)
        )
        return scored.withColumn("is_anomaly", F.col("anomaly_score") > self.threshold)

    def _score(self) -> Column:
        """Build the score from features above their mean only, since unusually stable readings are not anomalous."""
        distance = F.sqrt(
            sum(
                F.greatest(z_score, F.lit(0.0)) ** 2
                for z_score in self.scaling.scores().values()
            )
        )
        return 1 - 2 / (1 + distance / sqrt(len(FEATURES)))


def _compute_baselines(daily_stats: DataFrame, min_days: int) -> DataFrame:
    p10, median, p90 = (
        F.percentile_approx("level", [0.1, 0.5, 0.9])[i] for i in range(3)
    )
    baseline_range = F.greatest(
        p90 - p10 + F.percentile_approx("spread", 0.5), F.lit(_RESOLUTION)
    )
    baselines = daily_stats.groupingSets(
        [SENSOR_KEY, ["sensor_type"]], *SENSOR_KEY
    ).agg(
        F.count("*").alias("days"),
        F.struct(median.alias("level"), baseline_range.alias("range")).alias(
            "baseline"
        ),
    )
    is_usable = F.col("machine_id").isNull() | (F.col("days") >= min_days)
    return baselines.filter(is_usable).drop("days")


def _build_features(daily_stats: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per machine-day. The broadcast fallback has at most one row per monitored sensor type."""
    fallback = baselines.filter(F.col("machine_id").isNull()).select(
        "sensor_type", F.col("baseline").alias("of_type")
    )
    baseline = F.coalesce("baseline", "of_type")
    metrics = {
        "offset": F.abs(F.col("level") - baseline["level"]),
        "scatter": F.col("spread"),
    }
    features = (
        F.max(
            F.when(F.col("sensor_type") == sensor, F.log1p(value / baseline["range"]))
        ).alias(f"{sensor}_{metric}")
        for sensor in MONITORED_SENSORS
        for metric, value in metrics.items()
    )
    return (
        lookup(
            lookup(daily_stats, baselines, SENSOR_KEY),
            F.broadcast(fallback),
            "sensor_type",
        )
        .groupBy("machine_id", "score_date")
        .agg(
            F.sum("readings").alias("reading_count"),
            (F.sum("flagged") * SOURCE_ALERT_ONE_IN >= F.sum("readings")).alias(
                "source_alert"
            ),
            *features,
        )
    )
