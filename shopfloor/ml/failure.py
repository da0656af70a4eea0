"""Predict the risk of machine failure within a horizon, one week by default.

Variation between machines exceeds the variation caused by wear, so every sensor feature is relative to the
machine's own last 30 days. The model is a logistic regression, so each prediction decomposes exactly into
per-feature contributions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor import codes
from shopfloor.functions.arithmetic import safe_divide
from shopfloor.functions.columns import alias_columns, make_struct
from shopfloor.functions.dates import explode_date_range, utc_date
from shopfloor.ml.features import (
    HORIZON_DAYS,
    WINDOW_DAYS,
    trailing_window,
    with_failure_label,
    with_maintenance_history,
)
from shopfloor.ml.linear import LinearModel
from shopfloor.telemetry.readings import SENSOR_KEY, get_trusted_readings

PROBABILITY = "failure_probability"

# Minimum probabilities for the medium and high risk levels.
MEDIUM_RISK = 0.3
HIGH_RISK = 0.6

# The shortest window captures recovery after a repair, while the longer ones still include pre-repair readings.
WINDOWS = (2, *WINDOW_DAYS)
MAX_LOOKBACK_DAYS = max(WINDOWS)

# The aggregate that gives each signal's healthy baseline. Wear raises most signals, but lowers speed and coolant flow.
SIGNALS = {
    "vibration": F.min,
    "temperature": F.min,
    "coolant_flow": F.max,
    "pressure_spread": F.min,
    "rpm": F.max,
    "power": F.min,
    "cutting_force": F.min,
}
FEATURES = (
    *(f"{signal}_{days}d" for signal in SIGNALS for days in WINDOWS),
    "vibration_trend_7d",
    "days_since_pm",
    "no_pm_yet",
    "failure_recency",
    "failures_30d",
)


def label_of(horizon_days: int) -> str:
    return f"failed_within_{horizon_days}d"


LABEL = label_of(HORIZON_DAYS)


def build_machine_day_features(
    readings: DataFrame,
    work_orders: DataFrame,
    machines: DataFrame,
    first_day: date,
    last_day: date,
    horizons: Sequence[int] = (HORIZON_DAYS,),
) -> DataFrame:
    """Build ``FEATURES`` and one label per horizon for every machine and day. Only the labels use future data."""
    date_spine = machines.select(
        "machine_id", explode_date_range(first_day, last_day).alias("score_date")
    )
    machine_days = date_spine.join(
        _daily_signals(readings), ["machine_id", "score_date"], "left"
    )

    window = Window.partitionBy("machine_id").orderBy("day_no")
    features = {
        "vibration_trend_7d": F.regr_slope("vibration", "day_no").over(
            trailing_window(window, 7)
        )
    }
    for signal, baseline_agg in SIGNALS.items():
        baseline = baseline_agg(signal).over(trailing_window(window, MAX_LOOKBACK_DAYS))
        features |= {
            f"{signal}_{days}d": F.avg(signal).over(trailing_window(window, days))
            - baseline
            for days in WINDOWS
        }
    machine_days = (
        machine_days.withColumn("day_no", F.unix_date("score_date"))
        .withColumns(features)
        .transform(with_maintenance_history, work_orders, "score_date")
        .withColumn("no_pm_yet", F.col("days_since_pm").isNull().cast("int"))
        .withColumn(
            "failure_recency",
            F.coalesce(1 / (1 + F.col("days_since_failure")), F.lit(0.0)),
        )
    )
    for horizon in horizons:
        machine_days = with_failure_label(
            machine_days, work_orders, "score_date", label_of(horizon), horizon
        )
    return machine_days.select(
        "machine_id", "score_date", *FEATURES, *map(label_of, horizons)
    )


def train(train_df: DataFrame, horizon_days: int = HORIZON_DAYS) -> LinearModel:
    return LinearModel.fit(
        LogisticRegression(regParam=0.01, tol=1e-4),
        train_df,
        FEATURES,
        label_of(horizon_days),
    )


def score(model: LinearModel, machine_days: DataFrame) -> DataFrame:
    """Add the failure probability and the corresponding ``risk_level``."""
    probability = F.col(PROBABILITY)
    risk_level = (
        F.when(probability >= HIGH_RISK, "HIGH")
        .when(probability >= MEDIUM_RISK, "MEDIUM")
        .otherwise("LOW")
    )
    return model.predict(machine_days, PROBABILITY).withColumn("risk_level", risk_level)


def explain(model: LinearModel, machine_days: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top features per machine-day by absolute contribution, with ``feature_rank`` 1 for the largest.

    ``contribution`` is in log-odds. ``importance`` is its share of the machine-day's total absolute contribution.
    """
    contributions = (
        make_struct(
            size=F.abs(effect),
            feature=name,
            feature_value=F.col(name).cast("double"),
            contribution=effect,
        )
        for name, effect in model.contributions().items()
    )
    ranked = score(model, machine_days).withColumn(
        "effects", F.sort_array(F.array(*contributions), asc=False)
    )
    total_magnitude = F.aggregate(
        F.col("effects.size"), F.lit(0.0), lambda acc, x: acc + x
    )
    return ranked.select(
        "*", F.posexplode(F.slice("effects", 1, top_n)).alias("place", "effect")
    ).select(
        "machine_id",
        "score_date",
        PROBABILITY,
        "risk_level",
        (F.col("place") + 1).alias("feature_rank"),
        "effect.feature",
        "effect.feature_value",
        "effect.contribution",
        F.coalesce(safe_divide("effect.size", total_magnitude), F.lit(0.0)).alias(
            "importance"
        ),
    )


def _daily_signals(readings: DataFrame) -> DataFrame:
    """Compute log-scaled daily signals per machine, using quartiles to capture wear while staying robust to outliers."""
    quartiles = (
        get_trusted_readings(readings, codes.SENSOR_TYPES)
        .groupBy(*SENSOR_KEY, utc_date("reading_timestamp").alias("score_date"))
        .agg(
            F.percentile_approx(F.col("value").cast("double"), [0.25, 0.5, 0.75]).alias(
                "quartiles"
            )
        )
    )

    def get_quartile(sensor_type: str, index: int) -> Column:
        return F.max(
            F.when(F.col("sensor_type") == sensor_type, F.col("quartiles")[index])
        )

    signals = {
        signal: F.log(get_quartile(signal, 1))
        for signal in SIGNALS
        if signal in codes.SENSOR_TYPES
    }
    signals["pressure_spread"] = F.log1p(
        get_quartile("pressure", 2) - get_quartile("pressure", 0)
    )
    return quartiles.groupBy("machine_id", "score_date").agg(*alias_columns(signals))
