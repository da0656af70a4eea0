"""Predict an order's defect rate from its process conditions, its shift and its machine's recent defect rate."""

import json
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import clamp, safe_divide, sum_or_zero
from shopfloor.functions.business import is_complete, is_production_sample
from shopfloor.functions.dates import utc_date
from shopfloor.ml.linear import LinearModel
from shopfloor.operators.frames import union_all
from shopfloor.operators.lookup import lookup
from shopfloor.sources.folders import Folder
from shopfloor.telemetry.orders import get_sensor_stats_per_order

LABEL = "actual_rate"
PROCESS_SENSORS = ("rpm", "temperature", "pressure")
SHIFT_FEATURES = {"late_shift": "SHIFT-B", "night_shift": "SHIFT-C"}
FEATURES = (*PROCESS_SENSORS, *SHIFT_FEATURES, "recent_defect_rate")

RECENT_DAYS = 7

# The quantiles of the training residuals that bound the prediction interval, for a nominal coverage of 90%.
ERROR_QUANTILES = [0.05, 0.95]


def build_order_features(
    orders: DataFrame, inspections: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute ``FEATURES`` and ``LABEL`` for completed orders that have a valid production inspection."""
    time_cols = ["actual_start", "actual_end"]
    runs = (
        orders.filter(is_complete())
        .dropna(subset=time_cols)
        .select("order_id", "machine_id", "shift_code", *time_cols)
    )
    sensor_stats = get_sensor_stats_per_order(runs, readings, PROCESS_SENSORS)
    means = sensor_stats.groupBy("order_id").agg(
        *(_mean_level(sensor).alias(sensor) for sensor in PROCESS_SENSORS)
    )
    shift_flags = {
        name: (F.col("shift_code") == code).cast("int")
        for name, code in SHIFT_FEATURES.items()
    }
    return (
        _with_defect_rates(runs, inspections)
        .join(means, "order_id", "left")
        .withColumns(shift_flags)
        .select("order_id", "actual_end", *FEATURES, LABEL)
    )


@dataclass(frozen=True)
class DefectModel:
    """A linear model of the defect rate, with the lower and upper margins of its prediction interval."""

    rate: LinearModel
    below: float
    above: float

    @classmethod
    def fit(cls, training_orders: DataFrame) -> "DefectModel":
        model = LinearModel.fit(
            LinearRegression(regParam=1e-4, solver="normal"),
            training_orders,
            FEATURES,
            LABEL,
        )
        residual_quantiles = F.percentile_approx(
            F.col(LABEL) - _clamp_rate(F.col("expected")), ERROR_QUANTILES
        )
        lower, upper = model.predict(training_orders, "expected").agg(
            residual_quantiles
        ).first()[0] or (-1.0, 1.0)
        return cls(model, below=max(-lower, 0.0), above=max(upper, 0.0))

    @classmethod
    def load(cls, folder: Folder) -> "DefectModel":
        return cls(
            LinearModel.load(folder),
            **json.loads((folder / "interval.json").read_text()),
        )

    def save(self, folder: Folder) -> None:
        self.rate.save(folder)
        (folder / "interval.json").write_text(
            json.dumps({"below": self.below, "above": self.above})
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add ``predicted_rate`` and its prediction interval bounds, ``lower_rate`` and ``upper_rate``."""
        predicted = _clamp_rate(F.col("expected"))
        rates = {
            "predicted_rate": predicted,
            "lower_rate": _clamp_rate(predicted - self.below),
            "upper_rate": _clamp_rate(predicted + self.above),
        }
        return self.rate.predict(orders, "expected").withColumns(rates).drop("expected")


def _with_defect_rates(runs: DataFrame, inspections: DataFrame) -> DataFrame:
    """Add each order's defect rate, and its machine's defect rate over the seven days before the order started.

    A corrected start time can put an order's own inspections in that window, so they are subtracted to avoid leakage.
    """
    count_cols = ("defects_found", "sample_size")
    samples = (
        inspections.filter(
            is_production_sample()
            & F.col("defects_found").between(0, F.col("sample_size"))
        )
        .groupBy(
            "order_id",
            "machine_id",
            F.unix_date(utc_date("inspection_timestamp")).alias("day_no"),
        )
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    runs = runs.withColumn("day_no", F.unix_date(utc_date("actual_start")))
    lookback_window = (
        Window.partitionBy("machine_id")
        .orderBy("day_no")
        .rangeBetween(-RECENT_DAYS, -1)
    )
    recent = (
        union_all([samples, runs.select("machine_id", "day_no")])
        .groupBy("machine_id", "day_no")
        .agg(
            *(
                F.sum(F.sum(name)).over(lookback_window).alias(f"recent_{name}")
                for name in count_cols
            )
        )
    )

    order_samples = samples.withColumnsRenamed(
        {"machine_id": "sampled_machine", "day_no": "sampled_day"}
    )
    days_before_start = F.col("day_no") - F.col("sampled_day")
    in_lookback = (
        F.col("sampled_machine") == F.col("machine_id")
    ) & days_before_start.between(1, RECENT_DAYS)
    labelled = (
        runs.join(order_samples, "order_id")
        .groupBy(*runs.columns)
        .agg(
            safe_divide(*map(F.sum, count_cols)).alias(LABEL),
            *(
                sum_or_zero(F.when(in_lookback, F.col(name))).alias(f"early_{name}")
                for name in count_cols
            ),
        )
    )
    net_counts = (
        F.col(f"recent_{name}") - F.col(f"early_{name}") for name in count_cols
    )
    return lookup(labelled, recent, ["machine_id", "day_no"]).withColumn(
        "recent_defect_rate", safe_divide(*net_counts)
    )


def _mean_level(sensor_type: str) -> Column:
    return F.max(F.when(F.col("sensor_type") == sensor_type, F.col("mean_value")))


def _clamp_rate(value: Column) -> Column:
    return clamp(value, 0.0, 1.0)
