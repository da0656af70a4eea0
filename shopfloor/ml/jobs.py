"""ML jobs that read from a folder of extracts or a data lake.

Each model is trained with the last month held out, saved under ``target``, reloaded, and evaluated on the holdout
month. Its metrics are logged against the plant's target.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.clock import (
    AS_OF,
    HISTORY_START,
    to_utc_date,
    last_full_day,
    month_starts_before,
)
from shopfloor.functions.dates import DAY
from shopfloor.ml import anomaly, defects, demand, failure, joint_baseline
from shopfloor.ml.evaluation import (
    MetricTarget,
    classification_report,
    record_metrics,
    regression_report,
)
from shopfloor.ml.features import HORIZON_DAYS, sensor_features
from shopfloor.ml.linear import LinearModel
from shopfloor.ml.prediction_log import FailureForecasts
from shopfloor.plans.lake import open_source
from shopfloor.sources.catalog import (
    INSPECTIONS,
    MACHINES,
    MOVEMENTS,
    ORDERS,
    READINGS,
    SPARE_PARTS,
    WORK_ORDERS,
)
from shopfloor.sources.extracts import Source
from shopfloor.sources.folders import Folder, Scratch, materialize, output_folder
from shopfloor.sources.tables import Table

log = logging.getLogger(__name__)

WEEK = 7 * DAY
LOGGED_HORIZONS = (7, 14)

# The plant's metric targets for the failure, anomaly, defect and demand models.
FAILURE_METRIC_TARGET = MetricTarget("recall_score", at_least=0.85)
ANOMALY_METRIC_TARGET = MetricTarget("precision_score", at_least=0.90)
DEFECT_METRIC_TARGET = MetricTarget("rmse", at_most=0.005)
DEMAND_METRIC_TARGET = MetricTarget("coverage", at_least=demand.SERVICE_LEVEL)


def machine_features(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the daily sensor feature table for downstream modeling."""
    source = open_source(spark, data_dir)
    table = Table(spark, f"{output_folder(spark, target)}/machine_features")
    return table.replace(
        sensor_features(source.raw(READINGS), source.current(WORK_ORDERS))
    )


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    first_day: date = HISTORY_START,
    as_of: datetime = AS_OF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Train the failure risk model and score the machine-days in the holdout month whose outcome is known.

    Training data ends one horizon before the holdout month to prevent label leakage.
    """
    folder = _model_folder(spark, target, "failure_risk")
    label_col = failure.label_of(horizon_days)
    holdout_start = to_utc_date(_holdout_start(as_of))
    horizon = horizon_days * DAY
    machine_days = _materialize_features(
        open_source(spark, data_dir),
        first_day,
        last_full_day(as_of) - horizon,
        horizon_days,
    )
    failure.train(
        machine_days.filter(F.col("score_date") < holdout_start - horizon), horizon_days
    ).save(folder)

    model = LinearModel.load(folder)
    predictions = failure.score(
        model, machine_days.filter(F.col("score_date") >= holdout_start)
    )
    metrics = classification_report(
        predictions, failure.PROBABILITY, label_col, failure.MEDIUM_RISK
    )
    record_metrics(folder, metrics, FAILURE_METRIC_TARGET, model.importances())
    return predictions.select(
        "machine_id", "score_date", label_col, failure.PROBABILITY, "risk_level"
    )


def failure_risk_drivers(
    spark: SparkSession,
    data_dir: str,
    *,
    saved_model: str | None = None,
    first_day: date = HISTORY_START,
    as_of: datetime = AS_OF,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return each machine's current failure risk with its top three contributing features.

    Loads the model from ``saved_model`` if given, otherwise trains one on all days with a known outcome.
    """
    today = last_full_day(as_of)
    machine_days = _materialize_features(
        open_source(spark, data_dir), first_day, today, horizon_days
    )
    if saved_model:
        model = LinearModel.load(Folder(spark, saved_model))
    else:
        model = failure.train(
            machine_days.filter(F.col("score_date") <= today - horizon_days * DAY),
            horizon_days,
        )
    return failure.explain(model, machine_days.filter(F.col("score_date") == today))


def failure_prediction_log(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Train 7- and 14-day models as of the holdout start, score all machines weekly since, and log the outcomes."""
    source = open_source(spark, data_dir)
    trained_at = _holdout_start(as_of)
    forecasts = FailureForecasts(
        spark, f"{output_folder(spark, target)}/failure_forecasts"
    )
    forecasts.train(source, LOGGED_HORIZONS, trained_at)
    for weeks_ago in reversed(range((as_of - trained_at) // WEEK + 1)):
        forecasts.score(source, LOGGED_HORIZONS, as_of - weeks_ago * WEEK)
    forecasts.fill_outcomes(source, as_of)
    report = Table(spark, f"{forecasts.log.path}_report").replace(forecasts.report())
    for row in report.collect():
        log.info(
            "%s: ROC area %s, recall %s",
            row.model_version,
            row.roc_area,
            row.recall_score,
        )
    return forecasts.log.read()


def cross_sensor_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Fit and save a joint sensor baseline per machine, then score the holdout month for multivariate anomalies."""
    readings = open_source(spark, data_dir).raw(READINGS)
    is_holdout = F.col("reading_timestamp") >= _holdout_start(as_of)
    baseline_table = Table(spark, _model_folder(spark, target, "joint_baselines").path)
    with Scratch(spark) as scratch:
        baseline_table.replace(
            joint_baseline.fit(
                scratch.store(
                    "moments", joint_baseline.moments(readings.filter(~is_holdout))
                )
            )
        )
    return joint_baseline.score(
        joint_baseline.moments(readings.filter(is_holdout)), baseline_table.read()
    )


def spare_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    first_day: date = HISTORY_START,
    as_of: datetime = AS_OF,
    back_tests: int = 3,
) -> DataFrame:
    """Forecast each spare part's demand and stock shortfall for the next two weeks, and backtest on earlier dates."""
    source = open_source(spark, data_dir)
    today = to_utc_date(as_of)
    forecast_dates = [
        today - periods_ago * demand.HORIZON_DAYS * DAY
        for periods_ago in range(back_tests + 1)
    ]
    folder = _model_folder(spark, target, "spare_demand")
    forecasts = demand.forecast(
        source.current(MOVEMENTS),
        source.current(SPARE_PARTS),
        forecast_dates,
        first_day,
        today,
    )
    saved_forecasts = Table(spark, (folder / "forecasts").path).replace(forecasts)
    record_metrics(folder, demand.back_test(saved_forecasts), DEMAND_METRIC_TARGET)
    return saved_forecasts


def sensor_anomaly_model(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
    min_baseline_days: int = anomaly.MIN_BASELINE_DAYS,
) -> DataFrame:
    """Train the anomaly model and return each holdout machine-day's score alongside the controllers' alert flag."""
    folder = _model_folder(spark, target, "sensor_anomaly")
    is_holdout = F.col("score_date") >= to_utc_date(_holdout_start(as_of))
    daily_stats = materialize(
        anomaly.daily_sensor_stats(open_source(spark, data_dir).raw(READINGS))
    )
    anomaly.AnomalyModel.fit(daily_stats.filter(~is_holdout), min_baseline_days).save(
        folder
    )

    predictions = anomaly.AnomalyModel.load(folder).score(
        daily_stats.filter(is_holdout)
    )
    precision = F.avg(F.col("source_alert").cast("int")).alias("precision_score")
    record_metrics(
        folder, predictions.filter("is_anomaly").agg(precision), ANOMALY_METRIC_TARGET
    )
    return predictions


def defect_rate_model(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Train the defect model and predict a defect rate and interval for each order that ended in the holdout month."""
    source = open_source(spark, data_dir)
    folder = _model_folder(spark, target, "defect_rate")
    inputs = source.current(ORDERS), source.current(INSPECTIONS), source.raw(READINGS)
    order_features = materialize(defects.build_order_features(*inputs))
    is_holdout = F.col("actual_end") >= _holdout_start(as_of)
    defects.DefectModel.fit(order_features.filter(~is_holdout)).save(folder)

    model = defects.DefectModel.load(folder)
    predictions = model.predict(order_features.filter(is_holdout))
    metrics = regression_report(
        predictions, "predicted_rate", defects.LABEL, "lower_rate", "upper_rate"
    )
    record_metrics(folder, metrics, DEFECT_METRIC_TARGET, model.rate.importances())
    return predictions.select(
        "order_id", defects.LABEL, "predicted_rate", "lower_rate", "upper_rate"
    )


def _holdout_start(as_of: datetime) -> datetime:
    """Return the start of the holdout period. A month that began under two weeks ago is too short to evaluate on."""
    return month_starts_before(as_of - 2 * HORIZON_DAYS * DAY, 1)[0]


def _model_folder(spark: SparkSession, target: str | None, model_name: str) -> Folder:
    return Folder(spark, f"{output_folder(spark, target)}/models/{model_name}")


def _materialize_features(
    source: Source, first_day: date, last_day: date, horizon_days: int
) -> DataFrame:
    inputs = source.raw(READINGS), source.current(WORK_ORDERS), source.current(MACHINES)
    return materialize(
        failure.build_machine_day_features(*inputs, first_day, last_day, [horizon_days])
    )
