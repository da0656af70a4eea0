"""Failure models in production: periodic training, batch scoring, and evaluation against actual outcomes."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopfloor.clock import HISTORY_START, to_utc_date, last_full_day, utc_midnight
from shopfloor.functions.business import is_failure
from shopfloor.functions.dates import DAY, to_micros
from shopfloor.ml import failure
from shopfloor.ml.evaluation import classification_report
from shopfloor.ml.linear import LinearModel
from shopfloor.operators.asof import asof_join
from shopfloor.operators.frames import with_labels, union_all
from shopfloor.operators.merge import insert_if_absent, upsert
from shopfloor.session import map_concurrently
from shopfloor.sources.catalog import MACHINES, READINGS, WORK_ORDERS, TableSpec
from shopfloor.sources.extracts import Source
from shopfloor.sources.folders import Folder, Scratch
from shopfloor.sources.tables import MonthlyTable
from shopfloor.telemetry.readings import is_measurement

KEY = ["machine_id", "scored_at", "horizon_days"]

_LOG_SCHEMA = """machine_id string, scored_at timestamp, horizon_days int, last_reading_at timestamp, failed boolean,
    failure_probability double, model_version string"""


class FailureForecasts:
    """Manages the saved models and the prediction ``log`` under one folder. Every step is idempotent."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._spark = spark
        self._models = Folder(spark, f"{base_path}/models")
        self.log = MonthlyTable(
            spark,
            f"{base_path}/prediction_log",
            "scored_at",
            StructType.fromDDL(_LOG_SCHEMA),
        )

    def train(
        self,
        source: Source,
        horizons: Sequence[int],
        as_of: datetime,
        first_day: date = HISTORY_START,
    ) -> None:
        """Train and save one model per horizon on data available at ``as_of``, using days whose horizon had ended."""
        today = last_full_day(as_of)
        with Scratch(self._spark) as scratch:
            machine_days = scratch.store(
                "days",
                failure.build_machine_day_features(
                    *_read_inputs_as_of(source, as_of), first_day, today, horizons
                ),
            )

            def train_and_save(horizon: int) -> None:
                model = failure.train(
                    machine_days.filter(F.col("score_date") <= today - horizon * DAY),
                    horizon,
                )
                model.save(
                    self._models / f"failure-{horizon}d-{to_utc_date(as_of):%Y%m%d}"
                )

            map_concurrently(self._spark, train_and_save, horizons)

    def score(
        self, source: Source, horizons: Sequence[int], scored_at: datetime
    ) -> None:
        """Log each machine's failure risk using the latest model per horizon and data available at ``scored_at``."""
        versions = [self.newest_version(horizon) for horizon in horizons]
        models = map_concurrently(
            self._spark,
            lambda version: LinearModel.load(self._models / version),
            versions,
        )
        readings, work_orders, machines = _read_inputs_as_of(source, scored_at)
        today = last_full_day(scored_at)
        first_day = today - (failure.MAX_LOOKBACK_DAYS - 1) * DAY
        recent_readings = readings.filter(
            F.col("reading_timestamp") >= utc_midnight(first_day)
        )
        machine_days = failure.build_machine_day_features(
            recent_readings, work_orders, machines, first_day, today, horizons=()
        )
        last_seen = readings.groupBy("machine_id").agg(
            F.max("reading_timestamp").alias("last_reading_at")
        )
        with Scratch(self._spark) as scratch:
            features = machine_days.filter(F.col("score_date") == today).join(
                last_seen, "machine_id", "left"
            )
            features = scratch.store(
                "fleet",
                with_labels(
                    features, scored_at=scored_at, failed=F.lit(None).cast("boolean")
                ),
            )
            predictions = union_all(
                with_labels(
                    failure.score(model, features),
                    horizon_days=horizon,
                    model_version=version,
                )
                for horizon, version, model in zip(
                    horizons, versions, models, strict=True
                )
            )
            insert_if_absent(
                self.log,
                scratch.store("run", predictions.select(*self.log.schema.names)),
                KEY,
            )

    def fill_outcomes(self, source: Source, as_of: datetime) -> None:
        """Backfill outcomes of predictions whose horizon has ended. Late-arriving failures correct earlier outcomes."""
        self.log.recover()
        ends_at = F.timestamp_micros(
            F.unix_micros("scored_at") + F.col("horizon_days") * to_micros(DAY)
        )
        matured_predictions = (
            self.log.read()
            .withColumn("ends_at", ends_at)
            .filter(F.col("ends_at") <= as_of)
        )
        failures = (
            source.current(WORK_ORDERS)
            .filter(is_failure())
            .select("machine_id", "downtime_start")
        )
        has_failed = (F.col("downtime_start") >= F.col("scored_at")).eqNullSafe(True)
        joined = asof_join(
            matured_predictions, failures, ["machine_id"], "ends_at", "downtime_start"
        )
        updates = joined.filter(~F.col("failed").eqNullSafe(has_failed)).withColumn(
            "failed", has_failed
        )
        upsert(self.log, updates.select(*self.log.schema.names), KEY)

    def report(self) -> DataFrame:
        """Return classification metrics for each saved model version, over its predictions with a known outcome."""
        labeled_predictions = self.log.read().filter(F.col("failed").isNotNull())

        def evaluate_version(version: str) -> DataFrame:
            predictions = labeled_predictions.filter(F.col("model_version") == version)
            metrics = classification_report(
                predictions, failure.PROBABILITY, "failed", failure.MEDIUM_RISK
            )
            return with_labels(metrics, model_version=version)

        return union_all(
            map_concurrently(self._spark, evaluate_version, self._versions())
        )

    def newest_version(self, horizon_days: int) -> str:
        versions = [
            name
            for name in self._versions()
            if name.startswith(f"failure-{horizon_days}d-")
        ]
        if not versions:
            raise FileNotFoundError(
                f"{self._models.path} holds no model for {horizon_days} days; train one first"
            )
        return versions[-1]

    def _versions(self) -> list[str]:
        return [
            name
            for name in self._models.names()
            if LinearModel.is_saved(self._models / name)
        ]


def _read_inputs_as_of(
    source: Source, as_of: datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read measurements and work orders with both event and arrival times before ``as_of``, plus all machines."""

    def read_as_of(spec: TableSpec) -> DataFrame:
        return source.raw(spec).filter(
            (F.col(spec.arrival) < as_of) & (F.col(spec.dated_by) < as_of)
        )

    return (
        read_as_of(READINGS).filter(is_measurement()),
        read_as_of(WORK_ORDERS),
        source.current(MACHINES),
    )
