"""Streaming detection of alarm threshold breach runs. Late readings can extend, split, merge or retract a run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopfloor.functions.dates import DAY, floor_time, to_micros, add_duration
from shopfloor.operators.frames import literal_rows
from shopfloor.operators.lookup import can_broadcast, lookup
from shopfloor.operators.merge import insert_if_absent
from shopfloor.sources.catalog import READINGS
from shopfloor.sources.folders import Scratch
from shopfloor.sources.tables import DailyTable, MonthlyTable
from shopfloor.telemetry.alarms import (
    SENSORS_WITH_LIMITS,
    find_breach_runs,
    is_sustained,
)
from shopfloor.telemetry.readings import MAX_READING_GAP, SENSOR_KEY

_RUN_KEY = [*SENSOR_KEY, "run_start"]


class LiveBreaches:
    """Incrementally maintains ``alarms`` and its source tables: the reading history and breach runs of any length."""

    def __init__(self, spark: SparkSession, folder: str, machines: DataFrame):
        self._machines = machines
        self._readings = DailyTable(
            spark, f"{folder}/{READINGS.name}", READINGS.dated_by, READINGS.schema
        )
        schema = find_breach_runs(
            literal_rows(spark, [], READINGS.schema), machines
        ).schema
        self._runs = MonthlyTable(spark, f"{folder}/runs", "run_start", schema)
        self.alarms = MonthlyTable(spark, f"{folder}/alarms", "run_start", schema)

    def follow(
        self, readings: DataFrame, checkpoint_dir: str
    ) -> list[DataStreamWriter]:
        writer = readings.filter(
            F.col("sensor_type").isin(*SENSORS_WITH_LIMITS)
        ).writeStream
        return [
            writer.foreachBatch(lambda batch_df, _: self.apply(batch_df)).option(
                "checkpointLocation", checkpoint_dir
            )
        ]

    def apply(self, batch_df: DataFrame) -> None:
        """Process a micro-batch. Only runs within ``MAX_READING_GAP`` of a sensor's new readings can change.

        Alarms are written first, because a retry needs the old runs to identify what the batch supersedes.
        """
        insert_if_absent(self._readings, batch_df, READINGS.identity)
        self._runs.recover()
        self.alarms.recover()
        with Scratch(self._runs.spark) as scratch:
            min_ts = F.min("reading_timestamp")
            max_ts = F.max("reading_timestamp")
            bounds = add_duration(min_ts, -MAX_READING_GAP).alias(
                "opens"
            ), add_duration(max_ts, MAX_READING_GAP).alias("closes")
            batch_ranges = scratch.store(
                "reach", batch_df.groupBy(*SENSOR_KEY).agg(*bounds)
            )
            overlaps = (F.col("run_end") >= F.col("opens")) & (
                F.col("run_start") <= F.col("closes")
            )
            stale_runs = scratch.store(
                "outdated",
                lookup(self._runs.read(), batch_ranges, SENSOR_KEY, "inner").filter(
                    overlaps
                ),
            )
            affected_ranges = batch_ranges.union(
                stale_runs.select(*_RUN_KEY, "run_end")
            ).groupBy(*SENSOR_KEY)
            affected_ranges = scratch.store(
                "spans",
                affected_ranges.agg(
                    F.min("opens").alias("opens"), F.max("closes").alias("closes")
                ),
            )
            new_runs = scratch.store(
                "found",
                find_breach_runs(
                    self._readings_within(affected_ranges, scratch), self._machines
                ),
            )

            if months := self._runs.months_of(
                new_runs.select(*_RUN_KEY).union(stale_runs.select(*_RUN_KEY))
            ):
                runs = (
                    self._runs.read_months(months)
                    .join(stale_runs, _RUN_KEY, "left_anti")
                    .unionByName(new_runs)
                )
                self.alarms.rewrite_months(runs.filter(is_sustained()), months)
                self._runs.rewrite_months(runs, months)

    def _readings_within(self, time_ranges: DataFrame, scratch: Scratch) -> DataFrame:
        """Return readings in each sensor's time range. They are scanned repeatedly, so shuffle joins are materialized."""
        day_micros = F.sequence(
            F.unix_micros(floor_time("opens", DAY)),
            F.unix_micros("closes"),
            F.lit(to_micros(DAY)),
        )
        day_starts = time_ranges.select(
            F.explode(F.transform(day_micros, F.timestamp_micros)).alias(
                READINGS.dated_by
            )
        )
        readings = self._readings.read_parts(self._readings.parts_of(day_starts))
        in_range = F.col("reading_timestamp").between(F.col("opens"), F.col("closes"))
        if can_broadcast(time_ranges):
            return lookup(
                readings, F.broadcast(time_ranges), SENSOR_KEY, "inner"
            ).filter(in_range)
        columns = [
            READINGS.key,
            *SENSOR_KEY,
            "reading_timestamp",
            "value",
            "is_anomaly_flagged",
        ]
        return scratch.store(
            "readings",
            lookup(readings, time_ranges, SENSOR_KEY, "inner")
            .filter(in_range)
            .select(*columns),
        )
