"""Telemetry streams. Each returns writers for ``feeds.run`` that checkpoint to ``checkpoint_dir``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopfloor.functions.dates import (
    HOUR,
    floor_time,
    to_micros,
    micros_between,
    utc_date,
)
from shopfloor.operators.dedupe import latest_per_key
from shopfloor.operators.lookup import lookup
from shopfloor.operators.merge import append_new_keys, insert_if_absent, upsert
from shopfloor.plans import bronze, silver
from shopfloor.sources.catalog import READINGS
from shopfloor.sources.folders import Scratch
from shopfloor.sources.tables import DailyTable, Table
from shopfloor.telemetry.readings import SENSOR_KEY, is_measurement, value_statistics
from shopfloor.validation.quarantine import CLOCK_TOLERANCE

MAX_LATENESS = 24 * HOUR

_SENSOR_HOUR_KEY = [*SENSOR_KEY, "hour_start"]


def ingest(
    readings: DataFrame,
    source_name: str,
    bronze_table: Table,
    silver_table: Table,
    checkpoint_dir: str,
) -> list[DataStreamWriter]:
    """Append all raw rows to bronze and deduplicated readings to silver, including late and out-of-order data.

    A watermark would drop late readings, so duplicates are detected against stored partitions, not streaming state.
    """

    def write_silver_batch(batch_df: DataFrame, _batch_id: int) -> None:
        typed_df = silver.type_values(bronze.add_load_metadata(batch_df, source_name))
        silver.check(READINGS, typed_df)
        insert_if_absent(silver_table, typed_df, READINGS.identity)

    bronze_df = bronze.add_load_metadata(readings, source_name, F.current_timestamp())
    return [
        bronze_table.append_stream(bronze_df).option(
            "checkpointLocation", f"{checkpoint_dir}/bronze"
        ),
        readings.writeStream.foreachBatch(write_silver_batch).option(
            "checkpointLocation", f"{checkpoint_dir}/silver"
        ),
    ]


def reconcile(bronze_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Compare row counts by day and sensor type, with silver's value range and count of rows over an hour late."""
    group_keys = ["reading_date", "sensor_type"]
    dated_bronze, dated_silver = (
        df.withColumn(group_keys[0], utc_date("reading_timestamp"))
        for df in (bronze_df, silver_df)
    )
    silver_stats = dated_silver.groupBy(*group_keys).agg(
        F.count("*").alias("silver_rows"),
        F.count_if(
            micros_between("reading_timestamp", "received_at") > to_micros(HOUR)
        ).alias("late_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    bronze_stats = dated_bronze.groupBy(*group_keys).agg(
        F.count("*").alias("bronze_rows")
    )
    return bronze_stats.join(silver_stats, group_keys, "full").fillna(
        0, ["bronze_rows", "silver_rows", "late_rows"]
    )


def drop_late_readings(
    readings: DataFrame, max_lateness: timedelta = MAX_LATENESS
) -> DataFrame:
    """Keep on-time readings. Lateness uses each row's arrival time, so it is independent of batch boundaries."""
    delay_micros = micros_between("reading_timestamp", "received_at")
    return readings.filter(
        delay_micros.between(-to_micros(CLOCK_TOLERANCE), to_micros(max_lateness))
    )


def deduplicate_readings(
    readings: DataFrame,
    table: DailyTable,
    checkpoint_dir: str,
    max_lateness: timedelta = MAX_LATENESS,
) -> list[DataStreamWriter]:
    """Append on-time readings, deduplicated by sensor and timestamp.

    The table serves as the state: each batch is compared with existing rows for the affected sensor-hours. This is
    cheaper than a state store entry per reading, and reduces heavily duplicated input before the shuffle.
    """

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Scratch(table.spark) as scratch:
            _AffectedSensorHours(batch_df, table, scratch).add_unseen(
                [*SENSOR_KEY, "reading_timestamp"]
            )

    return [
        drop_late_readings(readings, max_lateness)
        .writeStream.foreachBatch(append_batch)
        .option("checkpointLocation", checkpoint_dir)
    ]


def roll_up_hourly(
    readings: DataFrame,
    measurements_table: DailyTable,
    summary_table: Table,
    checkpoint_dir: str,
    max_lateness: timedelta = MAX_LATENESS,
) -> list[DataStreamWriter]:
    """Maintain hourly statistics of on-time measurements. Each hour is written immediately and updated as data arrives.

    ``measurements_table`` holds the deduplicated measurements. Only affected sensor-hours are recomputed from it.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Scratch(measurements_table.spark) as scratch:
            affected_hours = _AffectedSensorHours(batch_df, measurements_table, scratch)
            affected_hours.add_unseen([READINGS.key])
            upsert(summary_table, affected_hours.statistics(), _SENSOR_HOUR_KEY)

    measurements = drop_late_readings(readings.filter(is_measurement()), max_lateness)
    projected_df = measurements.select(
        READINGS.key, *SENSOR_KEY, "reading_timestamp", "value", "is_anomaly_flagged"
    )
    return [
        projected_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint_dir
        )
    ]


def upsert_latest_alerts(
    readings: DataFrame, machines: DataFrame, table: Table, checkpoint_dir: str
) -> list[DataStreamWriter]:
    """Upsert the latest anomaly-flagged reading for each sensor on a known machine. The table is the only state."""
    reading_columns = ["reading_id", "reading_timestamp", "value"]
    version_columns = ["reading_timestamp", "reading_id"]

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        enriched_df = lookup(
            latest_per_key(batch_df, SENSOR_KEY, version_columns),
            machines,
            "machine_id",
            "inner",
        )
        upsert(
            table,
            enriched_df.select(
                *SENSOR_KEY, "machine_name", "line_code", "plant_code", *reading_columns
            ),
            SENSOR_KEY,
            version_columns,
        )

    alerts = readings.filter("is_anomaly_flagged").select(*SENSOR_KEY, *reading_columns)
    return [
        alerts.writeStream.foreachBatch(upsert_batch).option(
            "checkpointLocation", checkpoint_dir
        )
    ]


class _AffectedSensorHours:
    """The distinct sensor-hours in a batch, materialized so that Spark has size statistics for join planning."""

    def __init__(self, batch_df: DataFrame, table: DailyTable, scratch: Scratch):
        self._batch, self._table = batch_df, table
        self._hours = scratch.store(
            "hours", self._with_hour(batch_df).select(*_SENSOR_HOUR_KEY).distinct()
        )
        self._days = table.parts_of(
            self._hours.withColumnRenamed("hour_start", "reading_timestamp")
        )
        table.recover()
        table.schema = batch_df.schema

    def statistics(self) -> DataFrame:
        """Aggregate before joining to avoid shuffling raw readings. Spark pushes the join down if there are few hours."""
        return self._touched(
            self._stored_days().groupBy(*_SENSOR_HOUR_KEY).agg(*value_statistics())
        )

    def add_unseen(self, keys: list[str]) -> None:
        existing_df = (
            self._touched(self._stored_days()) if self._table.exists() else None
        )
        append_new_keys(self._table, self._batch, keys, existing_df)

    def _stored_days(self) -> DataFrame:
        return self._with_hour(self._table.read_parts(self._days))

    def _touched(self, df: DataFrame) -> DataFrame:
        return df.join(self._hours, _SENSOR_HOUR_KEY, "left_semi")

    @staticmethod
    def _with_hour(readings: DataFrame) -> DataFrame:
        return readings.withColumn("hour_start", floor_time("reading_timestamp", HOUR))
