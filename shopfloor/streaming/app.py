"""Wire all streams from one input folder to their tables and checkpoints under one target folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shopfloor.plans.bronze import BronzeTable
from shopfloor.sources.catalog import ORDERS, READINGS, STOPS, TableSpec
from shopfloor.sources.tables import DailyTable, Table, open_table
from shopfloor.streaming import feeds, production, sensors
from shopfloor.streaming.breaches import LiveBreaches

STREAMS_REQUIRING_MACHINES = ("latest_alerts", "sustained_breaches")
STREAMS = (
    "sensor_ingest",
    "sensor_dedup",
    "hourly_rollup",
    "order_upsert",
    "daily_machine_oee",
    *STREAMS_REQUIRING_MACHINES,
)


class Streams:
    """Each method named in ``STREAMS`` returns writers for ``feeds.run``. Each table is written by a single stream."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        target: str,
        max_batch_bytes: int | None = None,
    ):
        self._spark = spark
        self._inbox = input_dir
        self._target = target
        self._max_batch_bytes = max_batch_bytes
        self._checkpoints = f"{target}/checkpoints"
        self.bronze_readings = BronzeTable(spark, f"{target}/bronze", READINGS)
        self.silver_readings = open_table(spark, f"{target}/silver", READINGS)
        self.distinct_readings = open_table(spark, f"{target}/distinct", READINGS)
        self.counted_readings = open_table(spark, f"{target}/counted", READINGS)
        self.hourly_summary = DailyTable(
            spark, f"{target}/sensor_hourly_summary", "hour_start"
        )
        self.alerts = Table(spark, f"{target}/latest_alerts")
        self.current_orders = open_table(spark, f"{target}/current", ORDERS)
        self.daily_oee = production.DailyOee(spark, f"{target}/gold")

    def sensor_ingest(self) -> list[DataStreamWriter]:
        tables = self.bronze_readings, self.silver_readings
        return sensors.ingest(
            self._feed(READINGS), "inbox", *tables, f"{self._checkpoints}/ingest"
        )

    def sensor_dedup(self) -> list[DataStreamWriter]:
        return sensors.deduplicate_readings(
            self._feed(READINGS), self.distinct_readings, f"{self._checkpoints}/dedup"
        )

    def hourly_rollup(self) -> list[DataStreamWriter]:
        tables = self.counted_readings, self.hourly_summary
        return sensors.roll_up_hourly(
            self._feed(READINGS), *tables, f"{self._checkpoints}/hourly"
        )

    def breaches(self, machines: DataFrame) -> LiveBreaches:
        return LiveBreaches(self._spark, f"{self._target}/breaches", machines)

    def sustained_breaches(self, machines: DataFrame) -> list[DataStreamWriter]:
        return self.breaches(machines).follow(
            self._feed(READINGS), f"{self._checkpoints}/breaches"
        )

    def latest_alerts(self, machines: DataFrame) -> list[DataStreamWriter]:
        return sensors.upsert_latest_alerts(
            self._feed(READINGS), machines, self.alerts, f"{self._checkpoints}/alerts"
        )

    def order_upsert(self) -> list[DataStreamWriter]:
        return production.upsert_latest_orders(
            self._feed(ORDERS), self.current_orders, f"{self._checkpoints}/orders"
        )

    def daily_machine_oee(self) -> list[DataStreamWriter]:
        return self.daily_oee.follow(
            self._feed(ORDERS), self._feed(STOPS), f"{self._checkpoints}/oee"
        )

    def _feed(self, spec: TableSpec) -> DataFrame:
        return feeds.read_file_stream(
            self._spark, self._inbox, spec, self._max_batch_bytes
        )
