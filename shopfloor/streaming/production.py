"""Order and downtime streams. Each returns writers for ``feeds.run`` that checkpoint to ``checkpoint_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopfloor.functions.dates import start_of_day
from shopfloor.operators.dedupe import latest_per_key
from shopfloor.operators.frames import union_all
from shopfloor.operators.merge import (
    find_new_rows,
    merge_rows,
    find_existing_rows,
    upsert,
    upsert_staged,
)
from shopfloor.plans.gold import DAILY_OEE, daily_machine_oee
from shopfloor.sources.catalog import ORDERS, STOPS
from shopfloor.sources.tables import UNDATED_PARTITION, MonthlyTable, StagedRows, Table

_ORDER_KEY = [ORDERS.key]
_VERSION = ["updated_at"]


def upsert_latest_orders(
    order_changes: DataFrame, table: Table, checkpoint_dir: str
) -> list[DataStreamWriter]:
    """Upsert the latest version of each order, tolerating duplicate and out-of-order updates."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert(
            table, latest_per_key(batch_df, _ORDER_KEY, _VERSION), _ORDER_KEY, _VERSION
        )

    return [
        order_changes.writeStream.foreachBatch(upsert_batch).option(
            "checkpointLocation", checkpoint_dir
        )
    ]


class DailyOee:
    """Incrementally maintains the daily OEE gold table and its source tables, orders and stops."""

    def __init__(self, spark: SparkSession, folder: str):
        self.orders = MonthlyTable(
            spark, f"{folder}/{ORDERS.name}", "actual_start", ORDERS.schema
        )
        self.stops = MonthlyTable(
            spark, f"{folder}/{STOPS.name}", "downtime_start", STOPS.schema
        )
        self.gold = MonthlyTable(
            spark, f"{folder}/{DAILY_OEE}", start_of_day("production_date")
        )

    def read(self) -> DataFrame:
        """Read the gold table, which is empty until an order has started."""
        return (
            self.gold.read()
            if self.gold.exists()
            else daily_machine_oee(self.orders.read(), self.stops.read())
        )

    def follow(
        self, order_changes: DataFrame, stops: DataFrame, checkpoint_dir: str
    ) -> list[DataStreamWriter]:
        """Union both streams into one query so that the tables have a single writer."""
        streams = {"order": order_changes, "stop": stops}
        combined_df = union_all(
            df.select(F.struct("*").alias(name)) for name, df in streams.items()
        )

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self.apply(
                *(
                    batch_df.filter(F.col(name).isNotNull()).select(f"{name}.*")
                    for name in streams
                )
            )

        return [
            combined_df.writeStream.foreachBatch(process_batch).option(
                "checkpointLocation", checkpoint_dir
            )
        ]

    def apply(self, order_changes: DataFrame, stops: DataFrame) -> None:
        """Process a micro-batch, recomputing only the affected month partitions.

        Gold is written first. Upserting a corrected order overwrites its previous date, so if orders were written
        first, a restart could leave that date's OEE stale.
        """
        self.stops.recover()
        with (
            self.orders.stage(
                latest_per_key(order_changes, _ORDER_KEY, _VERSION)
            ) as changed_orders,
            self.stops.stage(
                find_new_rows(self.stops, stops, STOPS.identity)
            ) as new_stops,
        ):
            self._refresh_gold(changed_orders, new_stops)
            upsert_staged(self.orders, changed_orders, _ORDER_KEY, _VERSION)
            self.stops.append_staged(new_stops)

    def _refresh_gold(self, changed_orders: StagedRows, new_stops: StagedRows) -> None:
        previous_order_months = self.orders.months_of(
            find_existing_rows(self.orders, changed_orders.rows, _ORDER_KEY)
        )
        affected_months = {
            *previous_order_months,
            *changed_orders.months(),
            *new_stops.months(),
        }
        if dated_months := affected_months - {UNDATED_PARTITION}:
            orders = merge_rows(
                self.orders.read_months(affected_months),
                changed_orders.rows,
                _ORDER_KEY,
                _VERSION,
            )
            stops = self.stops.read_months(affected_months).unionByName(new_stops.rows)
            self.gold.rewrite_months(daily_machine_oee(orders, stops), dated_months)
