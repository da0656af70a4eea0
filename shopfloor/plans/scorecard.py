"""Gold layer: output, downtime, quality and energy per machine and day, refreshed incrementally from silver."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import safe_divide, sum_or_zero
from shopfloor.functions.business import is_complete, is_production_sample
from shopfloor.functions.columns import alias_columns
from shopfloor.functions.dates import start_of_day, utc_date
from shopfloor.kpis.selection import NO_FILTERS, Selection
from shopfloor.operators.frames import decimals_as_doubles, literal_rows, union_all
from shopfloor.plans.bronze import LateDataPolicy
from shopfloor.plans.lake import Lake, run_etl
from shopfloor.sources.catalog import INSPECTIONS, ORDERS, READINGS, STOPS
from shopfloor.sources.extracts import Source
from shopfloor.sources.tables import MonthlyTable, month_partition_expr
from shopfloor.telemetry.readings import (
    first_writes,
    is_measurement,
    value_for_sensor_type,
)

# The event time column that determines the KPI date for each table.
DATE_COLUMN_BY_SPEC = {
    ORDERS: "actual_end",
    STOPS: "downtime_start",
    INSPECTIONS: "inspection_timestamp",
    READINGS: "reading_timestamp",
}

_TELEMETRY_METRICS_SCHEMA = (
    "machine_id string, kpi_date date, energy_kwh double, reading_count bigint"
)


def daily_scorecard(
    orders: DataFrame,
    stops: DataFrame,
    inspections: DataFrame,
    readings: DataFrame,
    precomputed_df: DataFrame | None = None,
) -> DataFrame:
    """Compute KPIs for each machine-day with a completed order, stop, inspection or reading.

    ``precomputed_df`` holds existing scorecard rows for days not in ``readings``. Their telemetry metrics are reused.
    """
    if precomputed_df is None:
        precomputed_df = literal_rows(
            readings.sparkSession, [], _TELEMETRY_METRICS_SCHEMA
        )
    reused_metrics_df = precomputed_df.filter(F.col("reading_count") > 0).select(
        "machine_id", "kpi_date", "energy_kwh", "reading_count"
    )
    sample_columns = {
        name: F.when(is_production_sample(), F.col(name))
        for name in ("defects_found", "sample_size")
    }
    energy = F.when(is_measurement(), value_for_sensor_type("power")).cast(
        READINGS.schema["value"].dataType
    )
    # Non-power readings are only counted, so their values and write order do not need to be shuffled.
    write_order = F.when(
        F.col("sensor_type") == "power", F.col("reading_id")
    ).otherwise(0)
    power_columns = {
        "value": value_for_sensor_type("power"),
        "reading_id": write_order,
        "is_anomaly_flagged": F.lit(False),
    }
    events = {
        ORDERS: (
            orders.filter(is_complete() & F.col("actual_end").isNotNull()),
            ["good_units"],
        ),
        STOPS: (
            stops,
            ["downtime_minutes", F.col("downtime_end").isNull().alias("is_open")],
        ),
        INSPECTIONS: (inspections, alias_columns(sample_columns)),
        READINGS: (
            first_writes(readings.withColumns(power_columns)),
            [energy.alias("kwh"), "sensor_type"],
        ),
    }
    events_df = union_all(
        df.select(
            "machine_id",
            utc_date(DATE_COLUMN_BY_SPEC[spec]).alias("kpi_date"),
            *measures,
        )
        for spec, (df, measures) in events.items()
    )
    return decimals_as_doubles(
        union_all([events_df, reused_metrics_df])
        .groupBy("machine_id", "kpi_date")
        .agg(
            sum_or_zero("good_units").alias("good_units"),
            sum_or_zero("downtime_minutes").alias("downtime_minutes"),
            F.count_if("is_open").alias("open_stops"),
            safe_divide(F.sum("defects_found"), F.sum("sample_size")).alias(
                "defect_rate"
            ),
            (sum_or_zero("kwh") + sum_or_zero("energy_kwh")).alias("energy_kwh"),
            (F.count("sensor_type") + sum_or_zero("reading_count")).alias(
                "reading_count"
            ),
        )
    )


class Scorecard:
    """A lake's materialized scorecard. Every step is idempotent and can be restarted after a failure at any point."""

    def __init__(self, lake: Lake):
        self._lake = lake
        self._table = MonthlyTable(
            lake.spark, f"{lake.root}/gold/machine_scorecard", start_of_day("kpi_date")
        )

    def load(self, source: Source) -> None:
        """Ingest new rows, including late arrivals and newly closed stops, then call ``refresh``."""
        late_data = LateDataPolicy(by_arrival=True, reread_open=True)
        run_etl(
            source,
            self._lake,
            ("bronze", "silver"),
            list(DATE_COLUMN_BY_SPEC),
            late_data=late_data,
        )
        self.refresh()

    def refresh(self) -> None:
        """Recompute the months that changed in silver. Telemetry is recomputed only for days with changed readings."""
        self._lake.refresh(self._table, DATE_COLUMN_BY_SPEC, self._compute)

    def read(self, selection: Selection = NO_FILTERS) -> DataFrame:
        """Return the stored rows for the selected dates and machine."""
        return selection.apply(
            self._table.read() if self._table.exists() else self._compute(set()),
            "kpi_date",
        )

    def _compute(self, months: set[int]) -> DataFrame:
        ended_orders = self._lake.current(ORDERS).filter(
            month_partition_expr(DATE_COLUMN_BY_SPEC[ORDERS]).isin(*months)
        )
        stops, inspections, readings = (
            self._lake.read_months(spec, months)
            for spec in (STOPS, INSPECTIONS, READINGS)
        )
        if not (unchanged_days := self._settled_days(readings)):
            return daily_scorecard(ended_orders, stops, inspections, readings)
        changed_readings = readings.filter(
            ~utc_date(DATE_COLUMN_BY_SPEC[READINGS]).isin(unchanged_days)
        )
        precomputed_df = self._table.read_months(months).filter(
            F.col("kpi_date").isin(unchanged_days)
        )
        return daily_scorecard(
            ended_orders, stops, inspections, changed_readings, precomputed_df
        )

    def _settled_days(self, readings: DataFrame) -> list[date]:
        """Return the dates with no readings loaded since the scorecard's last checkpoint."""
        if not (checkpoint := self._table.progress(READINGS.name)):
            return []
        day_status_df = readings.groupBy(utc_date(DATE_COLUMN_BY_SPEC[READINGS])).agg(
            F.max(self._lake.changed_at) <= checkpoint
        )
        return [day for day, is_unchanged in day_status_df.collect() if is_unchanged]
