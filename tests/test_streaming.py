"""Test streaming queries across micro-batches, restarts and mid-batch crashes."""

from datetime import date, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from shopfloor.session import RECOMMENDED_SETTINGS
from shopfloor.sources.catalog import MACHINES, ORDERS, READINGS, STOPS
from shopfloor.sources.extracts import Extracts
from shopfloor.sources.tables import Table
from shopfloor.streaming import feeds, sensors
from shopfloor.streaming.app import Streams
from tests.rows import (
    BASE_TIME,
    minutes_after_base,
    parse_utc,
    collect_sorted,
    crashing,
    machine,
    order,
    make_reading,
    stop,
)

DAY = 24 * 60


@pytest.fixture
def deliver(spark, configure, tmp_path):
    """Return a function that writes inbox files, simulates a restart and runs a stream until it catches up."""
    configure({**RECOMMENDED_SETTINGS, "spark.sql.shuffle.partitions": 2})
    file_ids = count()
    for spec in (ORDERS, STOPS, READINGS):
        (tmp_path / spec.name).mkdir()

    def write_and_run(stream_factory, tables: dict) -> Streams:
        for spec, rows in tables.items():
            table = pa.Table.from_pylist(rows, to_arrow_schema(spec.schema))
            pq.write_table(table, tmp_path / spec.name / f"{next(file_ids)}.parquet")
        streams = Streams(spark, str(tmp_path), f"{tmp_path}/target")
        feeds.run(stream_factory(streams))
        return streams

    return write_and_run


def test_ingest_keeps_very_late_readings_and_is_idempotent_after_crash(deliver):
    deliver(Streams.sensor_ingest, {READINGS: [make_reading(1), make_reading(1)]})
    with crashing(Table, "_apply"):
        deliver(
            Streams.sensor_ingest,
            {
                READINGS: [
                    make_reading(1),
                    make_reading(2, parse_utc("2025-01-01"), received_at=BASE_TIME),
                ]
            },
        )
    streams = deliver(Streams.sensor_ingest, {})
    summary_df = sensors.reconcile(
        streams.bronze_readings.read(), streams.silver_readings.read()
    )
    assert collect_sorted(summary_df, "bronze_rows", "silver_rows", "late_rows") == [
        (1, 1, 1),
        (3, 1, 0),
    ]
    assert collect_sorted(streams.bronze_readings.read(), "_source") == ["inbox"] * 4


def test_dedup_keeps_one_on_time_reading_per_timestamp_across_restarts_and_crash(
    deliver,
):
    deliver(
        Streams.sensor_dedup,
        {READINGS: [make_reading(1, minutes_after_base(5), received_at=BASE_TIME)] * 2},
    )
    minute_offsets = {2: 5, 3: -DAY, 4: -DAY - 1, 5: 6}
    readings = [
        make_reading(reading_id, minutes_after_base(minutes), received_at=BASE_TIME)
        for reading_id, minutes in minute_offsets.items()
    ]
    with crashing(Table, "_apply"):
        deliver(Streams.sensor_dedup, {READINGS: readings})
    assert collect_sorted(
        deliver(Streams.sensor_dedup, {}).distinct_readings.read(), "reading_id"
    ) == [1, 3]


def test_clock_skew_does_not_drop_reading_at_lateness_threshold(deliver):
    for reading_id, minutes in enumerate([5, 5, -DAY]):
        streams = deliver(
            Streams.hourly_rollup,
            {
                READINGS: [
                    make_reading(
                        reading_id, minutes_after_base(minutes), received_at=BASE_TIME
                    )
                ]
            },
        )
    assert collect_sorted(streams.hourly_summary.read(), "reading_count") == [1, 2]


def test_hourly_rollup_writes_immediately_and_updates_exactly_once_after_crash(deliver):
    streams = deliver(Streams.hourly_rollup, {READINGS: [make_reading(1, value=40)]})
    assert collect_sorted(
        streams.hourly_summary.read(), "reading_count", "stddev_value"
    ) == [(1, None)]
    with crashing(Table, "_apply"):
        deliver(
            Streams.hourly_rollup,
            {
                READINGS: [
                    make_reading(1, value=40),
                    make_reading(2, value=50),
                    make_reading(3, value=9999),
                ]
            },
        )
    hourly_df = deliver(Streams.hourly_rollup, {}).hourly_summary.read()
    assert collect_sorted(hourly_df, "hour_start", "reading_count", "mean_value") == [
        (parse_utc("2026-03-10 06:00"), 2, 45)
    ]


def test_late_arriving_alert_does_not_overwrite_newer_alert(spark, plant, deliver):
    machines_df = Extracts(spark, plant({MACHINES: [machine()]})).current(MACHINES)
    for reading_id, minutes, is_flagged in (
        (1, 0, True),
        (2, 10, True),
        (3, 5, True),
        (4, 20, False),
    ):
        reading = make_reading(
            reading_id, minutes_after_base(minutes), is_anomaly_flagged=is_flagged
        )
        streams = deliver(
            lambda app: app.latest_alerts(machines_df), {READINGS: [reading]}
        )
    assert collect_sorted(streams.alerts.read(), "reading_id", "machine_name") == [
        (2, "Lathe")
    ]


def test_late_readings_merge_split_and_retract_breaches_despite_crash(
    spark, plant, deliver
):
    machines_df = Extracts(spark, plant({MACHINES: [machine()]})).current(MACHINES)
    timestamps = [
        parse_utc("2026-02-28 23:56") + timedelta(minutes=offset) for offset in range(9)
    ]

    def ingest_and_get_breaches(*readings: dict) -> list:
        streams = deliver(
            lambda app: app.sustained_breaches(machines_df), {READINGS: list(readings)}
        )
        return collect_sorted(
            streams.breaches(machines_df).alarms.read(), "run_start", "reading_count"
        )

    assert ingest_and_get_breaches(
        make_reading(5, timestamps[0], 90), make_reading(6, timestamps[8], 90)
    ) == [(timestamps[0], 1), (timestamps[8], 1)]
    assert ingest_and_get_breaches(make_reading(7, timestamps[4], 90)) == [
        (timestamps[0], 3)
    ]
    with crashing(Table, "_commit", after_calls=2):
        ingest_and_get_breaches(
            make_reading(8, timestamps[6], 40), make_reading(1, timestamps[0], 40)
        )
    assert ingest_and_get_breaches() == [(timestamps[4], 1), (timestamps[8], 1)]


def test_order_upsert_keeps_latest_version_including_nulls(deliver):
    for version in (
        order(updated_at=minutes_after_base(1)),
        order(updated_at=minutes_after_base(2), actual_start=None),
        order(good_units=1),
    ):
        streams = deliver(Streams.order_upsert, {ORDERS: [version]})
    assert collect_sorted(
        streams.current_orders.read(), "updated_at", "actual_start", "good_units"
    ) == [(minutes_after_base(2), None, 90)]


def test_stale_version_does_not_restore_daily_oee_for_reset_order(deliver):
    for version in (
        order(actual_start=None, updated_at=minutes_after_base(1)),
        order(),
    ):
        streams = deliver(Streams.daily_machine_oee, {ORDERS: [version]})
    assert streams.daily_oee.read().isEmpty()


@pytest.mark.parametrize("tables_written", [0, 1, 2])
def test_corrected_order_is_removed_from_original_date_after_crash_at_any_commit(
    deliver, tables_written
):
    corrected_start = parse_utc("2026-02-03 08:00")
    deliver(Streams.daily_machine_oee, {ORDERS: [order()]})
    batch = {
        ORDERS: [order(actual_start=corrected_start, updated_at=minutes_after_base(1))],
        STOPS: [stop(downtime_start=corrected_start, downtime_minutes=144)],
    }
    with crashing(Table, "_commit", after_calls=tables_written):
        deliver(Streams.daily_machine_oee, batch)
    gold_df = deliver(
        Streams.daily_machine_oee, {ORDERS: [order()], STOPS: batch[STOPS]}
    ).daily_oee.read()
    assert collect_sorted(gold_df, "production_date", "oee_percentage") == [
        (date(2026, 2, 3), 68.85)
    ]
