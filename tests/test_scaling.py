"""Test shuffle counts, shuffle volume and task sizing for loads and telemetry aggregations."""

import re
from contextlib import ExitStack
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shopfloor.ml import joint_baseline
from shopfloor.operators import merge, sizing
from shopfloor.plans import bronze, inbox, scorecard, silver
from shopfloor.plans.lake import Lake, run_etl
from shopfloor.sources.catalog import INSPECTIONS, MACHINES, READINGS, STOPS
from shopfloor.sources.extracts import Extracts
from shopfloor.sources.tables import DailyTable
from shopfloor.streaming import feeds
from shopfloor.streaming.app import Streams
from shopfloor.streaming.breaches import LiveBreaches
from shopfloor.telemetry import alarms, precursors
from shopfloor.warehouse.build import Warehouse
from tests.rows import (
    BASE_TIME,
    minutes_after_base,
    collect_sorted,
    get_executed_plan,
    make_inspection,
    machine,
    make_reading,
    count_shuffled_rows,
    stop,
)

DAY = 24 * 60


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, f"{tmp_path}/lake")


@pytest.fixture
def shuffles_into():
    """Yield a function that returns the shuffle count of each write staged so far for a table."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def record_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        plans[path.replace("/_pending", "")] = get_executed_plan(writer._df)
        original_write(writer, path, **options)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield lambda table: [
            count_shuffles(plan) for path, plan in plans.items() if table in path
        ]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange\b", plan))


def test_scorecard_shuffles_only_days_with_new_readings(spark, plant, lake):
    initial_readings = [
        make_reading(day, minutes_after_base(day * DAY), 10, sensor_type="power")
        for day in (1, 2, 3)
    ]
    late_reading = make_reading(
        0,
        minutes_after_base(2 * DAY),
        7,
        sensor_type="power",
        received_at=minutes_after_base(4 * DAY),
    )
    daily_scorecard = scorecard.Scorecard(lake)
    daily_scorecard.load(Extracts(spark, plant({READINGS: initial_readings})))
    with mock.patch.object(
        scorecard, "first_writes", wraps=scorecard.first_writes
    ) as first_writes_spy:
        daily_scorecard.load(
            Extracts(
                spark,
                plant(
                    {
                        READINGS: [*initial_readings, late_reading],
                        STOPS: [stop(downtime_start=minutes_after_base(DAY))],
                    }
                ),
            )
        )
    assert first_writes_spy.call_args.args[0].count() == 2
    daily_kpis = collect_sorted(
        daily_scorecard.read(), "kpi_date", "energy_kwh", "reading_count", "open_stops"
    )
    assert [row[1:] for row in daily_kpis] == [(10, 1, 1), (7, 1, 0), (10, 1, 0)]


@pytest.mark.parametrize("key", [-1, 63, 2**62, None])
def test_key_is_deduplicated_across_daily_partitions(spark, frame, tmp_path, key):
    df = frame(
        [(key, BASE_TIME, 1), (key, minutes_after_base(DAY), 2), (62, BASE_TIME, 3)],
        "id bigint, time timestamp, version int",
    )
    assert collect_sorted(
        DailyTable(spark, str(tmp_path), "time").deal(df, ["id"], [F.desc("time")]),
        "version",
    ) == [2, 3]


@pytest.mark.parametrize("few", [0, 100])
def test_upsert_result_is_independent_of_broadcast_threshold(
    spark, frame, tmp_path, few
):
    table = DailyTable(spark, f"{tmp_path}/table", "time")
    schema = "id int, time timestamp, version int"
    table.append(
        frame(
            [
                (None, BASE_TIME, 1),
                (1, BASE_TIME, 1),
                (2, BASE_TIME, 5),
                (3, BASE_TIME, 1),
            ],
            schema,
        )
    )
    updates_df = frame(
        [
            (None, BASE_TIME, 2),
            (1, minutes_after_base(DAY), 2),
            (2, BASE_TIME, 2),
            (4, minutes_after_base(2 * DAY), 2),
        ],
        schema,
    )
    with mock.patch.object(merge, "MAX_BROADCAST_ROWS", few):
        merge.upsert(table, updates_df, ["id"], ["version"])
    assert collect_sorted(table.read(), "id", "version") == [
        (None, 2),
        (1, 2),
        (2, 5),
        (3, 1),
        (4, 2),
    ]


def test_sensor_fact_loads_from_silver_without_shuffle(
    spark, plant, lake, tmp_path, shuffles_into
):
    rows = [make_reading(1), make_reading(2, minutes_after_base(DAY), machine_id="M9")]
    run_etl(
        Extracts(spark, plant({READINGS: rows, MACHINES: [machine()]})),
        lake,
        specs=[MACHINES, READINGS],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    original_conf = spark.conf.getAll
    warehouse.build(lake, ["dim_machine", "fact_sensor_readings"])
    assert collect_sorted(
        warehouse["fact_sensor_readings"], "reading_id", "machine_key"
    ) == [(1, 1), (2, None)]
    assert shuffles_into("fact_sensor_readings") == [0]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("threshold", ["10m", -1])
def test_live_alarms_write_each_batch_with_one_shuffle(
    spark, plant, configure, tmp_path, shuffles_into, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    live_breaches = LiveBreaches(
        spark,
        f"{tmp_path}/live",
        Extracts(spark, plant({MACHINES: [machine()]})).raw(MACHINES),
    )
    for minutes in ([1, 1, 9], [5]):
        live_breaches.apply(
            Extracts(
                spark,
                plant(
                    {
                        READINGS: [
                            make_reading(n, minutes_after_base(n), 90) for n in minutes
                        ]
                    }
                ),
            ).raw(READINGS)
        )
    assert collect_sorted(live_breaches.alarms.read(), "reading_count") == [3]
    assert shuffles_into("live/sensor_readings") == [1, 1]


def test_joint_baseline_sensor_pivot_adds_no_extra_shuffle(spark, plant):
    rows = [
        make_reading(1),
        make_reading(2, value=3, sensor_type="vibration"),
        make_reading(3, minutes_after_base(60), 50),
    ]
    pivoted_df = joint_baseline.moments(
        Extracts(spark, plant({READINGS: rows})).raw(READINGS)
    )
    assert count_shuffles(get_executed_plan(pivoted_df)) == 1
    assert collect_sorted(pivoted_df, "temperature", "vibration") == [
        (40, 3),
        (50, None),
    ]


def test_alarm_threshold_lookup_avoids_shuffle_for_small_machine_table(
    spark, plant, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    rows = [
        make_reading(minute, minutes_after_base(minute), 90) for minute in range(100)
    ]
    source = Extracts(spark, plant({READINGS: rows, MACHINES: [machine()]}))
    breaches_df = alarms.sustained_breaches(source.raw(READINGS), source.raw(MACHINES))
    assert count_shuffled_rows(breaches_df) < 1.5 * len(rows)
    assert collect_sorted(breaches_df, "reading_count") == [100]


def test_silver_deduplicates_and_partitions_in_one_shuffle(
    spark, plant, lake, shuffles_into
):
    tables = {
        READINGS: [make_reading(1)] * 2,
        STOPS: [stop()] * 2,
        INSPECTIONS: [make_inspection(created_at=BASE_TIME)] * 2,
    }
    run_etl(Extracts(spark, plant(tables)), lake, ("bronze", "silver"), list(tables))
    for spec in tables:
        assert lake.silver(spec).count() == 1
        assert shuffles_into(f"silver/{spec.name}") == [1]


@pytest.mark.parametrize("load", ["increment", "full_refresh", "feed"])
def test_silver_sizes_bronze_scan_tasks_by_row_count(
    spark, plant, lake, monkeypatch, load
):
    for module in (sizing, bronze):
        monkeypatch.setattr(module, "MAX_ROWS_PER_TASK", 10, raising=False)
    rows = [
        make_reading(i, minutes_after_base(i))
        for i in range(30 * spark.sparkContext.defaultParallelism)
    ]
    original_clean = silver.clean
    partition_row_counts = []
    original_conf = spark.conf.getAll

    def record_counts_and_clean(spec, bronze_df, dealt_for=None):
        partition_row_counts.extend(
            collect_sorted(bronze_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return original_clean(spec, bronze_df, dealt_for)

    monkeypatch.setattr(silver, "clean", record_counts_and_clean)
    source = Extracts(spark, plant({READINGS: rows}))
    if load == "feed":
        run_etl(source, lake, ["silver"], [MACHINES])
        inbox._ingest_batch(lake, READINGS, "batch-0", source.raw(READINGS))
    else:
        run_etl(
            source,
            lake,
            ("bronze", "silver"),
            [READINGS],
            full_refresh=load == "full_refresh",
        )
    assert max(partition_row_counts) == 10
    assert lake.silver(READINGS).count() == len(rows)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("chosen", [None, "3"])
def test_small_load_preserves_scan_parallelism_of_concurrent_large_load(
    spark, configure, chosen
):
    conf_key = "spark.sql.files.minPartitionNum"
    configure({conf_key: chosen} if chosen else {})
    with ExitStack() as earlier_load:
        earlier_load.enter_context(sizing.scans_sized_for(spark, 1))
        with sizing.scans_sized_for(
            spark, 1000 * sizing.MAX_ROWS_PER_TASK
        ), sizing.scans_sized_for(spark, 1):
            earlier_load.close()
            assert spark.conf.get(conf_key, None) == (chosen or "1000")
    assert spark.conf.get(conf_key, None) == chosen


def estimate_readings_per_task(spark, summarize) -> float:
    """Estimate rows per task for ten million readings from the partition count in the aggregation's plan."""
    readings_df = spark.range(10_000_000).selectExpr(
        "id AS reading_id",
        "string(id % 100) AS machine_id",
        "'temperature' AS sensor_type",
        "timestamp_seconds(id) AS reading_timestamp",
        "cast(40 AS decimal(14, 6)) AS value",
        "false AS is_anomaly_flagged",
    )
    repartition_match = re.search(
        r"hour_start#\d+, (\d+)\), REPARTITION",
        get_executed_plan(summarize(readings_df)),
    )
    return readings_df.count() / int(repartition_match[1])


def test_pump_alerts_scale_task_count_with_input_size(spark):
    assert estimate_readings_per_task(spark, precursors.coolant_pump_wear) <= 500_000


def test_hourly_rollup_writes_each_batch_with_one_shuffle(
    spark, plant, tmp_path, shuffles_into
):
    streams = Streams(spark, f"{tmp_path}/inbox", f"{tmp_path}/target")
    for ids in ([1, 1, 3], [2]):
        batch_df = Extracts(
            spark, plant({READINGS: [make_reading(n, value=n) for n in ids]})
        ).raw(READINGS)
        batch_df.write.parquet(f"{tmp_path}/inbox/{READINGS.name}", mode="append")
        feeds.run(streams.hourly_rollup())
    assert collect_sorted(
        streams.hourly_summary.read(), "reading_count", "mean_value"
    ) == [(3, 2)]
    assert shuffles_into("counted/sensor_readings") == [1, 1]


def test_bearing_alerts_scale_task_count_with_input_size(spark):
    assert estimate_readings_per_task(spark, precursors.bearing_wear) <= 500_000
