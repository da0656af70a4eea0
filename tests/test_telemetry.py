"""Test sensor aggregations, alarms and retention."""

from bisect import bisect_left, bisect_right
from unittest import mock

import pytest

from shopfloor.clock import AS_OF
from shopfloor.kpis.selection import Selection
from shopfloor.ml.features import sensor_features
from shopfloor.sources.catalog import MACHINES, ORDERS, READINGS, WORK_ORDERS
from shopfloor.sources.extracts import Extracts
from shopfloor.sources.tables import MonthlyTable, open_table
from shopfloor.telemetry import jobs
from shopfloor.telemetry.alarms import sustained_breaches
from shopfloor.telemetry.orders import build_sensor_profiles
from shopfloor.telemetry.readings import QUANTILES, hourly_summary, get_trusted_readings
from shopfloor.telemetry.retention import IncompleteArchiveError, archive_expired
from tests.rows import (
    BASE_TIME,
    minutes_after_base,
    parse_utc,
    collect_sorted,
    crashing,
    get_executed_plan,
    listed,
    machine,
    order,
    make_reading,
    count_shuffled_rows,
)
from tests.sql_twins import run_sql

MINUTES_PER_WEEK = 7 * 24 * 60


def make_reading_series(*readings: tuple[str, float, float]) -> list[dict]:
    """Build readings with sequential IDs from (sensor type, minute offset, value) tuples."""
    return [
        make_reading(n, minutes_after_base(minute), value, sensor_type=sensor_type)
        for n, (sensor_type, minute, value) in enumerate(readings)
    ]


def test_trusted_readings_keep_first_write_before_filtering_faults(spark, plant):
    rows = make_reading_series(
        ("rpm", 0, 300), ("rpm", 0, 400), ("rpm", 1, -999), ("rpm", 1, 500)
    )
    assert listed(
        get_trusted_readings(
            Extracts(spark, plant({READINGS: rows[::-1]})).raw(READINGS)
        ),
        "value",
    ) == [300]


@pytest.mark.parametrize("summary", ["hourly", "breaches", "profiles", "features"])
def test_readings_are_partially_deduplicated_then_shuffled_once(spark, plant, summary):
    rows = make_reading_series(
        *(("temperature", second / 60, 90) for second in range(5000))
    )
    duplicates = [
        *rows[:1] * 20_000,
        *(rows[1] | {"reading_id": 5000 + i} for i in range(20_000)),
    ]
    source = Extracts(
        spark,
        plant({READINGS: duplicates + rows, MACHINES: [machine()], ORDERS: [order()]}),
    )
    readings_df = source.raw(READINGS)
    result_df = {
        "hourly": lambda: hourly_summary(readings_df),
        "breaches": lambda: sustained_breaches(readings_df, source.raw(MACHINES)),
        "profiles": lambda: build_sensor_profiles(
            source.raw(ORDERS), readings_df, AS_OF
        ),
        "features": lambda: sensor_features(readings_df, source.raw(WORK_ORDERS)),
    }[summary]()
    assert len(rows) <= count_shuffled_rows(result_df) < 1.5 * len(rows)


def test_trusted_readings_keep_first_write_among_many_duplicates(spark, plant):
    rows = [
        *(make_reading(reading_id, value=50) for reading_id in range(2, 9000)),
        make_reading(1),
        *[make_reading(0, minutes_after_base(1), 60)] * 9000,
    ]
    assert collect_sorted(
        get_trusted_readings(Extracts(spark, plant({READINGS: rows})).raw(READINGS)),
        "value",
    ) == [40, 60]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_approximate_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    sql = """SELECT machine_id, sensor_type, list(value::DOUBLE ORDER BY value) AS ordered
             FROM sensor_readings WHERE value NOT IN (-999, 9999) GROUP BY ALL"""
    values_by_sensor = {
        (row["machine_id"], row["sensor_type"]): row["ordered"]
        for row in run_sql(sql, data_dir).to_pylist()
    }
    bands = jobs.sensor_percentile_bands(spark, data_dir).collect()
    assert len(bands) == len(values_by_sensor)
    for band in bands:
        values = values_by_sensor[band.machine_id, band.sensor_type]
        assert (band.reading_count, band.min_value, band.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in QUANTILES.items():
            ranks = range(
                bisect_left(values, band[name]) + 1,
                bisect_right(values, band[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(values)) <= 1 + 0.001 * len(values)
                for rank in ranks
            )


def test_power_breach_must_last_more_than_30_seconds(spark, plant):
    minutes_and_values = [
        (0, 61),
        (0.5, 61),
        (1, 60),
        (29.5, 61),
        (30, 9999),
        (30.5, 70),
    ]
    rows = make_reading_series(
        *(("power", minute, value) for minute, value in minutes_and_values)
    )
    breaches_df = jobs.sustained_breaches(
        spark, plant({MACHINES: [machine(rated_power=50)], READINGS: rows})
    )
    assert listed(
        breaches_df, "run_start", "duration_seconds", "reading_count", "max_value"
    ) == [(minutes_after_base(29.5), 60, 2, 70)]


def test_energy_is_allocated_to_outer_order_after_nested_order_ends(spark, plant):
    orders = [
        order("outer", actual_end=minutes_after_base(100)),
        order(
            "inner",
            actual_start=minutes_after_base(20),
            actual_end=minutes_after_base(40),
        ),
    ]
    rows = make_reading_series(
        ("power", 0, 1), ("power", 20, 2), ("power", 40, 4), ("power", 100, 8)
    )
    data_dir = plant({ORDERS: orders, READINGS: rows})
    assert collect_sorted(
        jobs.order_energy(spark, data_dir), "order_id", "energy_kwh"
    ) == [("inner", 2), ("outer", 5)]
    assert listed(jobs.idle_energy_share(spark, data_dir), "total_kwh", "idle_kwh") == [
        (15, 8)
    ]


@pytest.mark.parametrize(
    ("job", "kind", "before", "on_the_limit", "beyond_it"),
    [
        (jobs.bearing_wear_alerts, "vibration", 2, 2.3, 2.31),
        (jobs.coolant_pump_alerts, "coolant_flow", 20, 18, 17.9),
    ],
)
def test_alert_requires_weekly_change_to_exceed_threshold(
    spark, plant, job, kind, before, on_the_limit, beyond_it
):
    for value, expected_count in ((on_the_limit, 0), (beyond_it, 1)):
        rows = make_reading_series(
            (kind, 0, before),
            ("temperature", 0, 40),
            (kind, MINUTES_PER_WEEK, value),
            ("temperature", MINUTES_PER_WEEK, 41),
        )
        assert job(spark, plant({READINGS: rows})).count() == expected_count


@pytest.mark.parametrize(
    ("swing", "increases"),
    [((1980, 2020), []), ((1979, 2021), [1.1]), ((1100, 3400), [114])],
)
def test_seal_alert_requires_pressure_spread_to_more_than_double_and_includes_outliers(
    spark, plant, swing, increases
):
    rows = make_reading_series(
        *(
            ("pressure", *sample)
            for sample in zip(
                (0, 1, MINUTES_PER_WEEK, MINUTES_PER_WEEK + 1),
                (1990, 2010, *swing),
                strict=True,
            )
        )
    )
    alerts_df = jobs.hydraulic_seal_alerts(spark, plant({READINGS: rows}))
    assert listed(alerts_df, "scatter_increase") == pytest.approx(increases)


@pytest.mark.parametrize(
    "force, vibration, alerts",
    [(1250, 2.4, []), (1300, 2.2, []), (1300, 2.4, [(0.3, 0.2)])],
)
def test_tool_wear_alert_requires_force_and_vibration_above_thresholds(
    spark, plant, force, vibration, alerts
):
    baseline = [
        ("cutting_force", 0, 900),
        ("cutting_force", 60, 1100),
        ("cutting_force", 61, 5),
        ("vibration", 0, 2),
    ]
    rows = make_reading_series(
        *baseline, ("cutting_force", 120, force), ("vibration", 120, vibration)
    )
    actual = listed(
        jobs.tool_wear_alerts(spark, plant({READINGS: rows})),
        "force_increase",
        "vibration_increase",
    )
    assert actual == [pytest.approx(alert) for alert in alerts]


def test_order_energy_excludes_energy_of_unselected_orders(spark, plant):
    inner_order = order(
        "inner",
        actual_start=minutes_after_base(20),
        actual_end=minutes_after_base(40),
        shift_code="SHIFT-B",
    )
    data_dir = plant(
        {
            ORDERS: [order(), inner_order],
            READINGS: make_reading_series(("power", 0, 9), ("power", 20, 2)),
        }
    )
    energy_df = jobs.order_energy(
        spark, data_dir, selection=Selection(shift_code="SHIFT-A"), by=("product_code",)
    )
    assert listed(energy_df, "product_code", "energy_kwh", "kwh_per_good_unit") == [
        ("P1", 9, 0.1)
    ]


@pytest.mark.parametrize(
    "job", [jobs.sensor_latest, jobs.idle_energy_share, jobs.order_energy]
)
def test_date_filter_is_pushed_down_to_readings_scan(spark, plant, configure, job):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    data_dir = plant(
        {
            ORDERS: [order()],
            READINGS: make_reading_series(
                ("power", 0, 1), ("power", MINUTES_PER_WEEK, 2)
            ),
        }
    )
    filtered_df = job(
        spark,
        data_dir,
        selection=Selection(first_day=BASE_TIME.date(), last_day=BASE_TIME.date()),
    )
    assert "GreaterThanOrEqual(reading_timestamp" in get_executed_plan(filtered_df)
    assert filtered_df.count() == 1


class TestRetention:
    OLD = make_reading(1, parse_utc("2025-12-31 23:59"))

    @pytest.fixture(autouse=True)
    def stores(self, spark, plant, tmp_path):
        self.live, self.archive = (
            open_table(spark, f"{tmp_path}/{name}", READINGS)
            for name in ("live", "archive")
        )
        self.deliver = lambda *rows: self.live.append(
            Extracts(spark, plant({READINGS: list(rows)})).raw(READINGS)
        )
        self.deliver(self.OLD, self.OLD, make_reading(2, parse_utc("2026-01-01")))

    def stored(self) -> list[list[int]]:
        return [
            collect_sorted(table.read(), "reading_id")
            for table in (self.live, self.archive)
        ]

    def test_archiving_is_idempotent_after_crash_between_copy_and_delete(self):
        with crashing(MonthlyTable, "rewrite_months"):
            archive_expired(self.live, self.archive, AS_OF)
        assert archive_expired(self.live, self.archive, AS_OF) == [202512]
        assert archive_expired(self.live, self.archive, AS_OF) == []
        assert self.stored() == [[2], [1, 1]]

    def test_late_reading_is_added_to_archived_partition(self):
        archive_expired(self.live, self.archive, AS_OF)
        self.deliver(make_reading(3, parse_utc("2025-12-01")))
        archive_expired(self.live, self.archive, AS_OF)
        assert self.stored() == [[2], [1, 1, 3]]

    def test_live_partition_is_retained_when_archive_is_incomplete(self):
        original_append = self.archive.append
        with mock.patch.object(
            self.archive, "append", lambda df: original_append(df.limit(1))
        ):
            with pytest.raises(IncompleteArchiveError):
                archive_expired(self.live, self.archive, AS_OF)
        assert self.stored() == [[1, 1, 2], [1]]
