"""Tests for the engineering KPIs against hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from shopfloor.kpis import jobs
from shopfloor.kpis.output import compute_on_time_rate
from shopfloor.kpis.selection import Selection
from shopfloor.kpis.shifts import shift_at
from shopfloor.sources.catalog import (
    INSPECTIONS,
    MACHINES,
    ORDERS,
    PM_SCHEDULES,
    PRODUCTS,
    STOPS,
    WORK_ORDERS,
)
from tests.rows import (
    minutes_after_base,
    parse_utc,
    collect_sorted,
    make_inspection,
    listed,
    machine,
    order,
    product,
    stop,
    work_order,
)


def make_measurement_series(*subgroups: list[str]) -> dict:
    """Build input tables for one series, with measurements seven hours apart so subgroups span multiple days."""
    measurements = [Decimal(value) for subgroup in subgroups for value in subgroup]
    inspections = [
        make_inspection(
            f"Q{n}",
            inspection_timestamp=minutes_after_base(420 * n),
            measurement_value=value,
            measurement_unit="mm",
        )
        for n, value in enumerate(measurements)
    ]
    return {
        ORDERS: [order()],
        PRODUCTS: [product(spec_lower=4, spec_upper=13)],
        INSPECTIONS: inspections,
    }


def make_values_around(center: float) -> list[str]:
    return [f"{center + offset:.3f}" for offset in (-0.5, 0, 0, 0, 0.5)]


def test_oee_for_single_order(spark, plant):
    production_order = order(
        planned_end=minutes_after_base(480), actual_units=152, good_units=146
    )
    oee = jobs.order_oee(
        spark,
        plant(
            {
                ORDERS: [production_order],
                PRODUCTS: [product()],
                STOPS: [stop(downtime_minutes=60)] * 2,
            }
        ),
    )
    (metrics,) = listed(
        oee, "oee_availability", "oee_performance", "oee_quality", "oee_overall"
    )
    assert metrics == pytest.approx((0.875, 0.90476, 0.96053, 0.76042), abs=1e-5)


def test_oee_band_lower_bounds_are_inclusive(spark, plant):
    good_units = 107, 108, 135, 153
    orders = [
        order(f"O{units}", machine_id=f"M{units}", actual_units=171, good_units=units)
        for units in good_units
    ]
    summary = jobs.oee_summary(
        spark, plant({ORDERS: orders, PRODUCTS: [product()]})
    ).filter("scope = 'machine'")
    assert listed(summary.orderBy("member"), "band") == [
        "Poor",
        "Acceptable",
        "Good",
        "World-Class",
    ]


def test_selection_includes_last_day_and_filters_on_latest_version(spark, plant):
    orders = [
        order("O1", actual_end=parse_utc("2026-03-10 23:59")),
        order("O2", actual_end=parse_utc("2026-03-11")),
        order("O3"),
        order("O3", shift_code="SHIFT-B", updated_at=minutes_after_base(1)),
    ]
    selection = Selection(
        first_day=date(2026, 3, 10), last_day=date(2026, 3, 10), shift_code="SHIFT-A"
    )
    summary = jobs.production_summary(
        spark, plant({ORDERS: orders}), selection=selection, grain="month"
    )
    assert listed(summary, "month_start", "total_production_orders") == [
        (date(2026, 3, 1), 1)
    ]


def test_inspections_are_filtered_by_order_shift(spark, plant):
    orders = [order("O1"), order("O2", shift_code="SHIFT-C")]
    data_dir = plant(
        {
            ORDERS: orders,
            INSPECTIONS: [
                make_inspection("Q1"),
                make_inspection("Q2", order_id="O2", defects_found=3),
            ],
        }
    )
    assert listed(
        jobs.quality_trend(spark, data_dir, selection=Selection(shift_code="SHIFT-C")),
        "defect_rate",
    ) == [0.3]


def test_losses_are_ranked_and_filterable_by_shift_but_not_product(spark, plant):
    stops = [
        stop("D1", reason_code="JAM", downtime_minutes=30),
        stop("D2", downtime_minutes=10),
        stop("D3", order_id="O2", reason_code="SETUP", downtime_minutes=60),
    ]
    work_orders = [
        work_order("W1"),
        work_order(
            "W2", downtime_start=minutes_after_base(600), failure_code="FC-SEAL"
        ),
    ]
    data_dir = plant(
        {
            ORDERS: [order(), order("O2", shift_code="SHIFT-B")],
            STOPS: stops,
            WORK_ORDERS: work_orders,
        }
    )
    shift_filter = Selection(shift_code="SHIFT-A")
    assert listed(
        jobs.loss_pareto(spark, data_dir, selection=shift_filter),
        "category",
        "amount",
        "cumulative_share",
    ) == [
        ("FC-OTHER", 1, 1),
        ("M1", 40, 1),
        ("JAM", 30, 0.75),
        ("UNKNOWN", 10, 1),
    ]
    assert listed(
        jobs.headline_kpis(spark, data_dir, selection=shift_filter), "failures"
    ) == [1]
    with pytest.raises(ValueError, match="cannot be selected by product_code"):
        jobs.headline_kpis(spark, data_dir, selection=Selection(product_code="P1"))


def test_utilization_uses_available_hours_in_selection(spark, plant):
    data_dir = plant(
        {ORDERS: [order()], PRODUCTS: [product()], STOPS: [stop(downtime_minutes=90)]}
    )
    single_shift = Selection(
        first_day=date(2026, 3, 10), last_day=date(2026, 3, 10), shift_code="SHIFT-A"
    )
    for selection, hours in ((Selection(), 26 * 22.5), (single_shift, 7.5)):
        result = jobs.capacity_utilization(spark, data_dir, selection=selection)
        assert listed(result, "operating_hours", "available_hours", "utilization") == [
            (6, hours, 6 / hours)
        ]
        assert listed(result, "labor_efficiency") == [250 / 450]


def test_rolling_mtbf_excludes_failures_outside_30_day_window(spark, plant):
    data_dir = plant(
        {
            MACHINES: [machine()],
            WORK_ORDERS: [work_order(downtime_start=parse_utc("2026-01-05 08:00"))],
        }
    )
    daily_mtbf = jobs.rolling_mtbf(spark, data_dir).filter(
        "window_days = 30 AND as_of_date IN ('2026-02-03', '2026-02-04')"
    )
    assert listed(daily_mtbf.orderBy("as_of_date"), "failures", "mtbf_hours") == [
        (1, 26 * 22.5),
        (0, None),
    ]


def test_event_history_computes_time_since_last_failure_and_last_completed_pm(
    spark, plant
):
    def make_planned_work_order(work_order_id: str, day: int) -> dict:
        timestamps = {
            "downtime_start": minutes_after_base(day * 1440),
            "downtime_end": minutes_after_base(day * 1440 + 360),
        }
        return work_order(
            work_order_id, event_type="Planned", pm_schedule_id=1, **timestamps
        )

    work_orders = [
        make_planned_work_order("W1", 0),
        work_order(
            "W2",
            downtime_start=minutes_after_base(1440),
            downtime_end=minutes_after_base(1485),
        ),
    ]
    work_orders += [
        work_order("W3", downtime_start=minutes_after_base(5040)),
        make_planned_work_order("W4", 10),
        make_planned_work_order("W5", 21),
    ]
    data_dir = plant(
        {
            WORK_ORDERS: work_orders,
            PM_SCHEDULES: [{"pm_schedule_id": 1, "interval_days": 7}],
        }
    )
    assert collect_sorted(
        jobs.maintenance_event_history(spark, data_dir).drop("machine_id")
    ) == [
        ("W1", None, None, None, None),
        ("W2", 45, None, 0.75, None),
        ("W3", None, 2.5, 3.25, None),
        ("W4", None, None, 9.75, True),
        ("W5", None, None, 10.75, False),
    ]


def test_completion_on_due_date_is_on_time(frame):
    df = frame(
        [(2, 1), (2, 2), (2, 3), (2, None), (None, 1)], "wanted int, finished int"
    )
    assert listed(compute_on_time_rate(df, "wanted", "finished")) == [(4, 2, 1, 1, 0.5)]


def test_timeline_resolves_overlapping_orders_and_stops_into_disjoint_states(
    spark, plant
):
    orders = [
        order("O1", actual_end=minutes_after_base(2000)),
        order(
            "O2",
            actual_start=minutes_after_base(6000),
            actual_end=minutes_after_base(6060),
        ),
    ]
    planned_stop = stop(
        "D1",
        is_planned=True,
        downtime_start=minutes_after_base(60),
        downtime_end=minutes_after_base(120),
    )
    stops = [
        planned_stop,
        stop(
            "D2",
            downtime_start=minutes_after_base(90),
            downtime_end=minutes_after_base(150),
        ),
    ]
    timeline = jobs.machine_state_timeline(
        spark, plant({ORDERS: orders, STOPS: stops * 2})
    ).orderBy("state_start")
    assert listed(timeline, "state") == [
        "running",
        "planned_down",
        "unplanned_down",
        "running",
        "idle",
        "running",
    ]
    assert listed(timeline, "duration_minutes") == [60, 30, 60, 1850, 4000, 60]


def test_open_failure_is_counted_but_excluded_from_mttr(spark, plant):
    work_orders = [
        work_order("W1", downtime_end=minutes_after_base(60)),
        work_order("W2"),
        work_order("W3", event_type="Planned", downtime_end=minutes_after_base(300)),
    ]
    summary = jobs.reliability_summary(spark, plant({WORK_ORDERS: work_orders}))
    assert listed(summary, "failures", "mttr_hours", "mtbf_hours") == [
        (2, 1, (26 * 22.5 - 5) / 2)
    ]


def test_night_shift_maps_to_previous_date_and_handover_to_null(frame):
    timestamps = [
        parse_utc(f"2026-03-10 {time}") for time in ("05:54", "05:55", "06:14", "06:15")
    ]
    shifts = (
        frame(zip(timestamps), "t timestamp")
        .select(shift_at("t").alias("shift"))
        .select("shift.*")
    )
    assert listed(shifts) == [
        (date(2026, 3, 9), "SHIFT-C"),
        (None, None),
        (None, None),
        (date(2026, 3, 10), "SHIFT-A"),
    ]


def test_control_limits_are_inclusive_and_incomplete_subgroup_is_dropped(spark, plant):
    chart = jobs.control_chart(
        spark,
        plant(
            make_measurement_series(
                make_values_around(10.577), make_values_around(9.423), ["99"] * 4
            )
        ),
    )
    assert collect_sorted(chart, "subgroup_no", "out_of_control") == [
        (1, False),
        (2, False),
    ]


def test_control_limits_are_refined_until_convergence(spark, plant):
    high_range_subgroup = ["0", "10", "10", "10", "20"]
    limits = jobs.control_limits_refined(
        spark,
        plant(
            make_measurement_series(
                *[make_values_around(10)] * 8,
                high_range_subgroup,
                make_values_around(11),
            )
        ),
    )
    assert listed(
        limits, "subgroups_total", "subgroups_kept", "rounds", "center_line"
    ) == [(10, 8, 2, 10)]


def test_limit_refinement_stops_before_removing_all_subgroups(spark, plant):
    limits = jobs.control_limits_refined(
        spark,
        plant(make_measurement_series(make_values_around(5), make_values_around(15))),
    )
    assert listed(limits, "subgroups_kept", "rounds") == [(2, 0)]


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [(["9", "10", "11"], (1.5, 1, False)), (["10.1"] * 7, (None,) * 3)],
)
def test_process_capability_requires_nonzero_variance(spark, plant, sizes, expected):
    assert listed(
        jobs.process_capability(spark, plant(make_measurement_series(sizes))),
        "cp",
        "cpk",
        "is_capable",
    ) == [expected]
