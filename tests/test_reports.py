"""Test dashboard metrics against hand-calculated values, along with sort order and publishing."""

from datetime import date

import pytest
from shopfloor.reports import finance, jobs, publish
from shopfloor.sources.catalog import (
    EMPLOYEES,
    INSPECTIONS,
    MACHINES,
    MOVEMENTS,
    ORDERS,
    PM_SCHEDULES,
    PRODUCTS,
    SPARE_PARTS,
    STOPS,
    WORK_ORDERS,
)
from tests.rows import (
    get_executed_plan,
    make_inspection,
    listed,
    machine,
    movement,
    order,
    product,
    stop,
    work_order,
)

# Maps each published report to the job that computes the same measures without a persisted warehouse.
EQUIVALENT_JOBS_BY_VIEW = {
    "mvw_daily_machine_performance": jobs.daily_machine_performance,
    "mvw_monthly_financial_summary": jobs.monthly_profitability,
    "vw_current_inventory_status": jobs.inventory_status,
    "vw_active_workforce": jobs.inspector_workload,
    "kpi_oee_ytd": jobs.ytd_oee_and_yield,
    "kpi_fpy_ytd": jobs.ytd_oee_and_yield,
    "kpi_reliability_ytd": jobs.ytd_reliability,
    "vw_exec_plant_performance": jobs.monthly_plant_performance,
    "vw_prod_daily_machine_stats": jobs.daily_machine_stats,
    "vw_inv_turnover_analysis": jobs.inventory_turnover,
    "vw_maint_reliability_trends": jobs.machine_reliability_trends,
    "vw_qual_defect_analysis": jobs.product_defect_analysis,
    "vw_workforce_performance": jobs.inspector_monthly_performance,
    "vw_fin_profitability_trend": jobs.monthly_profitability,
}


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            jobs.daily_machine_stats,
            {"availability_rate": 90, "performance_rate": 95, "oee_pct": 76.95},
        ),
        (jobs.ytd_oee_and_yield, {"oee_ytd_pct": 76.95, "first_pass_yield_pct": 90}),
        (jobs.ytd_reliability, {"mtbf_hours": 8757.6, "mttr_hours": 2.4}),
        (
            jobs.monthly_profitability,
            {"total_revenue": 1710, "gross_margin": 500, "gross_margin_pct": 29.24},
        ),
        (
            jobs.monthly_cost_per_unit,
            {"total_production_cost": 1140, "cost_per_unit": 6},
        ),
    ],
)
def test_metrics_for_single_machine_and_day(spark, plant, job, expected):
    tables = {
        MACHINES: [machine()],
        PRODUCTS: [product()],
        ORDERS: [order("O1", actual_units=90, good_units=81), order("O2")],
        WORK_ORDERS: [work_order(downtime_minutes=144)],
        MOVEMENTS: [movement(1, "GOODS_ISSUE", 1, work_order_id="W1", total_cost=70)],
    }
    assert listed(job(spark, plant(tables)), *expected) == [tuple(expected.values())]


def test_stock_level_and_days_of_inventory(spark, plant):
    movements = [
        movement(1, "GOODS_RECEIPT", 100),
        movement(2, "RETURN", 5),
        movement(3, "STOCK_TRANSFER", 50),
        movement(4, "GOODS_ISSUE", 10),
        movement(5, "GOODS_ISSUE", 20, movement_date=date(2026, 3, 20)),
    ]
    data_dir = plant({SPARE_PARTS: [{"part_code": "S1"}], MOVEMENTS: movements})
    assert listed(jobs.inventory_status(spark, data_dir), "current_stock_level") == [75]
    assert listed(
        jobs.inventory_turnover(spark, data_dir), "estimated_days_of_inventory"
    ) == [75]
    assert listed(
        jobs.stockout_risk(spark, data_dir), "estimated_days_until_stockout"
    ) == [5]


def test_maintenance_is_due_soon_within_three_days_of_due_date(spark, plant):
    due_dates = [
        date(2026, 3, 28),
        date(2026, 3, 29),
        date(2026, 4, 4),
        date(2026, 4, 5),
        None,
    ]
    schedules = [
        {
            "pm_schedule_id": schedule_id,
            "machine_id": "M1",
            "is_active": True,
            "next_due_date": due_date,
        }
        for schedule_id, due_date in enumerate(due_dates)
    ]
    status_df = jobs.pm_due_status(
        spark, plant({MACHINES: [machine()], PM_SCHEDULES: schedules})
    )
    statuses = listed(status_df.orderBy("pm_schedule_id"), "compliance_status")
    assert statuses == ["Overdue", "Due Soon", "Due Soon", "Compliant", "Unknown"]


def test_open_downtime_event_lowers_mttr(spark, plant):
    data_dir = plant(
        {MACHINES: [machine()], STOPS: [stop("D1", downtime_minutes=60), stop("D2")]}
    )
    assert listed(
        jobs.machine_downtime_summary(spark, data_dir), "avg_mttr_minutes"
    ) == [30]


def test_yearly_margin_is_max_ytd_margin(frame):
    margins = [
        (2026, month, 1, margin) for month, margin in enumerate([100, 50, -80], start=1)
    ]
    monthly_df = finance.profitability(
        frame(margins, "year int, month int, total_revenue int, gross_margin int")
    )
    orders_df = frame(
        [(20260101, 1, 1)], "date_key int, good_units int, actual_units int"
    )
    assert listed(monthly_df.orderBy("month"), "ytd_gross_margin") == [100, 150, 70]
    assert listed(
        finance.yearly_review(orders_df, monthly_df), "total_gross_margin"
    ) == [150]


def test_most_common_defect_breaks_ties_by_lowest_code(spark, plant):
    inspections = [
        make_inspection(f"Q{i}", defect_type_code=code)
        for i, code in enumerate(["B", "A", None, None])
    ]
    data_dir = plant(
        {PRODUCTS: [product()], ORDERS: [order()], INSPECTIONS: inspections}
    )
    assert listed(
        jobs.product_defect_analysis(spark, data_dir), "most_common_defect"
    ) == ["A"]


def test_utilization_is_high_above_500_inspections(spark, plant):
    inspections = [
        make_inspection(f"Q{i}", inspector_id="E1" if i < 500 else "E2")
        for i in range(1001)
    ]
    data_dir = plant(
        {
            EMPLOYEES: [
                {"employee_id": employee_id} for employee_id in ("E1", "E2", "E3")
            ],
            INSPECTIONS: inspections,
        }
    )
    workload = listed(
        jobs.inspector_workload(spark, data_dir),
        "total_inspections",
        "utilization_status",
    )
    assert workload == [(501, "HIGH/OVERTIME"), (500, "NORMAL"), (0, "NORMAL")]


@pytest.mark.parametrize(
    ("job", "columns", "descending"),
    [
        (jobs.monthly_plant_performance, ["year", "month"], True),
        (jobs.monthly_cost_per_unit, ["year", "month"], True),
        (jobs.yearly_kpis, ["year"], True),
        (jobs.rework_impact, ["rework_pct"], True),
        (jobs.bottleneck_machines, ["avg_oee"], False),
        (jobs.preventive_maintenance_share, ["pm_compliance_pct"], False),
        (jobs.stockout_risk, ["estimated_days_until_stockout"], False),
    ],
)
def test_rows_follow_dashboard_sort_order(spark, sample_dir, job, columns, descending):
    sort_keys = [
        [row[name] for name in columns] for row in job(spark, sample_dir).collect()
    ]
    assert len(sort_keys) > 1
    assert sort_keys == sorted(sort_keys, reverse=descending)


def test_anomaly_alerts_push_down_filters_and_prune_columns(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    plan = get_executed_plan(jobs.sensor_anomaly_alerts(spark, sample_dir))
    assert "EqualTo(is_anomaly_flagged,true)" in plan
    assert "GreaterThanOrEqual(reading_timestamp" in plan
    assert "received_at" not in plan


def test_headline_kpi_above_100_percent_fails_range_check(frame, caplog):
    kpis = {
        "kpi_oee_ytd": frame([[104.0]], "oee_ytd_pct double"),
        "kpi_fpy_ytd": frame([[100.0]], "first_pass_yield_pct double"),
    }
    assert publish.check_headline_ranges(kpis) == {
        "oee_ytd_pct": False,
        "first_pass_yield_pct": True,
    }
    assert "oee_ytd_pct is 104.0, outside" in caplog.text
