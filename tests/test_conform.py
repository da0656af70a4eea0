"""Test cross-system order matching and preventive maintenance schedule updates."""

from datetime import date

from shopfloor.clock import AS_OF
from shopfloor.conform import jobs
from shopfloor.conform.identity import match_planned_orders
from shopfloor.sources.catalog import ORDERS, PM_SCHEDULES, WORK_ORDERS
from shopfloor.sources.extracts import Extracts
from tests.rows import BASE_TIME, minutes_after_base, collect_sorted, order, work_order


def test_plans_match_by_erp_id_then_date_preferring_earliest_start(spark, plant, frame):
    executed_orders = [
        order("O1"),
        order("O2", erp_order_id="N1", actual_start=minutes_after_base(5000)),
        order("O3", erp_order_id="N1", actual_start=minutes_after_base(4000)),
        order("O4", erp_order_id="N2", actual_start=None),
    ]
    plans_df = frame(
        [
            ("A", "N1", "M1", "P1", BASE_TIME, 1),
            ("B", "N2", "M1", "P1", BASE_TIME, 1),
            ("C", None, "M1", "P2", BASE_TIME, 1),
        ],
        """plan_id string, erp_order_id string, machine_id string, product_code string, planned_start timestamp,
        planned_units int""",
    )
    matches_df = match_planned_orders(
        plans_df, Extracts(spark, plant({ORDERS: executed_orders})).current(ORDERS)
    )
    expected = [("A", "O3", "reference"), ("B", "O1", "fallback"), ("C", None, "none")]
    assert collect_sorted(matches_df, "plan_id", "order_id", "matched_by") == expected


def test_completed_work_order_advances_schedule_idempotently(spark, plant, tmp_path):
    schedules = [
        {"pm_schedule_id": schedule_id, "is_active": True, "updated_at": BASE_TIME}
        for schedule_id in (1, 2)
    ]
    work_orders = [
        work_order(
            "W1",
            event_type="Planned",
            pm_schedule_id=1,
            downtime_end=minutes_after_base(60),
        ),
        work_order("W2", event_type="Planned", pm_schedule_id=2),
    ]
    data_dir = plant({PM_SCHEDULES: schedules, WORK_ORDERS: work_orders})
    for is_first_run in (True, False):
        result_df = jobs.pm_schedule_update(spark, data_dir, target=str(tmp_path))
        assert collect_sorted(
            result_df, "pm_schedule_id", "next_due_date", "updated_at", "was_updated"
        ) == [
            (1, date(2026, 4, 9), AS_OF, is_first_run),
            (2, None, BASE_TIME, False),
        ]
