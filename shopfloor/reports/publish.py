"""Publish the reporting layer on top of a built warehouse."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from shopfloor.operators.frames import cross_join_summaries
from shopfloor.reports import (
    finance,
    inventory,
    maintenance,
    production,
    quality,
    workforce,
)
from shopfloor.sources.tables import Table
from shopfloor.warehouse.build import Warehouse

log = logging.getLogger(__name__)

DAILY_PERFORMANCE = "mvw_daily_machine_performance"
MONTHLY_FINANCES = "mvw_monthly_financial_summary"
MATERIALIZED_REPORTS = (DAILY_PERFORMANCE, MONTHLY_FINANCES)

_FACTS = ("fact_production", "fact_quality", "fact_maintenance", "fact_inventory")
_DIMENSIONS = ("dim_machine", "dim_product", "dim_employee", "dim_item")
REQUIRED_MODELS = _DIMENSIONS + _FACTS


def publish_reports(
    warehouse: Warehouse, output_dir: str, today: date
) -> dict[str, DataFrame]:
    """Refresh the two materialized summaries in ``output_dir``, then register all reports as temporary views.

    The first error aborts the refresh, before any view is replaced.
    """
    orders, inspections, work_orders, movements = (warehouse[fact] for fact in _FACTS)
    machines, products, employees, items = (
        warehouse[dimension] for dimension in _DIMENSIONS
    )

    daily_table, monthly_table = (
        Table(warehouse.spark, f"{output_dir}/{name}") for name in MATERIALIZED_REPORTS
    )
    daily = daily_table.replace(
        production.daily_performance(orders, work_orders, machines)
    )
    monthly = monthly_table.replace(
        finance.monthly_summary(finance.daily_sales(orders, products), work_orders)
    )

    reports = {
        DAILY_PERFORMANCE: daily,
        MONTHLY_FINANCES: monthly,
        "vw_current_inventory_status": inventory.stock_status(movements, items),
        "vw_active_workforce": workforce.lifetime_inspections(inspections, employees),
        "kpi_oee_ytd": production.annual_oee(daily, today.year),
        "kpi_fpy_ytd": production.annual_yield(orders, today.year),
        "kpi_reliability_ytd": maintenance.annual_reliability(
            work_orders, machines, today.year
        ),
        "vw_exec_plant_performance": production.plant_performance(orders, machines),
        "vw_prod_daily_machine_stats": production.daily_stats(daily),
        "vw_inv_turnover_analysis": inventory.turnover(movements, items),
        "vw_maint_reliability_trends": maintenance.reliability_trends(
            work_orders, machines
        ),
        "vw_qual_defect_analysis": quality.defect_analysis(inspections, products),
        "vw_workforce_performance": workforce.monthly_performance(
            inspections, employees
        ),
        "vw_fin_profitability_trend": finance.profitability(monthly),
    }
    for name, report in reports.items():
        report.createOrReplaceTempView(name)
    return reports


def check_headline_ranges(reports: Mapping[str, DataFrame]) -> dict[str, bool]:
    """Log and return whether year-to-date OEE and yield are between 0 and 100. Nulls (no orders that year) pass."""
    kpis = (
        cross_join_summaries(
            reports["kpi_oee_ytd"].select("oee_ytd_pct"), reports["kpi_fpy_ytd"]
        )
        .first()
        .asDict()
    )
    results = {name: value is None or 0 <= value <= 100 for name, value in kpis.items()}
    for name, in_range in results.items():
        level, status = (
            (logging.INFO, "within") if in_range else (logging.WARNING, "outside")
        )
        log.log(level, "%s is %s, %s 0 to 100", name, kpis[name], status)
    return results
