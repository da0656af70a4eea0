"""Dashboard and live view jobs over an extracts folder or a data lake. ``as_of`` is used as the current time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.clock import AS_OF, to_utc_date
from shopfloor.kpis.selection import NO_FILTERS, Selection
from shopfloor.operators.frames import (
    decimals_as_doubles,
    cross_join_summaries,
    union_all,
)
from shopfloor.operators.paging import PAGE_SIZE, Page
from shopfloor.plans.lake import open_source
from shopfloor.reports import (
    finance,
    inventory,
    listings,
    live,
    maintenance,
    production,
    publish,
    quality,
    workforce,
)
from shopfloor.sources.catalog import (
    DEFECT_TYPES,
    INSPECTIONS,
    MACHINES,
    ORDERS,
    PM_SCHEDULES,
    PRODUCTS,
    READINGS,
    SPARE_PARTS,
    STOPS,
    WORK_ORDERS,
)
from shopfloor.sources.folders import output_folder
from shopfloor.sources.tables import Table
from shopfloor.warehouse.build import Warehouse
from shopfloor.warehouse.star import VirtualStarSchema


def reporting_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Refresh the warehouse, register all reports as temporary views, and return their row counts."""
    warehouse = Warehouse(spark, output_folder(spark, target))
    warehouse.build(open_source(spark, data_dir), publish.REQUIRED_MODELS)
    reports = publish.publish_reports(
        warehouse, f"{warehouse.root}/reports", to_utc_date(as_of)
    )
    publish.check_headline_ranges(reports)
    return union_all(
        spark.table(name).agg(
            F.lit(name).alias("report_name"),
            F.lit(name in publish.MATERIALIZED_REPORTS).alias("is_stored"),
            F.count("*").alias("row_count"),
        )
        for name in reports
    )


def daily_machine_performance(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Materialize daily units, downtime and OEE components per machine for the production dashboards."""
    table = Table(
        spark, f"{output_folder(spark, target)}/reports/{publish.DAILY_PERFORMANCE}"
    )
    return decimals_as_doubles(
        table.replace(_daily_performance(_open_star_schema(spark, data_dir)))
    )


def daily_machine_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily OEE, its three components and rolling throughput per machine."""
    return production.daily_stats(
        _daily_performance(_open_star_schema(spark, data_dir))
    )


def bottleneck_machines(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the five machines with the lowest mean OEE over the last 30 days."""
    return production.bottlenecks(
        _daily_performance(_open_star_schema(spark, data_dir)), to_utc_date(as_of)
    )


def ytd_oee_and_yield(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return year-to-date OEE, its components and first-pass yield as a single row."""
    star = _open_star_schema(spark, data_dir)
    year = to_utc_date(as_of).year
    oee = production.annual_oee(_daily_performance(star), year)
    return cross_join_summaries(
        oee, production.annual_yield(star.fact_production, year)
    )


def monthly_plant_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return good units, scrap units, yield and active machine count per month."""
    star = _open_star_schema(spark, data_dir)
    return production.plant_performance(star.fact_production, star.dim_machine)


def monthly_profitability(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Materialize monthly revenue, costs and margin; return them with margin percentage and year-to-date margin."""
    table = Table(
        spark, f"{output_folder(spark, target)}/reports/{publish.MONTHLY_FINANCES}"
    )
    return decimals_as_doubles(
        finance.profitability(
            table.replace(_monthly_finances(_open_star_schema(spark, data_dir)))
        )
    )


def yearly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return good units, yield and peak cumulative gross margin per year."""
    star = _open_star_schema(spark, data_dir)
    monthly_margins = finance.profitability(_monthly_finances(star))
    return decimals_as_doubles(
        finance.yearly_review(star.fact_production, monthly_margins)
    )


def monthly_cost_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production cost per unit for each month."""
    star = _open_star_schema(spark, data_dir)
    sales = finance.daily_sales(star.fact_production, star.dim_product)
    return decimals_as_doubles(
        finance.cost_per_unit(sales, star.fact_production, star.dim_machine)
    )


def ytd_reliability(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return year-to-date fleet MTBF and MTTR in hours, based on all work orders."""
    star = _open_star_schema(spark, data_dir)
    return maintenance.annual_reliability(
        star.work_orders, star.dim_machine, to_utc_date(as_of).year
    )


def machine_reliability_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work order count, downtime, parts cost and MTTR per machine and month."""
    star = _open_star_schema(spark, data_dir)
    return decimals_as_doubles(
        maintenance.reliability_trends(star.fact_maintenance, star.dim_machine)
    )


def preventive_maintenance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return preventive and breakdown work order counts and the preventive percentage per machine."""
    star = _open_star_schema(spark, data_dir)
    return maintenance.preventive_share(star.work_orders, star.dim_machine)


def inventory_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spare part's stock level, derived from its movements, and its last movement date."""
    star = _open_star_schema(spark, data_dir)
    return decimals_as_doubles(
        inventory.stock_status(star.fact_inventory, star.dim_item)
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly quantity issued per spare part and the days of supply at that rate."""
    star = _open_star_schema(spark, data_dir)
    return decimals_as_doubles(inventory.turnover(star.fact_inventory, star.dim_item))


def stockout_risk(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the spare parts closest to stockout, based on usage over the last 30 days."""
    star = _open_star_schema(spark, data_dir)
    return decimals_as_doubles(
        inventory.stockout_risk(star.fact_inventory, star.dim_item, to_utc_date(as_of))
    )


def product_defect_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inspection failure rate and most common defect per product and month."""
    star = _open_star_schema(spark, data_dir)
    return quality.defect_analysis(star.fact_quality, star.dim_product)


def rework_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of inspections requiring rework per product, highest first."""
    star = _open_star_schema(spark, data_dir)
    return quality.rework_impact(star.fact_quality, star.dim_product)


def inspector_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inspections performed and passed per inspector and month."""
    star = _open_star_schema(spark, data_dir)
    return workforce.monthly_performance(star.inspections, star.dim_employee)


def inspector_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inspections to date per employee and flag workloads that suggest overtime."""
    star = _open_star_schema(spark, data_dir)
    return workforce.workload(
        workforce.lifetime_inspections(star.inspections, star.dim_employee)
    )


def active_production_orders(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return in-progress orders with their machine, product, elapsed time, quality rate and throughput."""
    source = open_source(spark, data_dir)
    return decimals_as_doubles(
        live.active_orders(*map(source.current, (ORDERS, MACHINES, PRODUCTS)), as_of)
    )


def machine_downtime_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Summarize planned and unplanned downtime and MTTR per machine over the last 30 days."""
    source = open_source(spark, data_dir)
    return decimals_as_doubles(
        live.recent_downtime(source.raw(STOPS), source.current(MACHINES), as_of)
    )


def recent_defect_summary(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return defect rates and lot pass/fail counts per machine and defect type over the last seven days."""
    source = open_source(spark, data_dir)
    return live.recent_defects(
        *map(source.current, (INSPECTIONS, MACHINES, DEFECT_TYPES)), as_of
    )


def sensor_anomaly_alerts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last 24 hours of anomalous readings for the alert panel, ranked by recency per sensor."""
    source = open_source(spark, data_dir)
    return decimals_as_doubles(
        live.recent_alerts(source.raw(READINGS), source.current(MACHINES), as_of)
    )


def pm_due_status(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify each active maintenance schedule as overdue, due soon, compliant or unknown (no due date)."""
    source = open_source(spark, data_dir)
    return decimals_as_doubles(
        live.maintenance_due(
            *map(source.current, (PM_SCHEDULES, MACHINES)), to_utc_date(as_of)
        )
    )


def reorder_list(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the spare parts to reorder today, with their shortfall and expected delivery date."""
    return decimals_as_doubles(
        live.spares_to_reorder(
            open_source(spark, data_dir).current(SPARE_PARTS), to_utc_date(as_of)
        )
    )


def production_order_page(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = NO_FILTERS,
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of production orders, sorted by planned start descending."""
    orders = open_source(spark, data_dir).current(ORDERS)
    return decimals_as_doubles(
        listings.order_listing(orders, selection, Page(page, page_size))
    )


def maintenance_event_page(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = NO_FILTERS,
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of maintenance work orders, sorted by downtime start descending."""
    work_orders = open_source(spark, data_dir).current(WORK_ORDERS)
    return decimals_as_doubles(
        listings.work_order_listing(work_orders, selection, Page(page, page_size))
    )


def sensor_anomaly_page(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = NO_FILTERS,
    page: int = 1,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of the full history of anomalous readings, newest first."""
    readings = open_source(spark, data_dir).raw(READINGS)
    return decimals_as_doubles(
        listings.anomaly_listing(readings, selection, Page(page, page_size))
    )


def _open_star_schema(spark: SparkSession, data_dir: str) -> VirtualStarSchema:
    return VirtualStarSchema(open_source(spark, data_dir))


def _daily_performance(star: VirtualStarSchema) -> DataFrame:
    return production.daily_performance(
        star.fact_production, star.work_orders, star.dim_machine
    )


def _monthly_finances(star: VirtualStarSchema) -> DataFrame:
    return finance.monthly_summary(
        finance.daily_sales(star.fact_production, star.dim_product),
        star.fact_maintenance,
    )
