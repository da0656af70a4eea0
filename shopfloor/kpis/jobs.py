"""Engineering KPI jobs that read from an extract directory or a data lake.

``as_of`` is the timestamp treated as the current time. A ``selection`` filters orders by end time, inspections by
inspection time, and stops and work orders by start time. Inspections and stops inherit the product and shift of their
order. Work orders are assigned to the shift in which they start and have no product, so jobs that read them reject
product filters.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shopfloor.clock import AS_OF, HISTORY_START, to_utc_date, last_full_day
from shopfloor.functions.business import due_time
from shopfloor.functions.dates import Grain, period_start
from shopfloor.kpis import (
    defects,
    effectiveness,
    output,
    process_control,
    reliability,
    shifts,
    states,
)
from shopfloor.kpis.headline import compute_headline_kpis
from shopfloor.kpis.selection import NO_FILTERS, Selection, period_column
from shopfloor.operators.frames import decimals_as_doubles
from shopfloor.operators.lookup import lookup
from shopfloor.plans.lake import open_source
from shopfloor.sources.catalog import (
    INSPECTIONS,
    MACHINES,
    ORDERS,
    PM_SCHEDULES,
    PRODUCTS,
    SHIPMENTS,
    STOPS,
    WORK_ORDERS,
    TableSpec,
)
from shopfloor.sources.extracts import Source


def order_oee(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute OEE for each completed order from its planned time, downtime and product's standard cycle time."""
    return effectiveness.compute_order_oee(
        _runs(open_source(spark, data_dir), selection)
    )


def oee_summary(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Summarize OEE by machine, by month and overall, rated against the world-class benchmark of 85%."""
    return effectiveness.compute_oee_overview(
        _runs(open_source(spark, data_dir), selection)
    )


def shift_oee_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = NO_FILTERS,
    grain: Grain = "week"
) -> DataFrame:
    """Compute OEE per shift and period to compare crews operating the same machines."""
    runs = _runs(open_source(spark, data_dir), selection)
    return effectiveness.compute_grouped_oee(
        runs, ["shift_code", period_column("actual_end", grain)]
    )


def throughput_cycle_time(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compare throughput to plan and cycle time to standard for each machine and product."""
    return effectiveness.compute_throughput(
        _runs(open_source(spark, data_dir), selection), ["machine_id"]
    )


def capacity_utilization(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute utilization of scheduled time and labor efficiency per machine and month."""
    return effectiveness.compute_monthly_utilization(
        _runs(open_source(spark, data_dir), selection), selection
    )


def production_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = NO_FILTERS,
    grain: Grain = "week"
) -> DataFrame:
    """Summarize output, yield and scrap cost by period, product and shift."""
    source = open_source(spark, data_dir)
    by = [period_column("actual_end", grain), "product_code", "shift_code"]
    return decimals_as_doubles(
        output.summarize_production(
            _load_orders(source, selection), source.current(PRODUCTS), by
        )
    )


def machine_production_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = NO_FILTERS,
    grain: Grain = "day"
) -> DataFrame:
    """Summarize planned and actual output, yield and scrap cost by machine and period."""
    source = open_source(spark, data_dir)
    by = ["machine_id", period_column("actual_end", grain)]
    return decimals_as_doubles(
        output.summarize_production(
            _load_orders(source, selection), source.current(PRODUCTS), by
        )
    )


def machine_state_timeline(
    spark: SparkSession, data_dir: str, *, machine_id: str | None = None
) -> DataFrame:
    """Build a timeline of non-overlapping running, idle and down intervals for each machine."""
    source = open_source(spark, data_dir)
    selection = Selection(machine_id=machine_id)
    return states.build_state_timeline(
        _load_orders(source, selection),
        selection.apply(source.raw(STOPS), "downtime_start"),
    )


def on_time_delivery(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the share of shipments delivered by the requested date per customer and month, against the 98% target."""
    by = ["customer_id", period_start("requested_date", "month").alias("month_start")]
    return output.compute_on_time_delivery(
        open_source(spark, data_dir).current(SHIPMENTS), to_utc_date(as_of), by
    )


def schedule_attainment(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = NO_FILTERS,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the share of orders completed on time per production line and due month."""
    source = open_source(spark, data_dir)
    machine_lines = source.current(MACHINES).select("machine_id", "line_code")
    orders = lookup(
        selection.apply(source.current(ORDERS), due_time()),
        machine_lines,
        "machine_id",
        "inner",
    )
    return output.compute_schedule_attainment(
        orders, as_of, ["line_code", period_column(due_time(), "month")]
    )


def headline_kpis(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return production, OEE, quality and maintenance KPIs in a single row."""
    source = open_source(spark, data_dir)
    return compute_headline_kpis(
        _runs(source, selection),
        _load_inspections(source, selection),
        _load_work_orders(source, selection),
    )


def quality_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = NO_FILTERS,
    grain: Grain = "week"
) -> DataFrame:
    """Compute defect rate, first-pass yield and pass rate per machine and period."""
    inspections = _load_inspections(open_source(spark, data_dir), selection)
    return defects.compute_quality_metrics(
        inspections, ["machine_id", period_column("inspection_timestamp", grain)]
    )


def loss_pareto(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Build Pareto charts of defects, downtime by reason and by machine, and failure modes to prioritize fixes."""
    source = open_source(spark, data_dir)
    stops = _load_with_order_filters(source, STOPS, selection)
    losses = defects.extract_losses(
        _load_inspections(source, selection),
        stops,
        _load_work_orders(source, selection),
    )
    return decimals_as_doubles(defects.compute_pareto(losses))


def control_chart(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Build X-bar and R charts per machine and product, flagging out-of-control subgroups."""
    samples = _load_measurements(open_source(spark, data_dir), selection)
    return process_control.build_control_chart(process_control.build_subgroups(samples))


def control_limits_refined(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute control limits from each process's in-control subgroups as a baseline for future charts."""
    samples = _load_measurements(open_source(spark, data_dir), selection)
    return process_control.refine_control_limits(
        process_control.build_subgroups(samples)
    )


def process_capability(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute Cp and Cpk for each product from its measurements and specification limits."""
    source = open_source(spark, data_dir)
    return process_control.compute_capability(
        _load_measurements(source, selection), source.current(PRODUCTS)
    )


def reliability_summary(
    spark: SparkSession, data_dir: str, *, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Compute MTBF (based on scheduled hours), MTTR and the planned maintenance ratio per machine and month."""
    return reliability.compute_monthly_reliability(
        _load_work_orders(open_source(spark, data_dir), selection), selection
    )


def rolling_mtbf(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HISTORY_START,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Compute rolling 30-day and 90-day MTBF per machine and day to detect declining reliability."""
    source = open_source(spark, data_dir)
    work_orders = source.current(WORK_ORDERS)
    machines = source.current(MACHINES)
    return reliability.compute_rolling_reliability(
        work_orders, machines, first_day, last_full_day(as_of)
    )


def maintenance_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work order with metrics based on previous events for the same machine and PM schedule."""
    source = open_source(spark, data_dir)
    return reliability.build_event_history(
        source.current(WORK_ORDERS), source.current(PM_SCHEDULES)
    )


def shift_downtime_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = HISTORY_START,
    as_of: datetime = AS_OF
) -> DataFrame:
    """Build each plant's shift calendar with the count and duration of stops that started in each shift."""
    source = open_source(spark, data_dir)
    stops = source.current(STOPS)
    machines = source.current(MACHINES)
    return decimals_as_doubles(
        shifts.compute_shift_downtime(stops, machines, first_day, last_full_day(as_of))
    )


def _load_orders(source: Source, selection: Selection) -> DataFrame:
    return selection.apply(source.current(ORDERS), "actual_end")


def _load_with_order_filters(
    source: Source, spec: TableSpec, selection: Selection
) -> DataFrame:
    df = source.current(spec)
    if selection.product_code is not None or selection.shift_code is not None:
        order_attributes = source.current(ORDERS).select(
            "order_id", "product_code", "shift_code"
        )
        df = lookup(df, order_attributes, "order_id", "inner")
    return selection.apply(df, spec.dated_by).drop("product_code", "shift_code")


def _load_inspections(source: Source, selection: Selection) -> DataFrame:
    return _load_with_order_filters(source, INSPECTIONS, selection)


def _load_work_orders(source: Source, selection: Selection) -> DataFrame:
    work_orders = source.current(WORK_ORDERS).withColumn(
        "shift_code", shifts.shift_at("downtime_start")["shift_code"]
    )
    return selection.apply(work_orders, "downtime_start")


def _runs(source: Source, selection: Selection) -> DataFrame:
    return effectiveness.get_completed_runs(
        _load_orders(source, selection), source.current(STOPS), source.current(PRODUCTS)
    )


def _load_measurements(source: Source, selection: Selection) -> DataFrame:
    return process_control.measurements(
        _load_inspections(source, selection), source.current(ORDERS)
    )
