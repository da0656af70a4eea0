"""Paginated detail listings for the dashboards, sorted newest first."""

from pyspark.sql import DataFrame

from shopfloor.kpis.selection import Selection
from shopfloor.operators.paging import Page


def order_listing(orders: DataFrame, selection: Selection, page: Page) -> DataFrame:
    """Return one page of orders of any status, sorted by planned start."""
    unit_cols = ("planned_units", "actual_units", "good_units")
    listing = selection.apply(orders, "planned_start").select(
        "order_id",
        "machine_id",
        "product_code",
        "shift_code",
        "status",
        "planned_start",
        *unit_cols
    )
    return page.newest_first(listing, ["planned_start", "order_id"])


def work_order_listing(
    work_orders: DataFrame, selection: Selection, page: Page
) -> DataFrame:
    """Return one page of open and closed work orders, sorted by downtime start."""
    downtime_cols = ("downtime_start", "downtime_end", "downtime_minutes")
    listing = selection.apply(work_orders, "downtime_start").select(
        "work_order_id", "machine_id", "event_type", "failure_code", *downtime_cols
    )
    return page.newest_first(listing, ["downtime_start", "work_order_id"])


def anomaly_listing(readings: DataFrame, selection: Selection, page: Page) -> DataFrame:
    """Return one page of deduplicated anomalous readings, sorted by timestamp."""
    anomalies = selection.apply(
        readings.filter("is_anomaly_flagged"), "reading_timestamp"
    )
    listing = anomalies.select(
        "reading_id", "machine_id", "sensor_type", "reading_timestamp", "value"
    ).distinct()
    return page.newest_first(listing, ["reading_timestamp", "reading_id"])
