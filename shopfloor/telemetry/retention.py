"""Archive expired telemetry partitions from the live table."""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.dates import period_start, utc_date
from shopfloor.operators.frames import union_all
from shopfloor.sources.tables import UNDATED_PARTITION, MonthlyTable, month_number

log = logging.getLogger(__name__)

RETENTION = timedelta(days=90)


class IncompleteArchiveError(Exception):
    """Raised when the archive fails checksum verification. The live table is left unchanged."""


def archive_expired(
    live: MonthlyTable,
    archive: MonthlyTable,
    as_of: datetime,
    retention: timedelta = RETENTION,
) -> list[int]:
    """Archive the monthly partitions that are entirely older than the retention period and return their months.

    Rows are copied and verified before the live partitions are truncated. Only rows missing from the archive are
    copied, so retries are idempotent and late-arriving readings are appended to their archived partition.
    """
    live.recover()
    archive.recover()
    expired_months = [
        month
        for month in live.months()
        if UNDATED_PARTITION < month < month_number(as_of - retention)
    ]
    if (
        not expired_months
        or (expired_rows := live.read_months(expired_months)).isEmpty()
    ):
        return []

    missing_rows = expected_rows = expired_rows
    if set(expired_months) & set(archive.months()):
        missing_rows = expired_rows.exceptAll(archive.read_months(expired_months))
        expected_rows = missing_rows.unionByName(archive.read_months(expired_months))
    expected_checksum = _compute_checksum(expected_rows)
    archive.append(missing_rows)
    if _compute_checksum(archive.read_months(expired_months)) != expected_checksum:
        raise IncompleteArchiveError(
            f"the months {expired_months} in {archive.path} differ from those in {live.path}"
        )

    live.rewrite_months(expired_rows.limit(0), expired_months)
    log.info("Archived the months %s", expired_months)
    return expired_months


def count_rows_per_month(live: MonthlyTable, archive: MonthlyTable) -> DataFrame:
    """Count the rows per month in the live and archive tables."""
    month = period_start(utc_date(live.time_column), "month").alias("month_start")
    return (
        union_all(
            table.read().select(month, F.lit(table is live).alias("is_live"))
            for table in (live, archive)
        )
        .groupBy("month_start")
        .agg(
            F.count_if("is_live").alias("live_rows"),
            F.count_if(~F.col("is_live")).alias("archived_rows"),
        )
    )


def _compute_checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    return tuple(
        df.agg(
            F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(28,0)"))
        ).first()
    )
