"""Bronze layer: raw source rows with load timestamp and source metadata."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopfloor import codes
from shopfloor.clock import EPOCH, to_utc_date
from shopfloor.functions.dates import utc_date
from shopfloor.operators.frames import compute_bounds, union_all
from shopfloor.operators.lookup import can_broadcast
from shopfloor.operators.merge import insert_if_absent
from shopfloor.operators.sizing import MAX_ROWS_PER_TASK
from shopfloor.sources.catalog import READINGS, TableSpec
from shopfloor.sources.extracts import Source
from shopfloor.sources.folders import Folder
from shopfloor.sources.tables import MonthlyTable, Table

log = logging.getLogger(__name__)

LOADED_AT = "_etl_loaded_at"
SOURCE = "_source"

# Source name prefix for feed rows. Feeds validate their own rows and merge them into silver.
FEED_PREFIX = "feed:"

DEFAULT_LOOKBACK = timedelta(hours=48)

_LOAD_DATE_PARTITION_COLUMNS = ("load_year", "load_month", "load_day")


class BronzeTable(Table):
    """Raw rows of one source table, partitioned by load year, month and day.

    Files are capped at the row limit for one task, since Spark cannot split the row groups of a larger file.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        load_date = utc_date(LOADED_AT)
        partition_exprs = dict(
            zip(
                _LOAD_DATE_PARTITION_COLUMNS,
                (F.year(load_date), F.month(load_date), F.dayofmonth(load_date)),
                strict=True,
            )
        )
        super().__init__(
            spark,
            f"{folder}/{spec.name}",
            schema_with_load_metadata(spec),
            partition_exprs,
        )
        self.spec = spec

    def loaded_after(self, timestamp: datetime) -> DataFrame:
        """Return the rows loaded after ``timestamp``, pruning the partitions of earlier days."""
        return self.loaded_since(to_utc_date(timestamp)).filter(
            F.col(LOADED_AT) > timestamp
        )

    def loaded_since(self, day: date) -> DataFrame:
        """Return the rows in load date partitions on or after ``day``."""
        return self._read_folders(_load_date() >= day)

    def mark_of(self, source_name: str, column: str) -> datetime | None:
        """Return a source's high-water mark. Loads are incremental, so its latest partition holds the maximum."""
        self.recover()
        for load_date in self._load_dates_latest_first(self._home):
            partition_df = self._read_folders(_load_date() == load_date).filter(
                F.col(SOURCE) == source_name
            )
            if mark := compute_bounds(partition_df, [column])[column].greatest:
                return mark
        return None

    def _writer(self, rows: DataFrame, is_dealt: bool = False) -> DataFrameWriter:
        configured_limit = int(self.spark.conf.get("spark.sql.files.maxRecordsPerFile"))
        return (
            super()
            ._writer(rows, is_dealt)
            .option("maxRecordsPerFile", configured_limit or MAX_ROWS_PER_TASK)
        )

    def _latest_first(self, column: str) -> Iterator[DataFrame]:
        if column != LOADED_AT:
            return super()._latest_first(column)
        return (
            self._read_folders(_load_date() == day)
            for day in self._load_dates_latest_first(self._home)
        )

    def _load_dates_latest_first(
        self, folder: Folder, *date_parts: int
    ) -> Iterator[date]:
        if len(date_parts) == len(_LOAD_DATE_PARTITION_COLUMNS):
            yield date(*date_parts)
            return
        for value, name in sorted(
            ((int(name.partition("=")[2]), name) for name in folder.names()),
            reverse=True,
        ):
            yield from self._load_dates_latest_first(folder / name, *date_parts, value)


@dataclass(frozen=True)
class LateDataPolicy:
    """Options for loading late or updated rows that the high-water mark would miss. All are off by default.

    ``by_arrival`` tracks telemetry by arrival time rather than event time, so no reading is missed.
    ``lookback_hours`` also loads rows not yet stored from a lookback window before the high-water mark.
    ``reread_open`` reloads stops and work orders that were stored as open and have since changed.
    """

    by_arrival: bool = False
    lookback_hours: float = 0.0
    reread_open: bool = False

    def revisited(
        self, source_df: DataFrame, table: BronzeTable, column: str, mark: datetime
    ) -> DataFrame | None:
        """Return the new or changed source rows at or before the high-water mark that this policy covers."""
        spec, candidates = table.spec, []
        historical_df, stored_df = source_df.filter(
            F.col(column) <= mark
        ), table.read().select(*source_df.columns)
        if self.lookback_hours:
            is_recent = F.col(column) > mark - timedelta(hours=self.lookback_hours)
            candidates.append(
                historical_df.filter(is_recent).subtract(stored_df.filter(is_recent))
            )
        if self.reread_open and spec.closed_by:
            if can_broadcast(
                ever_open_keys := stored_df.filter(
                    F.col(spec.closed_by).isNull()
                ).select(spec.key)
            ):
                historical_df, stored_df = (
                    df.join(F.broadcast(ever_open_keys), spec.key, "left_semi")
                    for df in (historical_df, stored_df)
                )
            closed_counts_df = stored_df.groupBy(spec.key).agg(
                F.count(spec.closed_by).alias("closings")
            )
            open_keys = closed_counts_df.filter(F.col("closings") == 0)
            current_df, previous_df = (
                df.join(open_keys, spec.key, "left_semi")
                for df in (historical_df, stored_df)
            )
            candidates.append(current_df.subtract(previous_df))
        return union_all(candidates).distinct() if candidates else None


IGNORE_LATE_DATA = LateDataPolicy()


def add_load_metadata(
    rows: DataFrame, source_name: str, loaded_at: datetime | Column | None = None
) -> DataFrame:
    """Add the source name and load timestamp columns. The timestamp defaults to the current time."""
    loaded_at = datetime.now(UTC) if loaded_at is None else loaded_at
    return rows.withColumns({LOADED_AT: F.lit(loaded_at), SOURCE: F.lit(source_name)})


def schema_with_load_metadata(spec: TableSpec) -> StructType:
    return StructType([*spec.schema]).add(LOADED_AT, "timestamp").add(SOURCE, "string")


def load_increment(
    source: Source,
    table: BronzeTable,
    dead_letters: Folder,
    late_data: LateDataPolicy = IGNORE_LATE_DATA,
) -> tuple[datetime, int]:
    """Append the source rows strictly after the stored high-water mark; return that mark and the appended count.

    The mark is read from the table itself, so any process can resume, and a failed batch cannot advance it. Rows
    that arrive or change at or before the mark are missed unless the ``late_data`` policy covers them.
    """
    spec = table.spec
    source_df = source.raw(table.spec)
    mark_column = spec.arrival if late_data.by_arrival else spec.mark
    stored_mark = table.mark_of(source.name, mark_column)
    mark = stored_mark or EPOCH
    now = datetime.now(UTC)
    new_df = (
        source_df
        if late_data.by_arrival and not stored_mark
        else source_df.filter(F.col(mark_column) > mark)
    )
    batch = add_load_metadata(new_df, source.name, now)
    if (
        stored_mark
        and (late_df := late_data.revisited(source_df, table, mark_column, mark))
        is not None
    ):
        batch = batch.unionByName(
            add_load_metadata(late_df, f"{source.name}, revisited", now)
        )
    with _dead_letter_on_failure(batch, dead_letters / spec.name), table.stage(
        batch
    ) as staged:
        appended_count = 0 if staged.is_empty else staged.rows.count()
        table.append_staged(staged)
    log.info("bronze %s: added %d rows after %s", spec.name, appended_count, mark)
    return mark, appended_count


def load_full(source: Source, table: BronzeTable, dead_letters: Folder) -> None:
    """Overwrite the table with a full source extract. An empty or failed extract leaves it unchanged."""
    batch = add_load_metadata(source.raw(table.spec), source.name)
    with _dead_letter_on_failure(batch, dead_letters / table.spec.name):
        table.rewrite(batch)
    log.info("bronze %s: loaded in full", table.spec.name)


def telemetry_table(spark: SparkSession, folder: str) -> MonthlyTable:
    """Return the table for lookback loads, partitioned by month and sensor type. Unknown types share a partition."""
    sensor_partition = F.when(
        F.col("sensor_type").isin(*codes.SENSOR_TYPES), F.col("sensor_type")
    ).otherwise("other")
    path = f"{folder}/{READINGS.name}"
    return MonthlyTable(
        spark, path, READINGS.dated_by, folders={"sensor_folder": sensor_partition}
    )


def load_with_lookback(
    readings: DataFrame,
    source_name: str,
    table: MonthlyTable,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> None:
    """Append the readings newer than the high-water mark minus ``lookback``, skipping those already stored."""
    if mark := table.high_water_mark(READINGS.mark):
        readings = readings.filter(F.col(READINGS.mark) > mark - lookback)
    insert_if_absent(table, add_load_metadata(readings, source_name), READINGS.identity)


def _load_date() -> Column:
    return F.make_date(*_LOAD_DATE_PARTITION_COLUMNS)


@contextmanager
def _dead_letter_on_failure(batch: DataFrame, dead_letters: Folder) -> Iterator[None]:
    """On failure, write the error and the batch (if readable) to the dead-letter directory, then re-raise."""
    try:
        yield
    except Exception as load_error:
        dead_letter_dir = dead_letters / datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
        log.error("Setting a failed batch aside in %s", dead_letter_dir.path)
        try:
            (dead_letter_dir / "error.txt").write_text(str(load_error))
            batch.write.parquet((dead_letter_dir / "rows").path)
        except Exception as write_error:
            load_error.add_note(
                f"The dead letter is incomplete: {type(write_error).__name__}"
            )
        raise
