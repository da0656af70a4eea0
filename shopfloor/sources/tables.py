"""Tables stored as plain Parquet datasets that any reader can open. Each supports one writer at a time.

Changes that cannot simply be recomputed are fully staged next to the table, then committed with a single
marker. A failure before the commit leaves the table unchanged; after the commit, the next writer rolls the
change forward. A restart therefore neither loses nor duplicates rows.
"""

import json
import posixpath
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shopfloor.clock import to_utc_date
from shopfloor.functions.columns import ColumnOrName, as_column
from shopfloor.functions.dates import date_key, utc_date
from shopfloor.operators.dedupe import first_per_key, key_bitmaps
from shopfloor.operators.frames import compute_bounds, literal_rows
from shopfloor.operators.sizing import MIN_ROWS_PER_TASK, get_task_count
from shopfloor.session import map_concurrently
from shopfloor.sources.catalog import READINGS, TableSpec
from shopfloor.sources.folders import Folder, TempFolder

MONTH_PARTITION_COLUMN = "stored_month"
DAY = "stored_day"
UNDATED_PARTITION = 0

# Default compression codec, used unless the session configures one.
CODEC = "zstd"

# Data is staged in "written". The commit marker is named after the operation and renamed to "done" once applied.
_WRITTEN = "written"
_RECEIPTS = "receipts"
_SCHEMA_FILE = "schema.json"
_REPLACED_FILE = "replaced.txt"
_DONE = "done"
_APPEND = "append"
_REPLACE_ALL = "replace-all"
_REPLACE_PARTITIONS = "replace-folders"
_COMMITTED = {_APPEND, _REPLACE_ALL, _REPLACE_PARTITIONS}


@dataclass(frozen=True)
class StagedRows:
    """Rows written to a staging directory but not yet committed to the table."""

    change: Folder
    schema: StructType
    is_partitioned: bool

    @cached_property
    def rows(self) -> DataFrame:
        staged_df = self.change.spark.read.schema(self.schema).parquet(
            (self.change / _WRITTEN).path
        )
        return staged_df.select(*self.schema.names)

    @cached_property
    def is_empty(self) -> bool:
        return (
            not (self.change / _WRITTEN).names()
            if self.is_partitioned
            else self.rows.isEmpty()
        )

    def months(self) -> list[int]:
        """Return the month partitions staged for a monthly table."""
        return _list_month_partitions(self.change / _WRITTEN)


class Table:
    """A Parquet dataset, optionally partitioned by the derived columns in ``folders``.

    The schema comes from the last write, falling back to the declared schema and then to the files. A table with
    a known schema reads as empty until data is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        folders: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._folders = dict(folders or {})
        parent, name = posixpath.split(self.path)
        self._home = Folder(spark, self.path)
        self._pending = Folder(spark, posixpath.join(parent, "_pending", name))
        self._notes = Folder(spark, posixpath.join(parent, "_notes", name))

    def exists(self) -> bool:
        return bool(self._home.names())

    def read(self) -> DataFrame:
        return self._read_folders(F.lit(True))

    def count(self) -> int:
        return self.read().count() if self.exists() else 0

    def high_water_mark(self, column: str) -> datetime | None:
        """Return the maximum of a timestamp column for resuming incremental loads, or None if the table is empty."""
        self.recover()
        for df in self._latest_first(column) if self.exists() else ():
            if max_timestamp := compute_bounds(df, [column])[column].greatest:
                return max_timestamp
        return None

    def progress(self, progress_key: str) -> datetime | None:
        """Return the timestamp up to which an upstream table has been processed, without scanning either table."""
        progress_file = self._notes / progress_key
        text = (
            progress_file.read_text()
            if progress_file.exists() and self.exists()
            else ""
        )
        return datetime.fromisoformat(text) if text else None

    def record_progress(self, progress_key: str, processed_until: datetime) -> None:
        """Record progress after a write. The write must be idempotent, as a failure before this call replays it."""
        (self._notes / progress_key).write_text(processed_until.isoformat())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table without staging and read it back. Use only for tables that a rerun can rebuild."""
        self.recover()
        _overwrite(self._writer(rows), self.path)
        return self.read()

    def append(self, rows: DataFrame, is_dealt: bool = False) -> None:
        """Append ``rows`` in a single all-or-nothing commit. An empty batch is a no-op."""
        with self.stage(rows, is_dealt) as staged:
            self.append_staged(staged)

    def append_stream(self, rows: DataFrame) -> DataStreamWriter:
        """Return an exactly-once streaming append writer. The stream must be the table's only writer."""
        self.schema = rows.schema
        writer = (
            rows.withColumns(self._folders)
            .writeStream.format("parquet")
            .option("path", self.path)
        )
        return writer.partitionBy(*self._folders)

    def rewrite(self, rows: DataFrame) -> None:
        """Overwrite the table via staging, so ``rows`` may derive from the table itself. An empty batch is a no-op."""
        with self.stage(rows) as staged:
            self.replace_by_staged(staged)

    def deal(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        """Deduplicate by ``keys`` and distribute for writing. Keeps the first row by ``order``, or any if omitted."""
        return self._dealt(first_per_key(rows, keys, order or keys))

    @contextmanager
    def stage(self, rows: DataFrame, is_dealt: bool = False) -> Iterator[StagedRows]:
        """Write ``rows`` to a staging directory in the table's layout so they can be inspected before committing.

        Set ``is_dealt`` to skip the shuffle when the rows come from ``deal`` or from a table with the same layout.
        """
        self.recover()
        staging_dir = TempFolder(self._pending)
        try:
            self._writer(rows, is_dealt).parquet((staging_dir / _WRITTEN).path)
            yield StagedRows(staging_dir, rows.schema, bool(self._folders))
        finally:
            if _COMMITTED.isdisjoint(staging_dir.names()):
                staging_dir.remove()

    def has_receipt(self, receipt: str) -> bool:
        self.recover()
        return (self._notes / _RECEIPTS / receipt).exists()

    def append_staged(self, staged: StagedRows, receipt: str | None = None) -> None:
        """Append staged rows by moving their files. ``receipt`` is an idempotency key recorded in the same commit."""
        if receipt:
            (staged.change / _RECEIPTS / receipt).create()
        if receipt or not staged.is_empty:
            self._commit(staged, _APPEND)

    def replace_by_staged(self, staged: StagedRows) -> None:
        """Overwrite the table with the staged rows. An empty batch is a no-op."""
        if not staged.is_empty:
            self._commit(staged, _REPLACE_ALL if self.exists() else _APPEND)

    def recover(self) -> None:
        """Roll forward changes that were committed but not fully applied. Writers must call this before reading."""
        for name in self._pending.names():
            staging_dir = self._pending / name
            for kind in _COMMITTED.intersection(staging_dir.names()):
                self._apply(staging_dir, kind)

    def _read_folders(self, partition_filter: Column) -> DataFrame:
        if self.schema is None or self.exists():
            df = self._reader().parquet(self.path)
        else:
            df = literal_rows(self.spark, [], self.schema).withColumns(self._folders)
        return df.filter(partition_filter).drop(*self._folders)

    def _latest_first(self, column: str) -> Iterator[DataFrame]:
        """Yield subsets of the table such that the first non-empty one contains the maximum of ``column``."""
        yield self.read()

    def _reader(self) -> DataFrameReader:
        return (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )

    def _writer(self, rows: DataFrame, is_dealt: bool = False) -> DataFrameWriter:
        self.schema = rows.schema
        output_df = self._sorted(
            (rows if is_dealt else self._dealt(rows)).withColumns(self._folders)
        )
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", CODEC)
        return output_df.write.option("compression", codec).partitionBy(*self._folders)

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """Hook for subclasses to repartition rows before writing."""
        return rows

    def _sorted(self, rows: DataFrame) -> DataFrame:
        """Hook for subclasses to sort rows within each Spark partition before writing."""
        return rows

    def _commit(self, staged: StagedRows, kind: str) -> None:
        if kind != _APPEND:
            (staged.change / _SCHEMA_FILE).write_text(staged.schema.json())
        (staged.change / kind).create()
        self._apply(staged.change, kind)

    def _apply(self, staging_dir: Folder, kind: str) -> None:
        """Apply a committed change. A replace truncates, then switches its marker to append before moving any files."""
        data_dir = staging_dir / _WRITTEN
        if kind != _APPEND:
            self._empty(staging_dir, kind)
            (staging_dir / kind).rename(staging_dir / _APPEND)
        self._home.create()
        data_dir.merge_into(self._home)
        for receipt in (staging_dir / _RECEIPTS).names():
            (self._notes / _RECEIPTS / receipt).create()
        (staging_dir / _APPEND).rename(staging_dir / _DONE)

    def _empty(self, staging_dir: Folder, kind: str) -> None:
        """Truncate the table or partitions being replaced by overwriting them with an empty DataFrame."""
        empty_df = literal_rows(
            self.spark,
            [],
            StructType.fromJson(json.loads((staging_dir / _SCHEMA_FILE).read_text())),
        )
        if kind == _REPLACE_ALL:
            _overwrite(self._writer(empty_df), self.path)
        else:
            partition_dirs = (staging_dir / _REPLACED_FILE).read_text().split()
            map_concurrently(
                self.spark,
                lambda name: _overwrite(empty_df.write, (self._home / name).path),
                partition_dirs,
            )


class MonthlyTable(Table):
    """A table partitioned by the UTC month (yyyyMM) of ``dated_by``. Rows with a null timestamp go to month 0.

    In method names, a *part* is the finest-grained time partition and the unit of rewriting. Writes rebalance by day
    and sort by timestamp, so each file covers a narrow time range and file count scales with data size, not task count.
    """

    part_column = MONTH_PARTITION_COLUMN

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dated_by: ColumnOrName,
        schema: StructType | None = None,
        folders: Mapping[str, Column] | None = None,
    ):
        self.time_column = dated_by if isinstance(dated_by, str) else None
        self._instant = as_column(dated_by)
        self._month = month_partition_expr(self._instant)
        self._day = F.coalesce(
            date_key(utc_date(self._instant)), F.lit(UNDATED_PARTITION)
        )
        self._part = self._day if self.part_column == DAY else self._month
        super().__init__(
            spark,
            path,
            schema,
            {
                MONTH_PARTITION_COLUMN: self._month,
                self.part_column: self._part,
                **(folders or {}),
            },
        )

    def months(self) -> list[int]:
        """Return the existing month partitions, oldest first."""
        return _list_month_partitions(self._home)

    def months_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct month partition values for ``rows``."""
        return collect_distinct_months(rows, self._instant)

    def read_months(self, months: Collection[int]) -> DataFrame:
        return self._read_folders(F.col(MONTH_PARTITION_COLUMN).isin(*months))

    def read_period(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows with timestamps in ``[start, end)``, pruning month partitions outside that range."""
        df = self._read_folders(
            F.col(MONTH_PARTITION_COLUMN).between(
                month_number(start), month_number(end)
            )
        )
        return df.filter((self._instant >= start) & (self._instant < end))

    def rewrite_months(self, rows: DataFrame, months: Collection[int]) -> None:
        """Overwrite the given month partitions with ``rows``. Any without replacement rows are truncated."""
        dirs = self._part_folders(self._home)
        self.rewrite_parts(
            rows,
            [
                partition
                for partition in dirs
                if _parse_partition_value(dirs[partition].partition("/")[0]) in months
            ],
        )

    def parts_of(self, rows: DataFrame) -> set[int]:
        return {
            partition for (partition,) in rows.select(self._part).distinct().collect()
        }

    def rows_per_part(self, rows: DataFrame) -> dict[int, int]:
        return dict(rows.groupBy(self._part).count().collect())

    def staged_parts(self, staged: StagedRows) -> set[int]:
        return set(self._part_folders(staged.change / _WRITTEN))

    def read_parts(self, partitions: Collection[int]) -> DataFrame:
        return self._read_folders(F.col(self.part_column).isin(*partitions))

    def in_parts(self, partitions: Collection[int]) -> Column:
        """Return a predicate matching rows that belong to the given partitions."""
        return self._part.isin(*partitions)

    def parts_sharing(
        self, existing_df: DataFrame, rows: DataFrame, keys: Sequence[str]
    ) -> set[int]:
        """Return the partitions that may contain keys common to both inputs, using bitmaps of the first key column."""
        existing_bitmaps, new_bitmaps = (
            key_bitmaps(df, keys[0], self._part) for df in (existing_df, rows)
        )
        new_bitmaps = new_bitmaps.select(
            "word", F.col("place").alias("new_place"), F.col("bits").alias("new_bits")
        )
        overlap_df = existing_bitmaps.join(new_bitmaps, "word").filter(
            F.col("bits").bitwiseAND(F.col("new_bits")) != 0
        )
        if self.time_column in keys:
            overlap_df = overlap_df.filter(F.col("place") == F.col("new_place"))
        return {
            partition
            for (partition,) in overlap_df.select(
                F.explode(F.array("place", "new_place"))
            )
            .distinct()
            .collect()
        }

    def deal(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName] = ()
    ) -> DataFrame:
        """Deduplicate and distribute rows for writing in one shuffle, range-partitioning by day and key.

        The keys are profiled first. If a key spans multiple days or is skewed enough to fill a task, fall back to
        deduplicating with a map-side reduction and a shuffle by key, then rebalancing by day.
        """
        bucket_stats = key_bitmaps(rows, keys[0], self._day).groupBy("word")
        bucket_stats = bucket_stats.agg(
            F.sum("row_count").alias("row_count"),
            F.max("row_count").alias("crowd"),
            (F.sum(F.bit_count("bits")) > F.bit_count(F.bit_or("bits"))).alias(
                "spans_days"
            ),
        )
        row_count, max_bucket_rows, spans_days = bucket_stats.agg(
            F.sum("row_count"), F.max("crowd"), F.max("spans_days")
        ).first()
        if not row_count:
            return rows.limit(0)
        num_tasks = get_task_count(self.spark, row_count)
        if max_bucket_rows > max(row_count / num_tasks, MIN_ROWS_PER_TASK) or (
            spans_days and self.time_column not in keys
        ):
            return super().deal(rows, keys, order)
        repartitioned_df = rows.withColumn(DAY, self._day).repartitionByRange(
            num_tasks, DAY, *keys
        )
        return first_per_key(repartitioned_df, [*keys, DAY], order or keys).select(
            *rows.columns
        )

    def rewrite_parts(self, rows: DataFrame, partitions: Collection[int]) -> None:
        """Overwrite the given partitions with ``rows``, writing the data only once."""
        with self.stage(rows) as staged:
            replaced_dirs = [
                path
                for partition, path in self._part_folders(self._home).items()
                if partition in partitions
            ]
            (staged.change / _REPLACED_FILE).write_text("\n".join(replaced_dirs))
            self._commit(staged, _REPLACE_PARTITIONS)

    def _part_folders(self, root: Folder) -> dict[int, str]:
        partition_dirs = root.names()
        if self.part_column == DAY:
            partition_dirs = [
                f"{month}/{day}"
                for month in partition_dirs
                for day in (root / month).names()
            ]
        return {_parse_partition_value(path): path for path in partition_dirs}

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(DAY, self._day).hint("rebalance", DAY).select(*rows.columns)
        )

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self._folders, self._instant)

    def _latest_first(self, column: str) -> Iterator[DataFrame]:
        if column == self.time_column:
            return (
                self.read_parts([partition])
                for partition in sorted(self._part_folders(self._home), reverse=True)
            )
        return super()._latest_first(column)


class DailyTable(MonthlyTable):
    """A monthly table subpartitioned by day (yyyyMMdd), for data too large to rewrite a month at a time."""

    part_column = DAY


def month_partition_expr(timestamp: ColumnOrName) -> Column:
    day = utc_date(timestamp)
    return F.coalesce(F.year(day) * 100 + F.month(day), F.lit(UNDATED_PARTITION))


def collect_distinct_months(rows: DataFrame, timestamp: ColumnOrName) -> set[int]:
    return {
        month
        for (month,) in rows.select(month_partition_expr(timestamp))
        .distinct()
        .collect()
    }


def month_number(timestamp: datetime) -> int:
    """Return the UTC month partition value (yyyyMM) for a timestamp."""
    day = to_utc_date(timestamp)
    return day.year * 100 + day.month


def open_table(
    spark: SparkSession, folder: str, spec: TableSpec, name: str | None = None
) -> Table:
    """Open an operational table in ``folder``. Time-based tables are partitioned by month, and telemetry by day."""
    path = f"{folder}/{name or spec.name}"
    if spec.dated_by is None:
        return Table(spark, path)
    return (DailyTable if spec is READINGS else MonthlyTable)(
        spark, path, spec.dated_by
    )


def _overwrite(writer: DataFrameWriter, path: str) -> None:
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def _list_month_partitions(folder: Folder) -> list[int]:
    return sorted(map(_parse_partition_value, folder.names()))


def _parse_partition_value(folder_name: str) -> int:
    return int(folder_name.rpartition("=")[2])
