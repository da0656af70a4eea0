"""Readers for the operational tables."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.clock import month_starts_before
from shopfloor.operators.dedupe import drop_duplicate_rows, latest_per_key
from shopfloor.sources.catalog import DuplicateKind, TableSpec


class Source(ABC):
    """Base class for sources of the operational tables. ``name`` is recorded on the rows loaded from the source.

    ``changed_at`` names the source's last-modified timestamp column, if it has one.
    ``has_daily_files`` indicates that each telemetry file contains a single day of data.
    """

    name: str
    changed_at: ClassVar[str | None] = None
    has_daily_files: ClassVar[bool] = False

    @abstractmethod
    def raw(self, spec: TableSpec) -> DataFrame:
        """Return the raw table, including duplicates and old versions."""

    def current(self, spec: TableSpec, after: datetime | None = None) -> DataFrame:
        """Return one row per key, keeping the latest version. With ``after``, read only rows past that watermark."""
        df = self.raw(spec)
        return self._one_per_key(
            spec, df.filter(F.col(spec.mark) > after) if after else df
        )

    def _one_per_key(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        if spec.repeats is DuplicateKind.VERSIONS:
            return latest_per_key(df, [spec.key], ["updated_at"])
        if spec.repeats is DuplicateKind.COPIES:
            return drop_duplicate_rows(df, [spec.key])
        return df


@dataclass(frozen=True)
class Extracts(Source):
    """A source backed by a folder with one Parquet file or dataset, ``<table>.parquet``, per table.

    If ``arrived_before`` is set, only rows that arrived before that timestamp are returned.
    """

    spark: SparkSession
    folder: str
    arrived_before: datetime | None = None
    name: str = "extracts"

    def raw(self, spec: TableSpec) -> DataFrame:
        df = self.spark.read.schema(spec.ddl).parquet(
            f"{self.folder}/{spec.name}.parquet"
        )
        if self.arrived_before and spec.arrival:
            return df.filter(F.col(spec.arrival) < self.arrived_before)
        return df

    def month_by_month(self, as_of: datetime, months: int) -> list["Extracts"]:
        """Return backfill snapshots as of each of the last ``months`` month starts, followed by the full source."""
        return [
            replace(self, arrived_before=start)
            for start in month_starts_before(as_of, months)
        ] + [self]
