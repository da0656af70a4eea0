"""Pagination of large, ordered result sets."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.dates import HOUR, SECOND, floor_time, to_micros

PAGE_SIZE = 50
MAX_PAGE_SIZE = 500


@dataclass(frozen=True)
class Page:
    """A page of a result set. Page numbers start at 1."""

    number: int = 1
    size: int = PAGE_SIZE

    def __post_init__(self):
        if not 1 <= self.size <= MAX_PAGE_SIZE:
            raise ValueError(f"a page holds 1 to {MAX_PAGE_SIZE} rows, not {self.size}")
        if self.number < 1:
            raise ValueError(f"pages are counted from 1, not {self.number}")

    def newest_first(self, df: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Return this page of ``df``, sorted by ``order_by`` descending.

        ``order_by`` must start with a non-null timestamp column and have no ties. ``row_no`` is a row's position in
        the full result set, and ``total_rows`` is that set's size. Row counts per hour, then per second, locate the
        time blocks that contain the page. Only those blocks are sorted, regardless of the page's offset.
        """
        time_col = order_by[0]
        last_row = self.number * self.size
        total_rows, row_offset = None, 0
        for block_size in (HOUR, SECOND):
            block = F.unix_micros(floor_time(time_col, block_size))
            offsets, end_offset = self._blocks_on_page(df, block, row_offset)
            total_rows = end_offset if total_rows is None else total_rows
            row_offset = min(offsets.values(), default=0)
            start, end = (
                (min(offsets), max(offsets) + to_micros(block_size))
                if offsets
                else (0, 0)
            )
            df = df.filter(
                F.col(time_col).between(
                    *(F.timestamp_micros(F.lit(bound)) for bound in (start, end - 1))
                )
            )

        offset_map = F.create_map(*map(F.lit, chain(*offsets.items()))).cast(
            "map<long, long>"
        )
        row_no = offset_map[block] + F.row_number().over(
            Window.partitionBy(block).orderBy(*map(F.desc, order_by))
        )
        numbered = df.select(
            row_no.alias("row_no"),
            "*",
            F.lit(total_rows).cast("long").alias("total_rows"),
        )
        return numbered.filter(
            F.col("row_no").between(last_row - self.size + 1, last_row)
        ).orderBy("row_no")

    def _blocks_on_page(
        self, df: DataFrame, block: Column, row_offset: int
    ) -> tuple[dict[int, int], int]:
        """Return the row offset of each block that overlaps this page, and the offset after all blocks."""
        last_row, offsets = self.number * self.size, {}
        for block_start, count in sorted(
            df.groupBy(block).count().collect(), reverse=True
        ):
            if row_offset < last_row and row_offset + count > last_row - self.size:
                offsets[block_start] = row_offset
            row_offset += count
        return offsets, row_offset
