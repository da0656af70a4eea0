"""Distributed row numbers and running totals that avoid moving a whole table, or a whole key, into one task.

Rows are split into consecutive blocks. Each block is processed independently and then offset by the totals of the
preceding blocks.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import sum_or_zero
from shopfloor.functions.columns import ColumnOrName
from shopfloor.functions.dates import DAY, floor_time
from shopfloor.operators.frames import literal_rows
from shopfloor.sources.folders import materialize


def running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global running total of each named amount, including the current row. ``order_by`` must have no ties.

    The blocks are range partitions. Their boundaries are sampled, so they are materialized before being read twice.
    """
    blocks = materialize(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )
    block_totals = blocks.groupBy("_block").agg(
        *(sum_or_zero(amounts[name]).alias(f"_{name}") for name in amounts)
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.col(f"_{name}") + F.sum(amount).over(window)
        for name, amount in amounts.items()
    }
    with_offsets = blocks.join(
        F.broadcast(_preceding_block_totals(block_totals)), "_block"
    )
    return with_offsets.withColumns(running_sums).select(*df.columns, *amounts)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global row number, starting at 1."""
    return running_totals(df, order_by, {output_col: F.lit(1)})


def number_rows_by_time(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    output_col: str,
    block_size: timedelta = DAY,
    newest_first: bool = False,
) -> DataFrame:
    """Number each key's rows from 1 in time order. Keys and timestamps must not be null; ``df`` is read twice."""
    direction = F.desc if newest_first else F.asc
    blocks = df.withColumn("_block", floor_time(time_col, block_size))
    preceding_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(direction("_block"))
    ) - F.col("count")
    offsets = (
        blocks.groupBy(*keys, "_block")
        .count()
        .select(*keys, "_block", preceding_count.alias("_earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(
            direction(time_col), direction(tiebreak_col)
        )
    )
    return blocks.join(offsets, [*keys, "_block"]).select(
        *df.columns, (F.col("_earlier") + row_number).alias(output_col)
    )


def _preceding_block_totals(block_totals: DataFrame) -> DataFrame:
    """Compute exclusive prefix sums of the block totals on the driver. There is only one row per shuffle partition."""
    offsets, prefix_sums = [], [0] * len(block_totals.columns[1:])
    for block, *amounts in sorted(block_totals.collect()):
        offsets.append((block, *prefix_sums))
        prefix_sums = [
            total + amount for total, amount in zip(prefix_sums, amounts, strict=True)
        ]
    return literal_rows(block_totals.sparkSession, offsets, block_totals.schema)
