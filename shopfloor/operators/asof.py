"""As-of join: match each left row to the latest preceding right row."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.dates import DAY, floor_time
from shopfloor.operators.frames import union_all


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    *,
    inclusive: bool = False,
    prefer: Sequence[str] | None = None,
    block: timedelta = DAY,
) -> DataFrame:
    """Join each left row to the latest earlier right row with the same keys. Unmatched rows get nulls.

    ``inclusive`` also matches right rows with an equal timestamp. ``prefer`` lists the columns that rank eligible
    rows, highest first, and defaults to ``right_time_col``. Null keys and timestamps never match. The two sides
    must not share column names other than the join keys.

    Both sides are unioned and sorted within each key and ``block`` of time, which avoids a range join and spreads
    a skewed key across many tasks. Each block is seeded with the best match from all preceding blocks.
    """
    value_cols = [name for name in right.columns if name not in join_keys]
    ranking_cols = list(dict.fromkeys([*(prefer or [right_time_col]), *value_cols]))
    right_tagged = (
        right.dropna(subset=[*join_keys, right_time_col])
        .groupBy(*join_keys, F.col(right_time_col).alias("_time"))
        .agg(F.max(F.struct(*ranking_cols)).alias("_match"))
        .withColumns({"_block": floor_time("_time", block), "_asks": F.lit(False)})
    )
    left_tagged = left.withColumns(
        {
            "_time": F.col(left_time_col),
            "_block": floor_time(left_time_col, block),
            "_asks": F.lit(True),
        }
    )
    timeline = union_all([left_tagged, right_tagged])

    preceding_blocks = (
        Window.partitionBy(*join_keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_seeds = (
        timeline.groupBy(*join_keys, "_block")
        .agg(F.max("_match").alias("_match"))
        .withColumns(
            {"_match": F.max("_match").over(preceding_blocks), "_asks": F.lit(False)}
        )
    )

    tiebreaker = F.asc("_asks") if inclusive else F.desc("_asks")
    cumulative_window = (
        Window.partitionBy("_block", *join_keys)
        .orderBy(F.asc_nulls_first("_time"), tiebreaker)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = (
        union_all([timeline, block_seeds])
        .withColumn("_match", F.max("_match").over(cumulative_window))
        .filter("_asks")
    )
    return joined.select(
        *left.columns, *(F.col("_match")[name].alias(name) for name in value_cols)
    )
