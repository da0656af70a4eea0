"""Deduplication by key.

Each of these operators partially deduplicates every input partition before the shuffle, so a heavily duplicated
key sends only one row per partition to the reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shopfloor.functions.columns import ColumnOrName

# Fraction of rows sampled to detect hot keys, and the maximum number of keys to prune (most frequent first).
HOT_KEY_SAMPLE_FRACTION = 0.002
MAX_HOT_KEYS = 10_000


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``. Null keys are treated as equal."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def drop_duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Intended for tables where rows that share a key are identical.

    Unlike ``dropDuplicates``, this does not aggregate every non-key column.
    """
    return first_per_key(df, keys, keys)


def prune_hot_keys(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Prune duplicates of hot keys ahead of a shuffle on coarser keys, which Spark cannot deduplicate map-side.

    Use this when only the row with the minimum ``order_col`` per key is kept after the shuffle. A key is hot if it
    occurs at least twice in a small sample. Its minimum sampled row replaces all of its rows with an equal or
    greater ``order_col``, so the true minimum is kept regardless of the sample. ``order_col`` must not be null.
    """
    value_cols = [
        order_col,
        *(name for name in df.columns if name not in (*keys, order_col)),
    ]
    sampled = df.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*keys)
    sampled = sampled.agg(
        F.count("*").alias("_hits"), F.min(F.struct(*value_cols)).alias("_least")
    ).filter(F.col("_hits") > 1)
    top_keys = (
        sampled.orderBy(F.desc("_hits")).limit(MAX_HOT_KEYS).select(*keys, "_least.*")
    )
    hot_keys = df.sparkSession.createDataFrame(top_keys.toArrow(), top_keys.schema)
    is_superseded = [
        *(df[key] == hot_keys[key] for key in keys),
        df[order_col] >= hot_keys[order_col],
    ]
    return df.join(F.broadcast(hot_keys), is_superseded, "left_anti").unionByName(
        hot_keys
    )


def key_bitmaps(df: DataFrame, key: str, partition_expr: Column) -> DataFrame:
    """Build exact bitmaps of the keys in each partition: ``bits`` and ``row_count`` per ``word`` and ``place``.

    ``place`` holds the value of ``partition_expr``. A word covers 64 consecutive integers, or a single key of any
    other type. Sequential ids therefore shuffle very little data, and sparse ids no more than the keys themselves.
    """
    word, bit = F.col(key), F.lit(1).cast("long")
    if isinstance(df.schema[key].dataType, IntegralType):
        bit = F.call_function(
            "shiftleft", bit, F.coalesce(word.bitwiseAND(63).cast("int"), F.lit(0))
        )
        word = F.shiftright(word.cast("long"), 6)
    grouped = df.groupBy(word.alias("word"), partition_expr.alias("place"))
    return grouped.agg(F.bit_or(bit).alias("bits"), F.count("*").alias("row_count"))


def collapse_resubmissions(df: DataFrame, submission_cols: Sequence[str]) -> DataFrame:
    """Deduplicate rows that differ only in ``submission_cols``, keeping the first when sorted by those columns.

    The ``copies`` column counts the input rows behind each output row.
    """
    content_cols = [name for name in df.columns if name not in submission_cols]
    merged = df.groupBy(*content_cols).agg(
        F.min(F.struct(*submission_cols)).alias("_first"), F.count("*").alias("copies")
    )
    return merged.select(*content_cols, "_first.*", "copies").select(
        *df.columns, "copies"
    )
