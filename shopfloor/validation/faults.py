"""Inject known faults into real tables to test whether the data quality checks detect them.

Sampling is deterministic, based on a hash of the seed, the fault type and the row's key. It does not depend on
row order or partitioning, so a retried task produces the same output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTLIER_FACTORS = (0.5, 1.5)

# Maximum distance of an injected value from its valid range, as a fraction of the range's width.
MAX_OVERSHOOT = 0.25


def inject_nulls(
    rows: DataFrame, key: str, column: str, rate: float, seed: int
) -> DataFrame:
    """Set a fraction of a column's values to null and mark those rows with ``was_blanked``."""
    is_sampled = _seeded_uniform(key, seed, f"blank {column}") < rate
    return rows.withColumns(
        {"was_blanked": is_sampled, column: F.when(~is_sampled, F.col(column))}
    )


def inject_outliers(
    rows: DataFrame, key: str, column: str, flag: str, rate: float, seed: int
) -> DataFrame:
    """Scale a fraction of a column's values up or down by 50%, setting ``was_scaled`` and the ``flag`` column."""
    is_sampled = _seeded_uniform(key, seed, f"scale {column}") < rate
    scale_down, scale_up = OUTLIER_FACTORS
    factor = (
        F.when(~is_sampled, 1.0)
        .when(_seeded_uniform(key, seed, f"direction {column}") < 0.5, scale_down)
        .otherwise(scale_up)
    )
    return rows.withColumns(
        {
            "was_scaled": is_sampled,
            column: F.col(column) * factor,
            flag: F.col(flag) | is_sampled,
        }
    )


def inject_out_of_range(
    rows: DataFrame,
    key: str,
    column: str,
    flag: str,
    low: Column,
    high: Column,
    rate: float,
    seed: int,
) -> DataFrame:
    """Move a fraction of a column's values just outside their range, setting ``was_moved`` and the ``flag`` column."""
    is_sampled = (_seeded_uniform(key, seed, f"move {column}") < rate) & (
        low < high
    ).eqNullSafe(True)
    overshoot = (
        (high - low)
        * (1 - _seeded_uniform(key, seed, f"distance {column}"))
        * MAX_OVERSHOOT
    )
    invalid_value = F.when(
        _seeded_uniform(key, seed, f"side {column}") < 0.5, low - overshoot
    ).otherwise(high + overshoot)
    new_value = F.when(is_sampled, invalid_value).otherwise(F.col(column))
    return rows.withColumns(
        {"was_moved": is_sampled, column: new_value, flag: F.col(flag) | is_sampled}
    )


def inject_duplicates(
    rows: DataFrame, key: str, rate: float, seed: int, suffix: str | None = None
) -> DataFrame:
    """Duplicate a fraction of the rows, optionally appending ``suffix`` to each duplicate's string key.

    ``copies`` is the number of times the row appears in the output, and ``is_copy`` marks the duplicate.
    """
    with_copy_count = rows.withColumn(
        "copies", F.when(_seeded_uniform(key, seed, "repeat") < rate, 2).otherwise(1)
    )
    exploded = with_copy_count.withColumn(
        "is_copy", F.explode(F.slice(F.lit([False, True]), 1, F.col("copies")))
    )
    if suffix:
        return exploded.withColumn(
            key,
            F.when(F.col("is_copy"), F.concat(key, F.lit(suffix))).otherwise(
                F.col(key)
            ),
        )
    return exploded


def _seeded_uniform(key: str, seed: int, salt: str) -> Column:
    """Return a deterministic value uniformly distributed in [0, 1), independent across keys and salts."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), key), 11) / float(
        2**53
    )
