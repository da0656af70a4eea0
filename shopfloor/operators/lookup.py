"""Many-to-one lookup joins that tolerate key skew."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# This many ids, with their keys or aliases, take tens of megabytes on each executor.
MAX_BROADCAST_ROWS = 250_000


def lookup(
    rows: DataFrame,
    details: DataFrame,
    on: str | Sequence[str],
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join ``rows`` to the lookup table ``details``, tolerating skew. ``details`` must have at most one row per key.

    Master data grows with the company, so no broadcast is forced. Spark broadcasts ``details`` when its size is
    under the session's threshold. Otherwise it shuffles both sides and AQE splits skewed partitions across
    several tasks.

    AQE skips that split if the operator before or after the join shares its partitioning, which would leave a
    hot key in one task. The join therefore uses temporary copies of the join keys that no other operator can share.
    """
    join_keys = [on] if isinstance(on, str) else on
    key_copies = {
        f"_lookup_{key}": F.when(F.col(key).isNotNull(), F.col(key))
        for key in join_keys
    }
    return (
        rows.withColumns(key_copies)
        .join(details.withColumns(key_copies).drop(*join_keys), list(key_copies), how)
        .drop(*key_copies)
    )


def can_broadcast(details: DataFrame) -> bool:
    """Return whether broadcasts are enabled and narrow ``details`` fits one, by row count, not Spark's estimate."""
    is_enabled = not details.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return is_enabled and details.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(details: DataFrame) -> DataFrame:
    """Add a broadcast hint to narrow ``details`` if ``can_broadcast``, to avoid sorting the other side of the join."""
    return F.broadcast(details) if can_broadcast(details) else details
