"""Task sizing by row count, so that more data produces more tasks rather than larger ones.

Spark sizes tasks by compressed bytes, but telemetry is 10 to 30 times larger in memory.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 500_000

_SCAN_TASKS = "spark.sql.files.minPartitionNum"

# Scan task counts requested by each session's active ``scans_sized_for`` contexts.
_scan_requests: dict[SparkSession, list[int]] = {}
_scan_lock = Lock()


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that keeps the cores busy and lets each task sort or aggregate its rows in memory.

    The minimum is two, because with a single partition Spark would also run all downstream steps in one task.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(2, parallelism, ceil(row_count / MAX_ROWS_PER_TASK))


def repartition_by_size(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size. AQE may coalesce them only if all rows fit one task.

    Uses at least ``spark.sql.shuffle.partitions`` partitions; with fewer, a later join on the keys would reshuffle.
    """
    spark, row_count = rows.sparkSession, rows.count()
    if row_count <= MAX_ROWS_PER_TASK:
        return rows.repartition(*keys)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(get_task_count(spark, row_count), shuffle_partitions), *keys
    )


@contextmanager
def scans_sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily size file scans with ``get_task_count``, unless the session sets its own ``minPartitionNum``.

    Threads share the session config, so the largest requested count applies while their contexts overlap.
    """
    task_count = max(
        get_task_count(spark, row_count), spark.sparkContext.defaultParallelism
    )
    with _scan_lock:
        if can_override := spark in _scan_requests or not spark.conf.get(
            _SCAN_TASKS, None
        ):
            _set_scan_requests(spark, [*_scan_requests.get(spark, ()), task_count])
    try:
        yield
    finally:
        if can_override:
            with _scan_lock:
                _scan_requests[spark].remove(task_count)
                _set_scan_requests(spark, _scan_requests[spark])


def _set_scan_requests(spark: SparkSession, requests: list[int]) -> None:
    if requests:
        spark.conf.set(_SCAN_TASKS, max(requests))
        _scan_requests[spark] = requests
    else:
        del _scan_requests[spark]
        spark.conf.unset(_SCAN_TASKS)
