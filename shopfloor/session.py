"""SparkSession setup for the CLI and a helper for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only affect performance, never results.
RECOMMENDED_SETTINGS = {
    # Unlike the default encoding, this one has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
MAX_CONCURRENT_JOBS = 8


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the UTC time zone and recommended settings, applying ``overrides`` on top."""
    conf = {
        "spark.sql.session.timeZone": "UTC",
        **RECOMMENDED_SETTINGS,
        **(overrides or {}),
    }
    return SparkSession.builder.appName("shopfloor").config(map=conf).getOrCreate()


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item in a thread pool, so Spark jobs on small tables do not leave the cluster idle.

    All items are attempted; the first failure is raised once the others have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
