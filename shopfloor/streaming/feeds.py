"""Helpers for reading file stream sources and running streaming queries."""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopfloor.sources.catalog import TableSpec

_POLL_SECONDS = 1


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    spec: TableSpec,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``input_dir/<table>``. ``max_batch_bytes`` splits a backlog across micro-batches."""
    rate_limit_options = (
        {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    )
    reader = spark.readStream.schema(spec.schema).options(
        recursiveFileLookup=True, **rate_limit_options
    )
    return reader.parquet(f"{input_dir}/{spec.name}")


def run(
    writers: Iterable[DataStreamWriter], trigger_interval: timedelta | None = None
) -> None:
    """Run queries concurrently until all available data is processed, or indefinitely if ``trigger_interval`` is set.

    If one query fails, the others are stopped and its error is raised.
    """
    trigger = (
        {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
        if trigger_interval
        else {"availableNow": True}
    )
    queries: list[StreamingQuery] = []
    try:
        for writer in writers:
            queries.append(writer.trigger(**trigger).start())
        while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
