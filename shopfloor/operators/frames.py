"""Helpers for creating, combining and summarising DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from functools import reduce
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType


class Bounds(NamedTuple):
    """The minimum and maximum of a column. Both are None if it has no non-null values."""

    least: Any
    greatest: Any


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and starts no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_labels(rows: DataFrame, **labels: object) -> DataFrame:
    """Prepend literal columns that identify these rows in a union."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in labels.items()), "*"
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def decimals_as_doubles(rows: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this last in a report, so amounts are summed as exact decimals."""
    decimal_cols = (
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    )
    return rows.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def compute_bounds(rows: DataFrame, columns: Sequence[str]) -> dict[str, Bounds]:
    """Compute the minimum and maximum of each column in one pass. Timestamps are returned in UTC."""
    min_max = rows.agg(
        *(F.array(F.min(name), F.max(name)).alias(name) for name in columns)
    ).first()
    return {
        name: Bounds(
            *(
                value.astimezone(UTC) if isinstance(value, datetime) else value
                for value in min_max[name]
            )
        )
        for name in columns
    }
