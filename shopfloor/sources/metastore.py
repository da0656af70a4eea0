"""Publish tables to the session catalog so that dashboards and other SQL clients can query them by name."""

from typing import Literal

from pyspark.sql import DataFrame


def save_as_table(
    df: DataFrame, table_name: str, mode: Literal["overwrite", "append"] = "overwrite"
) -> None:
    """Save ``df`` as ``[database.]table``, creating the database if needed. Empty input never overwrites a table."""
    database = table_name.rpartition(".")[0]
    if database:
        df.sparkSession.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
            {"database": database},
        )
    df.write.mode("ignore" if df.isEmpty() else mode).saveAsTable(table_name)
