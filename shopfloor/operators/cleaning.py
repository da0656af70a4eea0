"""Column name normalization, null filling and schema enforcement. These functions never drop rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shopfloor.functions.dates import parse_timestamp


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace spaces with underscores."""
    return df.toDF(*(name.strip().lower().replace(" ", "_") for name in df.columns))


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls and NaN with a default value per column. Columns missing from ``df`` are ignored."""
    column_types = {
        field.name: field.dataType for field in df.schema if field.name in defaults
    }
    return enforce_types(df, column_types).withColumns(
        {
            name: F.coalesce(name, F.lit(defaults[name]).cast(data_type))
            for name, data_type in column_types.items()
        }
    )


def enforce_types(df: DataFrame, column_types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to the given types; invalid values and NaN become null. Columns missing from ``df`` are ignored."""
    fields_to_cast = (field for field in df.schema if field.name in column_types)
    return df.withColumns(
        {
            field.name: _cast_or_null(field, column_types[field.name])
            for field in fields_to_cast
        }
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Return exactly the columns and types in ``schema``. Missing optional columns are filled with nulls."""
    typed_df = enforce_types(
        normalize_column_names(df), {field.name: field.dataType for field in schema}
    )
    missing_cols = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in typed_df.columns
    }
    return typed_df.withColumns(missing_cols).select(*schema.names)


def _cast_or_null(source_field: StructField, target_type: DataType) -> Column:
    if isinstance(source_field.dataType, StringType) and isinstance(
        target_type, TimestampType
    ):
        return parse_timestamp(F.col(source_field.name))
    value = F.col(source_field.name).try_cast(target_type)
    return (
        F.when(~F.isnan(value), value)
        if isinstance(target_type, DoubleType | FloatType)
        else value
    )
