"""Helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

type ColumnOrName = Column | str


def as_column(value: ColumnOrName | float) -> Column:
    """Coerce a column, column name or numeric literal to a Column."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def map_values(column: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Map a column's values to the literals or expressions in ``mapping``. Unmapped values become null."""
    return F.coalesce(
        *(F.when(as_column(column) == key, value) for key, value in mapping.items())
    )


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def make_struct(**fields: object) -> Column:
    """Build a struct from named expressions and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
