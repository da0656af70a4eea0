"""Mergeable measures that support partial aggregation."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopfloor.functions.columns import ColumnOrName, as_column


class Measure(NamedTuple):
    """A per-row expression and the aggregate function that merges both row values and partial aggregates."""

    value: Column
    merge: Callable[[str], Column]


type Measures = Mapping[str, Measure]


def row_count(condition: ColumnOrName = True) -> Measure:
    """Return a measure that counts rows matching ``condition`` (all rows by default)."""
    return Measure(as_column(condition).cast("int"), F.sum)


def total(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.sum)


def min_measure(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.min)


def max_measure(value: ColumnOrName) -> Measure:
    return Measure(as_column(value), F.max)


def contributions(measures: Measures) -> list[Column]:
    """Return each measure's per-row expression, aliased to the measure name."""
    return [measure.value.alias(name) for name, measure in measures.items()]


def merge_measures(measures: Measures) -> list[Column]:
    """Return an aggregate expression per measure that merges the column of the same name."""
    return [measure.merge(name).alias(name) for name, measure in measures.items()]
