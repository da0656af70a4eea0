"""Count violations of the constraints that a database would enforce but a data lake does not."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import sum_or_zero
from shopfloor.functions.columns import make_struct
from shopfloor.operators.frames import literal_rows, union_all
from shopfloor.sources import catalog
from shopfloor.validation.rules import Rule


class ForeignKey(NamedTuple):
    """A foreign key constraint: every non-null value of the child column must exist in the parent column."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


FOREIGN_KEYS = tuple(
    ForeignKey(child.name, column, parent.name, parent.key)
    for child, parents in {
        catalog.MACHINES: {"line_code": catalog.PRODUCTION_LINES},
        catalog.EMPLOYEES: {"shift_assignment": catalog.SHIFTS},
        catalog.PM_SCHEDULES: {"machine_id": catalog.MACHINES},
        catalog.ORDERS: {
            "machine_id": catalog.MACHINES,
            "product_code": catalog.PRODUCTS,
            "shift_code": catalog.SHIFTS,
            "operator_id": catalog.EMPLOYEES,
        },
        catalog.STOPS: {
            "machine_id": catalog.MACHINES,
            "order_id": catalog.ORDERS,
            "reported_by": catalog.EMPLOYEES,
        },
        catalog.INSPECTIONS: {
            "order_id": catalog.ORDERS,
            "machine_id": catalog.MACHINES,
            "inspector_id": catalog.EMPLOYEES,
            "defect_type_code": catalog.DEFECT_TYPES,
        },
        catalog.WORK_ORDERS: {
            "machine_id": catalog.MACHINES,
            "technician_id": catalog.EMPLOYEES,
            "pm_schedule_id": catalog.PM_SCHEDULES,
        },
        catalog.MOVEMENTS: {
            "part_code": catalog.SPARE_PARTS,
            "work_order_id": catalog.WORK_ORDERS,
        },
        catalog.READINGS: {"machine_id": catalog.MACHINES},
    }.items()
    for column, parent in parents.items()
)


def count_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count ``failed_rows`` and ``total_rows`` per ``rule_name`` in a single table scan."""
    result_structs = (
        make_struct(
            rule_name=rule.name,
            failed_rows=F.count_if(rule.is_broken()),
            total_rows=F.count("*"),
        )
        for rule in rules
    )
    return df.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def profile_key(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of the nulls and duplicates in a candidate key.

    ``null_rows`` counts rows with a null key column, which are never treated as duplicates. ``repeated_keys`` counts
    keys that occur more than once, and ``surplus_rows`` counts the rows beyond the first for each key.
    """
    row_count = F.col("count")
    has_null = reduce(or_, (F.col(name).isNull() for name in columns))
    key_counts = df.groupBy(*columns).count()
    return key_counts.agg(
        sum_or_zero(row_count).alias("total_rows"),
        sum_or_zero(F.when(has_null, row_count)).alias("null_rows"),
        F.count_if(~has_null & (row_count > 1)).alias("repeated_keys"),
        sum_or_zero(F.when(~has_null, row_count - 1)).alias("surplus_rows"),
    )


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count the non-null rows, orphan rows and distinct orphan values for each foreign key.

    Each child table is scanned once and pre-aggregated by value, so a hot key contributes only one row. All foreign
    keys then share a single join to the parent values.
    """
    parent_keys = list(
        dict.fromkeys((key.parent_table, key.parent_column) for key in foreign_keys)
    )
    parent_values = union_all(
        tables[table].select(
            F.lit(index).alias("parent_no"), F.col(column).cast("string").alias("value")
        )
        for index, (table, column) in enumerate(parent_keys)
    )

    def unpivot_foreign_keys(child_table: str) -> DataFrame:
        key_structs = (
            make_struct(
                key_no=index,
                parent_no=parent_keys.index(key[2:]),
                value=F.col(key.child_column).cast("string"),
            )
            for index, key in enumerate(foreign_keys)
            if key.child_table == child_table
        )
        return tables[child_table].select(F.inline(F.array(*key_structs)))

    child_values = union_all(
        map(
            unpivot_foreign_keys, dict.fromkeys(key.child_table for key in foreign_keys)
        )
    ).dropna()
    is_orphan = F.col("has_parent").isNull()
    counts = (
        child_values.groupBy("key_no", "parent_no", "value")
        .count()
        .join(
            parent_values.distinct().withColumn("has_parent", F.lit(True)),
            ["parent_no", "value"],
            "left",
        )
        .groupBy("key_no")
        .agg(
            F.sum("count").alias("checked_rows"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
    key_metadata = literal_rows(
        counts.sparkSession,
        ((index, *key[:3]) for index, key in enumerate(foreign_keys)),
        "key_no int, child_table string, child_column string, parent_table string",
    )
    return key_metadata.join(counts, "key_no", "left").fillna(0).drop("key_no")
