"""Export tables as files for downstream systems and report their validation results."""

import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopfloor import codes
from shopfloor.operators.frames import union_all
from shopfloor.session import map_concurrently
from shopfloor.sources.catalog import INSPECTIONS, ORDERS, READINGS, WORK_ORDERS
from shopfloor.sources.files import FORMATS, read_dataset, write_dataset
from shopfloor.validation.rules import Rule, at_least, at_most, one_of, required

log = logging.getLogger(__name__)

# The exported tables and the validation rules that downstream consumers rely on.
EXPORT_RULES = {
    READINGS: (),
    ORDERS: (
        at_least("actual_end", "actual_start"),
        required(one_of("status", codes.ORDER_STATUSES)),
    ),
    INSPECTIONS: (required(at_most("defects_found", "sample_size")),),
    WORK_ORDERS: (at_least("downtime_end", "downtime_start"),),
}


def count_invalid_rows(table_name: str, df: DataFrame, rules: Sequence[Rule]) -> int:
    """Log a warning for each violated rule and return the number of rows with at least one violation."""
    if not rules:
        return 0
    violations = [rule.is_broken() for rule in rules]
    invalid_count, *violation_counts = df.agg(
        F.count_if(reduce(or_, violations)), *map(F.count_if, violations)
    ).first()
    for rule, violation_count in zip(rules, violation_counts, strict=True):
        if violation_count:
            log.warning(
                "%s: %d rows break the rule %s",
                table_name,
                violation_count,
                rule.condition,
            )
    return invalid_count


def export_table(
    table_name: str,
    df: DataFrame,
    rules: Sequence[Rule],
    output_dir: str,
    gzip_text: bool = True,
) -> DataFrame:
    """Validate a table, write all rows to ``output_dir/<format>/<table_name>`` and return read-back statistics.

    Text formats are compressed by default because plain-text telemetry is many times larger than Parquet.
    Both nulls and empty strings count as blank cells, since CSV cannot distinguish them.
    """
    spark = df.sparkSession
    invalid_count = count_invalid_rows(table_name, df, rules)
    non_blank_count = sum(
        (
            F.count_if(F.col(field.name) != "")
            if isinstance(field.dataType, StringType)
            else F.count(field.name)
        )
        for field in df.schema
    )

    def export_format(file_format: str) -> DataFrame:
        path = f"{output_dir}/{file_format}/{table_name}"
        write_dataset(df, path, file_format, mode="overwrite", gzip_text=gzip_text)
        return read_dataset(spark, path, file_format, df.schema).agg(
            F.lit(table_name).alias("table_name"),
            F.lit(file_format).alias("file_format"),
            F.count("*").alias("row_count"),
            (F.count("*") * len(df.columns) - non_blank_count).alias("blank_cells"),
            F.lit(invalid_count).cast("long").alias("invalid_rows"),
            F.lit(invalid_count == 0).alias("is_valid"),
        )

    return union_all(map_concurrently(spark, export_format, FORMATS))
