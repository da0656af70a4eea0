"""Configurable column-level data quality checks. They report failure counts and never drop rows."""

import logging
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import sum_or_zero
from shopfloor.functions.columns import make_struct
from shopfloor.operators.frames import union_all

log = logging.getLogger(__name__)

EXPECTATION_TYPES = ("not_null", "unique", "between", "in_set")
RESULT_SCHEMA = """check_no int, table_name string, expectation_type string, column_name string, success boolean,
    failed_count bigint, total_count bigint"""


class ExpectationFailedError(Exception):
    """Raised when a check fails in strict mode."""


@dataclass(frozen=True)
class Expectation:
    """A data quality check on a single column.

    ``not_null`` fails on every null. ``unique`` fails on every row with a duplicated value, treating nulls as equal.
    ``between`` (inclusive ``minimum`` and ``maximum``) and ``in_set`` (``values``) ignore nulls.
    If the column does not exist, every row fails.
    """

    table: str
    type: str
    column: str
    minimum: float = float("-inf")
    maximum: float = float("inf")
    values: Sequence = ()


def parse_expectations(toml_text: str) -> list[Expectation]:
    """Parse the ``[[check]]`` entries of a TOML config. Entries of an unknown type are skipped with a warning."""
    checks = []
    for entry in tomllib.loads(toml_text).get("check", []):
        if entry.get("type") in EXPECTATION_TYPES:
            checks.append(Expectation(**entry))
        else:
            log.warning("Skipping a check of unknown type %r", entry.get("type"))
    return checks


def run_expectations(
    tables: Mapping[str, DataFrame], checks: Sequence[Expectation], strict: bool = False
) -> list[Row]:
    """Evaluate and log the checks, numbered from 1, and return one ``RESULT_SCHEMA`` row for each.

    Failures are logged as warnings; in strict mode the first failure raises ``ExpectationFailedError``.
    """
    results = sorted(evaluate(tables, checks).collect()) if checks else []
    for result in results:
        message = (
            f"{result.table_name}.{result.column_name} {result.expectation_type}: "
            f"{result.failed_count} of {result.total_count} rows fail"
        )
        if strict and not result.success:
            raise ExpectationFailedError(message)
        log.log(logging.INFO if result.success else logging.WARNING, message)
    return results


def evaluate(
    tables: Mapping[str, DataFrame], checks: Sequence[Expectation]
) -> DataFrame:
    """Return the check results as a DataFrame. Each table is scanned once, plus once for each ``unique`` check."""
    results = []
    for table_name in dict.fromkeys(check.table for check in checks):
        df = tables[table_name]
        row_level_structs = []
        for check_no, check in enumerate(checks, start=1):
            if check.table != table_name:
                continue
            if check.column not in df.columns:
                row_level_structs.append(
                    _build_result_struct(
                        check_no, check, F.count("*"), F.count("*"), can_pass=False
                    )
                )
            elif check.type == "unique":
                count = F.col("_holders")
                unique_struct = _build_result_struct(
                    check_no,
                    check,
                    sum_or_zero(F.when(count > 1, count)),
                    sum_or_zero(count),
                )
                results.append(
                    _aggregate_results(
                        df.groupBy(check.column).agg(F.count("*").alias("_holders")),
                        [unique_struct],
                    )
                )
            else:
                is_valid = _build_pass_condition(check)
                row_level_structs.append(
                    _build_result_struct(
                        check_no, check, F.count_if(~is_valid), F.count(is_valid)
                    )
                )
        if row_level_structs:
            results.append(_aggregate_results(df, row_level_structs))
    return union_all(results)


def _build_pass_condition(check: Expectation) -> Column:
    """Build a predicate that is true for rows that pass the check and null for rows that it ignores."""
    value = F.col(check.column)
    match check.type:
        case "not_null":
            return value.isNotNull()
        case "between":
            return value.between(check.minimum, check.maximum)
        case "in_set":
            return F.when(value.isNotNull(), value.isin(*check.values))
    raise ValueError(
        f"the type of a check must be one of {EXPECTATION_TYPES}, not {check.type!r}"
    )


def _build_result_struct(
    check_no: int,
    check: Expectation,
    failed: Column,
    total: Column,
    can_pass: bool = True,
) -> Column:
    return make_struct(
        check_no=check_no,
        table_name=check.table,
        expectation_type=check.type,
        column_name=check.column,
        success=(failed == 0) & can_pass,
        failed_count=failed,
        total_count=total,
    )


def _aggregate_results(df: DataFrame, result_structs: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*result_structs).alias("results")).select(F.inline("results"))
