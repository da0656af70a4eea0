"""Statistical process control for inspection measurements: X-bar and R charts, baseline limits and capability.

A series is one product on one machine. Out-of-control checks use exact decimal arithmetic to avoid false positives
for values exactly on a limit and for series with zero variance.
"""

from decimal import Decimal
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.conform.standardize import with_order_product
from shopfloor.functions.arithmetic import integer_divide, safe_divide, sample_stddev
from shopfloor.functions.business import measurement_mm
from shopfloor.functions.columns import alias_columns
from shopfloor.operators.frames import union_all
from shopfloor.operators.lookup import lookup
from shopfloor.operators.ordering import number_rows_by_time
from shopfloor.sources.folders import Scratch, materialize

SERIES_KEYS = ["machine_id", "product_code"]

# Subgroup size and the matching Shewhart constants, which convert a mean range to three-sigma limits.
SUBGROUP_SIZE = 5
A2 = Decimal("0.577")
D4 = Decimal("2.114")

MIN_CAPABLE_CPK = 1.33

# Subgroup values are stored as integer picometers, the finest resolution a measurement can have.
_UNITS_PER_MM = 10**9

_TOTAL_COLUMNS = ("groups", "grand_total", "total_spread")


def measurements(inspections: DataFrame, orders: DataFrame) -> DataFrame:
    """Return inspections that have a matching order and a valid measurement, with their product and size in ``mm``."""
    valid_inspections = inspections.withColumn("mm", measurement_mm()).filter(
        F.col("mm").isNotNull()
    )
    return with_order_product(valid_inspections, orders, "inner").select(
        *SERIES_KEYS, "inspection_timestamp", "inspection_id", "mm"
    )


def build_subgroups(samples: DataFrame) -> DataFrame:
    """Split each series into subgroups of five consecutive measurements, dropping incomplete subgroups.

    Return the sum (``total``) and range (``spread``) of each subgroup.
    """
    numbered = number_rows_by_time(
        materialize(samples),
        SERIES_KEYS,
        "inspection_timestamp",
        "inspection_id",
        "place",
    )
    scaled_size = (F.col("mm") * _UNITS_PER_MM).cast("long")
    return materialize(
        numbered.groupBy(
            *SERIES_KEYS,
            (integer_divide(F.col("place") - 1, SUBGROUP_SIZE) + 1)
            .cast("int")
            .alias("subgroup_no"),
        )
        .agg(
            F.count("*").alias("members"),
            F.sum(scaled_size).alias("total"),
            (F.max(scaled_size) - F.min(scaled_size)).alias("spread"),
        )
        .filter(F.col("members") == SUBGROUP_SIZE)
        .drop("members")
    )


def build_control_chart(subgroups: DataFrame) -> DataFrame:
    """Compare each subgroup's mean and range to control limits computed from its entire series."""
    return lookup(
        subgroups, _compute_series_totals(subgroups), SERIES_KEYS, "inner"
    ).select(
        *SERIES_KEYS,
        "subgroup_no",
        safe_divide("total", SUBGROUP_SIZE * _UNITS_PER_MM).alias("x_bar"),
        safe_divide("spread", _UNITS_PER_MM).alias("value_range"),
        *alias_columns(_control_limits()),
        _is_out_of_control(F.struct(*_TOTAL_COLUMNS)).alias("out_of_control"),
    )


def refine_control_limits(subgroups: DataFrame) -> DataFrame:
    """Compute baseline limits by removing out-of-control subgroups and recomputing until each series converges.

    A series also stops iterating if all of its remaining subgroups would be removed. Each iteration processes only
    the series that are still active. It stores one row per series with the totals from all iterations so far, from
    which the remaining subgroups are derived.
    """
    totals = F.struct(*_TOTAL_COLUMNS)
    active_series = _compute_series_totals(subgroups).withColumns(
        {"subgroups_total": F.col("groups"), "passes": F.array(totals)}
    )
    converged_dfs = []
    with Scratch(subgroups.sparkSession) as scratch:
        for iteration in count():
            active_subgroups = lookup(
                subgroups,
                active_series.select(*SERIES_KEYS, "passes"),
                SERIES_KEYS,
                "inner",
            )
            remaining_totals = _compute_series_totals(
                active_subgroups.filter(~F.exists("passes", _is_out_of_control))
            )
            series_state = active_series.join(
                remaining_totals.select(*SERIES_KEYS, totals.alias("remainder")),
                SERIES_KEYS,
                "left",
            )
            series_state = scratch.store(f"pass{iteration}", series_state)
            has_removals = (F.col("remainder.groups") < F.col("groups")).eqNullSafe(
                True
            )
            converged_dfs.append(
                series_state.filter(~has_removals).withColumn(
                    "rounds", F.lit(iteration)
                )
            )
            totals_history = F.array_append("passes", F.col("remainder")).alias(
                "passes"
            )
            active_series = series_state.filter(has_removals).select(
                *SERIES_KEYS, "remainder.*", "subgroups_total", totals_history
            )
            if active_series.isEmpty():
                break
        retained_count = F.col("groups").alias("subgroups_kept")
        limits = union_all(converged_dfs).select(
            *SERIES_KEYS,
            "subgroups_total",
            retained_count,
            "rounds",
            *alias_columns(_control_limits()),
        )
        return materialize(limits.drop("r_ucl"))


def compute_capability(samples: DataFrame, products: DataFrame) -> DataFrame:
    """Compute Cp and Cpk per known product. Both are null if a specification limit is missing or variance is zero."""
    product_stats = samples.groupBy("product_code").agg(
        F.count("*").alias("measurements"),
        safe_divide(F.sum("mm"), F.count("*")).alias("mean_mm"),
        sample_stddev(F.col("mm").cast("double")).alias("stddev_mm"),
    )
    mean, sigma, lower, upper = map(
        F.col, ("mean_mm", "stddev_mm", "spec_lower", "spec_upper")
    )
    cp = safe_divide(upper - lower, 6 * sigma)
    cpk = F.when(
        cp.isNotNull(), safe_divide(F.least(upper - mean, mean - lower), 3 * sigma)
    )
    return product_stats.join(products, "product_code").select(
        *product_stats.columns,
        cp.alias("cp"),
        cpk.alias("cpk"),
        (mean - F.col("measurement_nominal")).alias("mean_deviation"),
        (cpk >= MIN_CAPABLE_CPK).alias("is_capable"),
    )


def _compute_series_totals(subgroups: DataFrame) -> DataFrame:
    return subgroups.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("groups"),
        F.sum(F.col("total").cast("decimal(20,0)")).alias("grand_total"),
        F.sum(F.col("spread").cast("decimal(20,0)")).alias("total_spread"),
    )


def _control_limits() -> dict[str, Column]:
    center_line = (
        safe_divide("grand_total", F.col("groups") * SUBGROUP_SIZE) / _UNITS_PER_MM
    )
    mean_range = safe_divide("total_spread", "groups") / _UNITS_PER_MM
    return {
        "center_line": center_line,
        "mean_range": mean_range,
        "x_lcl": center_line - float(A2) * mean_range,
        "x_ucl": center_line + float(A2) * mean_range,
        "r_ucl": float(D4) * mean_range,
    }


def _is_out_of_control(totals: Column) -> Column:
    """Check whether a subgroup is outside ``_control_limits``, cross-multiplying to avoid inexact division."""
    subgroup_count = totals["groups"].cast("decimal(12,0)")
    range_sum = totals["total_spread"]
    mean_outside_limits = F.abs(
        subgroup_count * F.col("total") - totals["grand_total"]
    ) > range_sum * F.lit(A2 * SUBGROUP_SIZE)
    return mean_outside_limits | (
        subgroup_count * F.col("spread") > range_sum * F.lit(D4)
    )
