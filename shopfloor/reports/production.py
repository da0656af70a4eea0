"""Output and overall equipment effectiveness (OEE) from the production and maintenance fact tables.

Here availability is the fraction of the day not lost to maintenance, performance is actual / planned units, and
quality is good / actual units. Values are not capped, so exceeding the plan can push OEE above 100%.
"""

from datetime import date, timedelta
from math import prod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import (
    exact_mean,
    percent,
    safe_divide,
    round_half_away,
    weighted_mean,
)
from shopfloor.functions.business import MINUTES_PER_DAY, available_minutes
from shopfloor.warehouse.calendar import filter_to_calendar_range, in_year, to_date_key

COMPONENTS = ("availability", "performance", "quality")
UNIT_COLUMNS = ("planned_units", "actual_units", "good_units", "scrap_units")
ROLLING_ROWS = 7


class _Fraction(NamedTuple):
    top: Column
    bottom: Column


def daily_performance(
    fact_production: DataFrame, fact_maintenance: DataFrame, dim_machine: DataFrame
) -> DataFrame:
    """Return units, maintenance downtime and the three OEE components (as fractions) per machine and start date.

    Orders that have not started are grouped into one row per machine with a null date.
    """
    keys = ["date_key", "machine_key"]
    total_cols = [f"total_{name}" for name in (*UNIT_COLUMNS, "downtime_minutes")]
    units = fact_production.groupBy(*keys).agg(
        *(F.sum(name).alias(f"total_{name}") for name in UNIT_COLUMNS)
    )
    downtime = fact_maintenance.groupBy(*keys).agg(
        F.sum("downtime_minutes").alias("total_downtime_minutes")
    )
    daily = (
        units.join(downtime, keys, "left")
        .fillna({"total_downtime_minutes": 0})
        .join(dim_machine, "machine_key")
    )
    ratio_cols = (
        safe_divide(*fraction).alias(f"{name}_pct")
        for name, fraction in _components().items()
    )
    return daily.select(
        "date_key", "machine_id", "machine_name", "line_code", *total_cols, *ratio_cols
    )


def daily_stats(performance: DataFrame) -> DataFrame:
    """Return daily OEE and its components as rounded percentages, plus each machine's 7-row rolling good units."""
    components = _components()
    oee = percent(
        prod(frac.top for frac in components.values()),
        prod(frac.bottom for frac in components.values()),
    )
    window = Window.partitionBy("machine_id").orderBy(F.asc_nulls_last("date_key"))
    return performance.select(
        "date_key",
        "machine_id",
        "machine_name",
        "line_code",
        F.col("total_good_units").alias("throughput"),
        F.col("total_scrap_units").alias("scrap"),
        *(
            percent(*components[name]).alias(f"{name}_rate")
            for name in reversed(COMPONENTS)
        ),
        oee.alias("oee_pct"),
        F.sum("total_good_units")
        .over(window.rowsBetween(1 - ROLLING_ROWS, 0))
        .alias("rolling_7d_throughput"),
    )


def bottlenecks(
    performance: DataFrame, today: date, lookback_days: int = 30, limit: int = 5
) -> DataFrame:
    """Return the machines with the lowest recent mean daily OEE. Machines with the same name and line are grouped."""
    rate_cols = {"oee": "oee_pct"} | {name: f"{name}_rate" for name in COMPONENTS}
    return (
        daily_stats(
            performance.filter(
                F.col("date_key") >= to_date_key(today - timedelta(lookback_days))
            )
        )
        .groupBy("machine_name", "line_code")
        .agg(
            *(
                exact_mean(rate_col).alias(f"avg_{name}")
                for name, rate_col in rate_cols.items()
            )
        )
        .orderBy(F.asc_nulls_last("avg_oee"), "machine_name", "line_code")
        .limit(limit)
    )


def annual_oee(performance: DataFrame, year: int) -> DataFrame:
    """Return a single row with each component's annual mean, weighted by planned units, and their product (OEE)."""
    means = {
        name: weighted_mean(f"{name}_pct", "total_planned_units") for name in COMPONENTS
    }
    ratios = {"oee": prod(means.values()), **means}
    return performance.filter(in_year(year)).agg(
        *(
            round_half_away(ratio * 100, 2).alias(f"{name}_ytd_pct")
            for name, ratio in ratios.items()
        )
    )


def annual_yield(fact_production: DataFrame, year: int) -> DataFrame:
    """Return the year's first-pass yield as a single row."""
    return fact_production.filter(in_year(year)).agg(
        overall_yield_pct().alias("first_pass_yield_pct")
    )


def plant_performance(fact_production: DataFrame, dim_machine: DataFrame) -> DataFrame:
    """Return monthly output, yield and the count of active machines found in ``dim_machine``, newest month first."""
    per_machine = (
        filter_to_calendar_range(fact_production)
        .groupBy("year", "month", "machine_key")
        .agg(*(F.sum(name).alias(name) for name in UNIT_COLUMNS))
    )
    return (
        per_machine.join(dim_machine, "machine_key", "left")
        .groupBy("year", "month")
        .agg(
            F.sum("good_units").alias("total_good_units"),
            F.sum("scrap_units").alias("total_scrap_units"),
            overall_yield_pct().alias("plant_yield_pct"),
            F.count("machine_id").alias("active_machines"),
        )
        .orderBy(F.desc("year"), F.desc("month"))
    )


def overall_yield_pct() -> Column:
    """Return an aggregate expression for good units as a percentage of all units produced."""
    return percent(F.sum("good_units"), F.sum("actual_units"))


def _components() -> dict[str, _Fraction]:
    """Return the daily OEE components as numerator/denominator pairs, so they and their product round exactly."""
    minutes_per_day = F.lit(MINUTES_PER_DAY).cast("decimal")
    return {
        "availability": _Fraction(
            available_minutes("total_downtime_minutes"), minutes_per_day
        ),
        "performance": _safe_fraction("total_actual_units", "total_planned_units"),
        "quality": _safe_fraction("total_good_units", "total_actual_units"),
    }


def _safe_fraction(num_col: str, denom_col: str) -> _Fraction:
    """Return the fraction ``num_col / denom_col``, or 0/1 if the denominator is null or not positive."""
    is_defined = F.col(denom_col) > 0
    return _Fraction(
        F.when(is_defined, F.col(num_col)).otherwise(0),
        F.when(is_defined, F.col(denom_col)).otherwise(1),
    )
