"""Gold layer: daily overall equipment effectiveness (OEE) per machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import safe_divide, round_half_even, sum_or_zero
from shopfloor.functions.business import MINUTES_PER_DAY, available_minutes
from shopfloor.functions.dates import utc_date

DAILY_OEE = "fct_daily_machine_oee"
MACHINE_DAY = ["production_date", "machine_id"]

# This table does not measure performance; ``shopfloor.kpis.effectiveness`` derives it from standard cycle times.
ASSUMED_PERFORMANCE = 0.85


def machine_day(start_column: str) -> list[Column]:
    """Return the machine-day grouping keys. An order or stop belongs to its start date, even if it spans midnight."""
    return [utc_date(start_column).alias("production_date"), F.col("machine_id")]


def daily_machine_oee(
    orders: DataFrame, stops: DataFrame, performance: float = ASSUMED_PERFORMANCE
) -> DataFrame:
    """Compute OEE for each machine-day on which an order started. Expects current orders and deduplicated stops."""
    production_df = (
        orders.filter(F.col("actual_start").isNotNull())
        .groupBy(*machine_day("actual_start"))
        .agg(
            sum_or_zero("actual_units").alias("total_produced"),
            sum_or_zero("good_units").alias("good_produced"),
            sum_or_zero("scrap_units").alias("total_scrap"),
        )
    )
    downtime_df = stops.groupBy(*machine_day("downtime_start")).agg(
        F.sum("downtime_minutes").alias("minutes")
    )
    downtime = F.coalesce(F.col("minutes").cast("double"), F.lit(0.0))
    quality = F.coalesce(safe_divide("good_produced", "total_produced"), F.lit(0.0))
    availability = available_minutes(downtime) / MINUTES_PER_DAY
    return production_df.join(downtime_df, MACHINE_DAY, "left").select(
        *production_df.columns,
        quality.alias("quality_score"),
        downtime.alias("total_downtime_minutes"),
        availability.alias("availability_score"),
        F.lit(performance).alias("performance_score"),
        round_half_even(availability * performance * quality * 100, 2).alias(
            "oee_percentage"
        ),
    )
