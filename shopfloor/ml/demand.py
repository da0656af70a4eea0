"""Spare part demand forecasts and the stock levels needed to meet a service level.

Demand for spares is intermittent and lumpy, so recent days are a poor predictor. The forecast uses the mean daily
demand over a long history. Safety stock covers both demand variance over the horizon and error in the estimated mean.
"""

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import sum_or_zero

HORIZON_DAYS = 14
HISTORY_DAYS = 364
SERVICE_LEVEL = 0.9


def forecast(
    movements: DataFrame,
    spare_parts: DataFrame,
    forecast_dates: Sequence[date],
    first_day: date,
    today: date,
    horizon_days: int = HORIZON_DAYS,
    service_level: float = SERVICE_LEVEL,
) -> DataFrame:
    """Compute ``forecast_qty`` and its upper bound ``upper_qty`` per part and forecast date, using only prior days.

    ``first_day`` is the start of the available history. Horizons that have ended by ``today`` get an ``actual_qty``.
    Open horizons get a ``shortfall_qty``, the amount by which ``upper_qty`` exceeds current stock.
    """
    daily_demand = (
        movements.filter((F.col("movement_type") == "GOODS_ISSUE") & (F.col("qty") > 0))
        .groupBy("part_code", "movement_date")
        .agg(F.sum("qty").alias("demand"))
    )
    forecast_date = F.explode(F.lit(list(forecast_dates))).alias("forecast_date")
    history_days = F.greatest(
        F.least(F.datediff("forecast_date", F.lit(first_day)), F.lit(HISTORY_DAYS)),
        F.lit(1),
    )
    day_offset = F.datediff("movement_date", "forecast_date")
    past_demand = F.when(day_offset.between(-history_days, -1), F.col("demand"))
    totals = (
        spare_parts.select("part_code", "stock_qty", forecast_date)
        .join(daily_demand, "part_code", "left")
        .groupBy("part_code", "forecast_date", "stock_qty")
        .agg(
            sum_or_zero(past_demand).cast("double").alias("total"),
            sum_or_zero(past_demand * past_demand).cast("double").alias("squares"),
            sum_or_zero(
                F.when(day_offset.between(0, horizon_days - 1), F.col("demand"))
            )
            .cast("double")
            .alias("actual"),
        )
    )
    mean = F.col("total") / history_days
    variance = F.greatest(F.col("squares") / history_days - mean * mean, F.lit(0.0))
    forecast_stddev = F.sqrt(
        variance * horizon_days * (1 + horizon_days / history_days)
    )
    upper_bound = (
        mean * horizon_days
        + max(NormalDist().inv_cdf(service_level), 0) * forecast_stddev
    )
    horizon_ended = F.date_add("forecast_date", horizon_days) <= today
    return totals.select(
        "part_code",
        "forecast_date",
        F.when(horizon_ended, F.col("actual")).alias("actual_qty"),
        (mean * horizon_days).alias("forecast_qty"),
        upper_bound.alias("upper_qty"),
        F.when(
            ~horizon_ended, F.greatest(upper_bound - F.col("stock_qty"), F.lit(0.0))
        ).alias("shortfall_qty"),
    )


def back_test(forecasts: DataFrame) -> DataFrame:
    """Return one row with the ``rmse`` and upper-bound ``coverage`` of forecasts whose actual demand is known."""
    return forecasts.agg(
        F.sqrt(F.avg((F.col("forecast_qty") - F.col("actual_qty")) ** 2)).alias("rmse"),
        F.avg((F.col("actual_qty") <= F.col("upper_qty")).cast("int")).alias(
            "coverage"
        ),
    )
