"""The failure code dimension, the work order fact, and cost aggregates by failure mode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.conform.standardize import fill_missing_failure_codes
from shopfloor.functions.arithmetic import sum_or_zero
from shopfloor.kpis.reliability import summarize_maintenance, mttr_hours
from shopfloor.kpis.selection import period_column
from shopfloor.operators.dimensions import (
    UNKNOWN_ID,
    build_scd1_dimension,
    with_key_or_unknown,
)
from shopfloor.operators.lookup import lookup
from shopfloor.warehouse.staging import with_parts_cost

CODE, KEY = "failure_code", "failure_code_sk"


def dim_failure_code(work_orders: DataFrame) -> DataFrame:
    """Build the failure code dimension from work orders, with failure counts, MTTR and an unknown member."""
    coded_work_orders = fill_missing_failure_codes(work_orders).filter(
        F.col(CODE) != UNKNOWN_ID
    )
    return build_scd1_dimension(
        summarize_maintenance(coded_work_orders, [CODE]).select(
            CODE, "failures", "mttr_hours"
        ),
        CODE,
        KEY,
    )


def build_keyed_work_orders(
    work_orders: DataFrame, movements: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Replace each work order's failure code with its surrogate key, and add the net cost of spare parts."""
    work_orders_with_cost = with_parts_cost(
        fill_missing_failure_codes(work_orders), movements, key="work_order_id"
    )
    return with_key_or_unknown(work_orders_with_cost, dimension, CODE, KEY).drop(CODE)


def aggregate_by_failure_mode(
    fact_df: DataFrame, dimension: DataFrame, machines: DataFrame
) -> DataFrame:
    """Aggregate work order counts, downtime, cost and MTTR by failure code, machine type and month."""
    enriched_df = lookup(
        fact_df, machines.select("machine_id", "machine_type_code"), "machine_id"
    )
    group_columns = ["machine_type_code", period_column("downtime_start", "month"), KEY]
    totals = (
        enriched_df.fillna({"machine_type_code": UNKNOWN_ID})
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("work_orders"),
            F.count_distinct("machine_id").alias("machines_affected"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("downtime_minutes", "repair_cost", "parts_cost")
            ),
            mttr_hours().alias("mttr_hours"),
        )
    )
    return lookup(totals, dimension.select(KEY, CODE), KEY, "inner").select(
        CODE, *totals.columns
    )
