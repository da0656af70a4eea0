"""Entity resolution for machines and orders across source systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.columns import make_struct
from shopfloor.functions.dates import utc_date
from shopfloor.operators.lookup import lookup
from shopfloor.sources.catalog import ORDERS, READINGS, STOPS, WORK_ORDERS

# Maps each source table to the machine master column that holds its machine alias.
ALIAS_COLUMNS = {
    READINGS: "scada_tag_name",
    STOPS: "scada_tag_name",
    WORK_ORDERS: "asset_tag_number",
    ORDERS: "erp_work_center_code",
}


def resolve_machines(
    df: DataFrame, machines: DataFrame, alias_column: str
) -> DataFrame:
    """Replace each alias in ``machine_id`` with the canonical id if it matches exactly one machine.

    ``source_id`` preserves the original value. ``matched_by`` is 'id', 'alias', 'ambiguous' or 'none'; in the last
    two cases ``machine_id`` is left unchanged.
    """
    id_entry = make_struct(source_id=F.col("machine_id"), is_id=True)
    alias_entry = make_struct(source_id=F.col(alias_column), is_id=False)
    match_type = (
        F.when(F.bool_or("is_id"), "id")
        .when(F.count("*") == 1, "alias")
        .otherwise("ambiguous")
    )
    id_mapping = (
        machines.select("machine_id", F.inline(F.array(id_entry, alias_entry)))
        .groupBy("source_id")
        .agg(match_type.alias("matched_by"), F.min("machine_id").alias("_owner"))
    )
    joined_df = lookup(
        df.withColumn("source_id", F.col("machine_id")), id_mapping, "source_id"
    )
    resolved_cols = {
        "machine_id": F.when(F.col("matched_by") == "alias", F.col("_owner")).otherwise(
            F.col("source_id")
        ),
        "matched_by": F.coalesce("matched_by", F.lit("none")),
    }
    return joined_df.withColumns(resolved_cols).select(
        *df.columns, "source_id", "matched_by"
    )


def summarize_resolution(resolved_df: DataFrame) -> DataFrame:
    """Return row counts per source id, with the resolved machine id (null if unresolved)."""
    counts = resolved_df.groupBy("source_id", "machine_id", "matched_by").agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumn(
        "machine_id",
        F.when(F.col("matched_by").isin("id", "alias"), F.col("machine_id")),
    )


def match_planned_orders(plans: DataFrame, orders: DataFrame) -> DataFrame:
    """Match each ``plan_id`` from the planning system to a started order.

    Match on ``erp_order_id`` first ('reference'), then on machine, product and start date ('fallback').
    Among multiple candidates, select the earliest start, breaking ties by lowest order id. Candidates are
    deduplicated per join key before the join, so a heavily reused key cannot cause fan-out.
    """
    started_orders = orders.filter(F.col("actual_start").isNotNull()).withColumn(
        "day", utc_date("actual_start")
    )

    def with_earliest_order(
        df: DataFrame, join_keys: Sequence[str], output_col: str
    ) -> DataFrame:
        earliest = F.min(F.struct("actual_start", "order_id", "actual_units"))
        return lookup(
            df,
            started_orders.groupBy(*join_keys).agg(earliest.alias(output_col)),
            join_keys,
        )

    joined_df = (
        plans.withColumn("day", utc_date("planned_start"))
        .transform(with_earliest_order, ["erp_order_id"], "by_number")
        .transform(with_earliest_order, ["machine_id", "product_code", "day"], "by_day")
    )
    match = F.coalesce("by_number", "by_day")
    method = (
        F.when(F.col("by_number").isNotNull(), "reference")
        .when(match.isNotNull(), "fallback")
        .otherwise("none")
    )
    return joined_df.select(
        "plan_id",
        match["order_id"].alias("order_id"),
        method.alias("matched_by"),
        "planned_units",
        match["actual_units"].alias("actual_units"),
    )
