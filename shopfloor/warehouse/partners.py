"""Customer and supplier dimensions. They have no master tables, so they are derived from shipments and spare parts.

Until they are loaded, the warehouse holds two placeholder rows for each dimension.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.dimensions import (
    UNKNOWN_ID,
    with_key_or_unknown,
    with_stable_keys,
    with_unknown_member,
)
from shopfloor.operators.frames import literal_rows
from shopfloor.operators.lookup import lookup
from shopfloor.operators.merge import upsert
from shopfloor.sources.tables import Table


def placeholder_customers(spark: SparkSession) -> DataFrame:
    placeholders = [
        (1, "CUST-1", "Customer 1", "North America"),
        (2, "CUST-2", "Customer 2", "Europe"),
    ]
    schema = "customer_key int, customer_id string, customer_name string, region string"
    return _with_unknown_partner(literal_rows(spark, placeholders, schema), "customer")


def placeholder_suppliers(spark: SparkSession) -> DataFrame:
    placeholders = [
        (1, "SUPP-1", "Supplier 1", "Raw Materials"),
        (2, "SUPP-2", "Supplier 2", "Components"),
    ]
    schema = "supplier_key int, supplier_id string, supplier_name string, supplier_category string"
    return _with_unknown_partner(literal_rows(spark, placeholders, schema), "supplier")


def extract_customers(shipments: DataFrame) -> DataFrame:
    """Return one row per customer, with the latest non-blank name and latest non-blank region from their shipments."""

    def latest_non_blank(column: str) -> Column:
        versioned_value = F.struct(
            "updated_at", "shipment_id", F.trim(column).alias("text")
        )
        return F.max(F.when(F.trim(column) != "", versioned_value))["text"]

    return (
        with_customer_id(shipments.filter(F.col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(
            latest_non_blank("customer_name").alias("customer_name"),
            latest_non_blank("customer_region").alias("region"),
        )
    )


def extract_suppliers(spare_parts: DataFrame) -> DataFrame:
    """Return one row per supplier, with the most frequent category among their spare parts."""
    supplier_code = F.col("supplier_code")
    return (
        spare_parts.filter(supplier_code != UNKNOWN_ID)
        .groupBy(
            supplier_code.alias("supplier_id"), supplier_code.alias("supplier_name")
        )
        .agg(F.mode("part_category", deterministic=True).alias("supplier_category"))
    )


def with_customer_id(shipments: DataFrame) -> DataFrame:
    return shipments.withColumn("customer_id", F.col("customer_id").cast("string"))


def with_supplier_id(movements: DataFrame, spare_parts: DataFrame) -> DataFrame:
    return lookup(
        movements,
        spare_parts.select("part_code", F.col("supplier_code").alias("supplier_id")),
        "part_code",
    )


def load(
    partner_type: str,
    members_df: DataFrame,
    fact_df: DataFrame,
    dim_table: Table,
    fact_table: Table,
) -> None:
    """Upsert the dimension, preserving existing surrogate keys, then overwrite the fact table with the keyed rows."""
    id_col = f"{partner_type}_id"
    key_col = f"{partner_type}_key"
    dim_table.recover()
    keyed_df = with_stable_keys(
        members_df, dim_table.read() if dim_table.exists() else None, id_col, key_col
    )
    upsert(dim_table, _with_unknown_partner(keyed_df, partner_type), [id_col])
    fact_table.replace(with_key_or_unknown(fact_df, dim_table.read(), id_col, key_col))


def count_facts_per_member(
    partner_type: str, dim_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Return each dimension member with its fact row count, using the same column names for customers and suppliers."""
    counts_df = fact_df.groupBy(F.col(f"{partner_type}_key").alias("member_key")).agg(
        F.count("*").alias("fact_rows")
    )
    members_df = dim_df.toDF("member_key", "member_id", "member_name", "member_group")
    joined_df = members_df.join(counts_df, "member_key", "left").fillna(
        {"fact_rows": 0}
    )
    return joined_df.select(
        F.lit(partner_type).alias("dimension"),
        "member_id",
        *joined_df.drop("member_id").columns,
    )


def _with_unknown_partner(dim_df: DataFrame, partner_type: str) -> DataFrame:
    return with_unknown_member(
        dim_df,
        f"{partner_type}_id",
        f"{partner_type}_key",
        **{f"{partner_type}_name": f"Unknown {partner_type.title()}"},
    )
