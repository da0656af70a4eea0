"""Product quality dashboards built from the inspection fact table. Products with the same name are grouped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arithmetic import percent
from shopfloor.warehouse.calendar import filter_to_calendar_range

REWORK_CODE = "REWORK"


def defect_analysis(fact_quality: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return failed inspections and the most frequent defect code per product and month. Ties go to the lowest code."""
    group_cols = ["product_name", "category", "year", "month"]
    counts_by_code = (
        filter_to_calendar_range(fact_quality)
        .groupBy("product_key", "year", "month", "defect_type_code")
        .agg(
            F.count("*").alias("inspected"),
            F.count_if(~F.col("inspection_passed")).alias("failed"),
        )
        .join(dim_product, "product_key")
        .groupBy(*group_cols, "defect_type_code")
        .agg(F.sum("inspected").alias("inspected"), F.sum("failed").alias("failed"))
    )
    defect_sort_key = F.when(
        F.col("defect_type_code").isNotNull(),
        F.struct(-F.col("inspected"), "defect_type_code"),
    )
    return counts_by_code.groupBy(*group_cols).agg(
        F.sum("inspected").alias("total_inspections"),
        F.sum("failed").alias("total_defects"),
        percent(F.sum("failed"), F.sum("inspected")).alias("defect_rate_pct"),
        F.min(defect_sort_key)["defect_type_code"].alias("most_common_defect"),
    )


def rework_impact(
    fact_quality: DataFrame, dim_product: DataFrame, rework_code: str = REWORK_CODE
) -> DataFrame:
    """Return the percentage of inspections requiring rework per product, highest first."""
    return (
        fact_quality.groupBy("product_key")
        .agg(
            F.count("*").alias("inspected"),
            F.count_if(F.col("defect_type_code") == rework_code).alias("reworked"),
        )
        .join(dim_product, "product_key")
        .groupBy("product_name")
        .agg(
            F.sum("inspected").alias("total_inspections"),
            F.sum("reworked").alias("rework_instances"),
            percent(F.sum("reworked"), F.sum("inspected")).alias("rework_pct"),
        )
        .orderBy(F.desc("rework_pct"))
    )
