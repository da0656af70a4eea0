"""The star schema used by reports, computed on the fly from a source."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources import catalog
from shopfloor.sources.extracts import Source
from shopfloor.warehouse import staging


class VirtualStarSchema:
    """Facts and dimensions for a single report, without materializing the warehouse.

    Natural keys replace surrogate keys, so facts need no key lookup joins. A foreign key that is null in the
    materialized warehouse is an unmatched key here; both behave the same when a report joins to the dimension.
    """

    def __init__(self, source: Source):
        self._current = source.current

    @cached_property
    def dim_machine(self) -> DataFrame:
        return _with_natural_keys(
            staging.machines(self._current(catalog.MACHINES)), "machine"
        )

    @cached_property
    def dim_product(self) -> DataFrame:
        return _with_natural_keys(
            staging.products(self._current(catalog.PRODUCTS)), "product"
        )

    @cached_property
    def dim_employee(self) -> DataFrame:
        employees = staging.employees(self._current(catalog.EMPLOYEES))
        return _with_natural_keys(employees, "employee").withColumn(
            "is_current", F.lit(True)
        )

    @cached_property
    def dim_item(self) -> DataFrame:
        return _with_natural_keys(
            staging.items(self._current(catalog.SPARE_PARTS)), "product"
        )

    @cached_property
    def fact_production(self) -> DataFrame:
        return _with_natural_keys(
            staging.orders(self._current(catalog.ORDERS)), "machine", "product"
        )

    @cached_property
    def fact_inventory(self) -> DataFrame:
        return _with_natural_keys(
            staging.stage_movements(self._current(catalog.MOVEMENTS)), "product"
        )

    @cached_property
    def inspections(self) -> DataFrame:
        """``fact_quality`` without the product columns, which avoids a join to all orders."""
        return _with_natural_keys(
            staging.inspections(self._current(catalog.INSPECTIONS)),
            "machine",
            "inspector",
        )

    @cached_property
    def fact_quality(self) -> DataFrame:
        return _with_natural_keys(
            staging.with_product(self.inspections, self.fact_production), "product"
        )

    @cached_property
    def work_orders(self) -> DataFrame:
        """``fact_maintenance`` without ``parts_cost``, which avoids a full scan of the movements."""
        return _with_natural_keys(
            staging.work_orders(self._current(catalog.WORK_ORDERS)), "machine"
        )

    @cached_property
    def fact_maintenance(self) -> DataFrame:
        return staging.with_parts_cost(
            self.work_orders, self._current(catalog.MOVEMENTS)
        )


def _with_natural_keys(df: DataFrame, *prefixes: str) -> DataFrame:
    return df.withColumns(
        {f"{prefix}_key": F.col(f"{prefix}_id") for prefix in prefixes}
    )
