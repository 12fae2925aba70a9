"""Read access to the star schema for reports and models."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession

from salesmart.operators.lookup import join_lookups
from salesmart.sources.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    FACTS,
    Table,
)
from salesmart.sources.warehouse import Warehouse

# Join key between the fact table and each dimension.
DIMENSION_KEYS = {
    DIM_DATE: "date_key",
    DIM_REGION: "region_key",
    DIM_PRODUCT: "product_key",
    DIM_CUSTOMER: "customer_key",
}


class Star:
    """The fact table and its four dimensions, each loaded lazily through `read`."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self.read = cache(read)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Star":
        """Open the star schema in a warehouse or a directory of plain Parquet tables."""
        return cls(Warehouse.open(spark, folder).read)

    @property
    def facts(self) -> DataFrame:
        """The fact table, with one row per sale."""
        return self.read(FACTS)

    @property
    def dates(self) -> DataFrame:
        """The date dimension, with one row per day on which a sale was recorded."""
        return self.read(DIM_DATE)

    @property
    def regions(self) -> DataFrame:
        """The region dimension, with one row per region."""
        return self.read(DIM_REGION)

    @property
    def products(self) -> DataFrame:
        """The product dimension, with one row per SKU."""
        return self.read(DIM_PRODUCT)

    @property
    def customers(self) -> DataFrame:
        """The customer dimension, with one row per customer."""
        return self.read(DIM_CUSTOMER)

    def with_facts(self, facts: DataFrame) -> "Star":
        """Return a `Star` with the same dimensions and new facts, such as a subset to report on."""
        return Star(lambda table: facts if table is FACTS else self.read(table))

    def where(self, condition: Column) -> "Star":
        """Return a `Star` with its facts filtered by a condition on fact table columns."""
        return self.with_facts(self.facts.where(condition))

    def sales(self, *columns: str, how: str = "inner") -> DataFrame:
        """Return one row per fact with the requested fact columns and dimension attributes.

        Only dimensions that provide a requested attribute are joined. Facts that fail to match a
        joined dimension are dropped unless `how` is "left".
        """
        fact_columns = [name for name in columns if name in FACTS.columns]
        facts, dimensions = self.facts, {}
        for table, join_key in DIMENSION_KEYS.items():
            if attributes := [
                name for name in columns if name in table.columns and name != join_key
            ]:
                dimensions[join_key] = self.read(table).select(join_key, *attributes)
        required_columns = dict.fromkeys([*fact_columns, *dimensions])
        return join_lookups(facts.select(*required_columns), dimensions, how).select(
            *columns
        )

    def named_facts(self) -> DataFrame:
        """Return all facts with customer ID, SKU and region name in place of surrogate keys."""
        natural_keys = {
            "customer_key": "customer_id",
            "product_key": "product_sku",
            "region_key": "region_name",
        }
        return self.sales(
            *(natural_keys.get(column, column) for column in FACTS.columns), how="left"
        )
