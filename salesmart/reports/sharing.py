"""Publish the mart for consumers that do not use this library.

Each star schema table is a Parquet directory named after the table. The `view_definitions` table
alongside them stores the four reporting views as standard SQL for Spark and other engines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.numbers import sum_or_zero
from salesmart.operators.frames import explode_structs, make_struct, union_all
from salesmart.sources import tables
from salesmart.sources.warehouse import Warehouse

VIEW_DEFINITIONS = tables.Table(
    tables.MART, "view_definitions", {"view_name": "string", "definition": "string"}
)
INVENTORY = tables.Table(
    tables.REPORTS,
    "mart_inventory",
    {
        "object_name": "string",
        "row_count": "bigint",
        "revenue": "double",
        "repeated_keys": "bigint",
    },
)

VIEW_SQL = {}

# The column expected to uniquely identify each row of a table.
NATURAL_KEYS = {
    tables.DIM_REGION: "region_name",
    tables.DIM_PRODUCT: "product_sku",
    tables.DIM_CUSTOMER: "customer_id",
    tables.DIM_DATE: "date",
    tables.FACTS: "transaction_id",
}


def publish_mart(warehouse: Warehouse) -> None:
    """Ensure the star schema tables exist in this warehouse itself, and write the views' SQL."""
    warehouse.create(*tables.STAR_TABLES)
    views = (
        make_struct(view_name=F.lit(name), definition=F.lit(sql))
        for name, sql in VIEW_SQL.items()
    )
    one_row = warehouse.spark.range(1, numPartitions=1)
    warehouse.replace(VIEW_DEFINITIONS, one_row.select(explode_structs(views)))


def attach_mart(spark: SparkSession, location: str) -> None:
    """Register a published mart's tables and views as temporary views that reflect later loads."""
    warehouse = Warehouse.open(spark, location)
    definitions = {
        table.name: f"SELECT {', '.join(table.columns)} FROM parquet.`{warehouse.path(table)}`"
        for table in tables.STAR_TABLES
    }
    for name, sql in (
        definitions | dict(warehouse.read(VIEW_DEFINITIONS).collect())
    ).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")


def build_inventory(spark: SparkSession) -> DataFrame:
    """Summarize row counts, revenue and duplicate natural keys for attached tables and views."""

    def summarize_table(table: tables.Table, natural_key: str) -> DataFrame:
        has_revenue = table is tables.FACTS
        grouped = spark.table(table.name).groupBy(natural_key)
        return grouped.agg(
            F.count("*").alias("copies"),
            F.sum("revenue_usd" if has_revenue else F.lit(0.0)).alias("revenue"),
        ).agg(
            F.lit(table.name).alias("object_name"),
            sum_or_zero("copies").alias("row_count"),
            F.when(F.lit(has_revenue), sum_or_zero("revenue")).alias("revenue"),
            F.count_if(F.col("copies") > 1).alias("repeated_keys"),
        )

    def summarize_view(name: str) -> DataFrame:
        view = spark.table(name)
        (revenue_column,) = (
            column for column in view.columns if column.endswith("_revenue")
        )
        return view.agg(
            F.lit(name).alias("object_name"),
            F.count("*").alias("row_count"),
            sum_or_zero(revenue_column).alias("revenue"),
        )

    return union_all(
        [
            *map(summarize_table, NATURAL_KEYS, NATURAL_KEYS.values()),
            *map(summarize_view, VIEW_SQL),
        ]
    )
