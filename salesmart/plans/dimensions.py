"""Insert-only dimension loads: new members are appended and existing members are never updated."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key, day_of_week, reverse_time_key
from salesmart.functions.rules import UNKNOWN
from salesmart.operators.actions import run_concurrently
from salesmart.operators.frames import explode_structs, make_struct, union_all
from salesmart.operators.merge import filter_new_rows
from salesmart.operators.ordering import with_running_totals
from salesmart.plans.transactions import valid_transactions
from salesmart.sources.star import DIMENSION_KEYS, Star
from salesmart.sources.tables import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    FACTS,
    Table,
)
from salesmart.sources.warehouse import Warehouse

# Default attribute values for new members, used until they are edited manually.
DEFAULT_CATEGORY = "General"
DEFAULT_UNIT_COST = 10.0
DEFAULT_SEGMENT = "Standard"


@dataclass(frozen=True)
class Dimension:
    """A dimension with surrogate keys, whose `natural_key` is populated from the source `column`.

    `attributes` returns expressions for a new member's remaining columns. If `keeps_origin` is set,
    they may reference `region` and `channel`, each the maximum over the member's rows in its first
    batch.
    """

    name: str
    table: Table
    natural_key: str
    column: str
    attributes: Callable[[], dict[str, Column]]
    keeps_origin: bool = False

    @property
    def key(self) -> str:
        """The surrogate key column name, shared by the dimension and the fact table."""
        return DIMENSION_KEYS[self.table]


REGION = Dimension(
    "region",
    DIM_REGION,
    natural_key="region_name",
    column="region",
    attributes=lambda: {"country": F.lit(UNKNOWN), "territory": F.lit(UNKNOWN)},
)
PRODUCT = Dimension(
    "product",
    DIM_PRODUCT,
    natural_key="product_sku",
    column="product_sku",
    attributes=lambda: {
        "category": F.lit(DEFAULT_CATEGORY),
        "subcategory": F.lit(DEFAULT_CATEGORY),
        "unit_cost": F.lit(DEFAULT_UNIT_COST),
    },
)
CUSTOMER = Dimension(
    "customer",
    DIM_CUSTOMER,
    natural_key="customer_id",
    column="customer_id",
    attributes=lambda: {
        "segment": F.lit(DEFAULT_SEGMENT),
        "acquisition_channel": F.col("channel"),
    },
    keeps_origin=True,
)
KEYED_DIMENSIONS = (REGION, PRODUCT, CUSTOMER)


def load_dimensions(warehouse: Warehouse, batches: DataFrame) -> None:
    """Load the region, product, customer and date dimensions from valid transactions."""
    run_concurrently(
        warehouse.spark,
        partial(load_keyed_dimensions, warehouse, batches, facts=warehouse.read(FACTS)),
        partial(load_dates, warehouse, batches),
    )


def load_keyed_dimensions(
    warehouse: Warehouse,
    batches: DataFrame,
    dimensions: Sequence[Dimension] = KEYED_DIMENSIONS,
    facts: DataFrame | None = None,
) -> None:
    """Append new members to `dimensions`, using the keys from `assign_surrogate_keys`."""
    new_members_df = assign_surrogate_keys(
        Star(warehouse.read), batches, dimensions, facts
    )

    def load_dimension(dimension: Dimension) -> None:
        key_cols = {
            dimension.key: F.col("surrogate_key"),
            dimension.natural_key: F.col("natural_key"),
        }
        members_df = new_members_df.where(F.col("dimension") == dimension.name)
        _add_members(
            warehouse,
            dimension.table,
            members_df.withColumns(key_cols | dimension.attributes()),
        )

    run_concurrently(
        warehouse.spark,
        *(partial(load_dimension, dimension) for dimension in dimensions),
    )


def load_dates(warehouse: Warehouse, batches: DataFrame) -> None:
    """Append new dates from valid transactions. Dates without sales are not filled in."""
    dates_df = (
        valid_transactions(batches).select(F.to_date("date").alias("date")).distinct()
    )
    enriched_df = dates_df.withColumns(
        {
            "date_key": date_key("date"),
            "month": F.month("date"),
            "quarter": F.quarter("date"),
            "year": F.year("date"),
            "day_of_week": day_of_week("date"),
        }
    )
    _add_members(
        warehouse,
        DIM_DATE,
        filter_new_rows(enriched_df, warehouse.read(DIM_DATE), "date_key"),
    )


def assign_surrogate_keys(
    star: Star,
    batches: DataFrame,
    dimensions: Sequence[Dimension] = KEYED_DIMENSIONS,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Return the members missing from `star`, each with a new `surrogate_key`.

    Keys are consecutive after the dimension's maximum key, ordered by first batch and then natural
    key, so they are the same whether batches are loaded together or one at a time. If `facts` is
    given, they also start above its maximum key, so that a new member cannot match orphaned fact
    rows. The facts are scanned only if there are new members.
    """
    dimension_filters = {
        f"{dim.name}_position": F.col("dimension") == dim.name for dim in dimensions
    }
    counters = {
        position_col: is_member.cast("int")
        for position_col, is_member in dimension_filters.items()
    }
    sort_cols = ["dimension", "first_batch_at", "natural_key"]
    numbered_df = with_running_totals(
        _find_new_members(star, batches, dimensions), sort_cols, counters
    )
    key_source_dfs = [star.read(dim.table) for dim in dimensions]
    if facts is not None and not numbered_df.isEmpty():
        key_source_dfs.append(facts)
    max_keys = (
        union_all(key_source_dfs)
        .groupBy()
        .max(*(dim.key for dim in dimensions))
        .first()
    )
    key_exprs = [
        F.when(is_member, F.col(position_col) + (max_key or 0))
        for (position_col, is_member), max_key in zip(
            dimension_filters.items(), max_keys
        )
    ]
    return numbered_df.withColumn("surrogate_key", F.coalesce(*key_exprs)).drop(
        *counters
    )


def get_existing_members(
    star: Star, dimensions: Sequence[Dimension] = KEYED_DIMENSIONS
) -> DataFrame:
    """Return the `dimension` and `natural_key` of every existing member."""
    return union_all(
        star.read(dimension.table)
        .select(F.lit(dimension.name), dimension.natural_key)
        .toDF("dimension", "natural_key")
        for dimension in dimensions
    )


def _add_members(warehouse: Warehouse, table: Table, members_df: DataFrame) -> None:
    """Append members to a dimension. The first write includes its initial rows in the same job."""
    if warehouse.exists(table):
        warehouse.append(table, members_df)
    else:
        warehouse.replace(table, union_all([warehouse.read(table), members_df]))


def _find_new_members(
    star: Star, batches: DataFrame, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Find new members of all dimensions in a single scan, aggregating before the shuffle."""
    key_cols = ["dimension", "natural_key"]
    origin_cols = ["region", "channel"]
    exploded_members = explode_structs(
        make_struct(
            dimension=F.lit(dimension.name),
            natural_key=F.col(dimension.column),
            **{
                name: F.when(F.lit(dimension.keeps_origin), F.col(name))
                for name in origin_cols
            },
        )
        for dimension in dimensions
    )
    candidates_df = (
        valid_transactions(batches)
        .select(exploded_members, "batch_at")
        .where(F.isnotnull("natural_key"))
        .groupBy(*key_cols, *origin_cols)
        .agg(F.min("batch_at").alias("batch_at"))
    )
    first_batch_aggs = [
        F.max(F.struct(reverse_time_key(F.col("batch_at")), name))[name].alias(name)
        for name in origin_cols
    ]
    return (
        filter_new_rows(candidates_df, get_existing_members(star, dimensions), key_cols)
        .groupBy(*key_cols)
        .agg(F.min("batch_at").alias("first_batch_at"), *first_batch_aggs)
    )
