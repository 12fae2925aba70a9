"""Fact table upsert: insert new transactions and update only the two measures of existing ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import date_key
from salesmart.operators.lookup import join_lookups
from salesmart.operators.merge import filter_matched_rows, update_range_partitioned
from salesmart.plans.dimensions import KEYED_DIMENSIONS
from salesmart.plans.transactions import MEASURES, compute_net_sales, valid_transactions
from salesmart.sources.star import Star
from salesmart.sources.tables import FACTS
from salesmart.sources.warehouse import Warehouse


def resolve_fact_keys(star: Star, sales_df: DataFrame) -> DataFrame:
    """Convert transactions to fact rows by looking up their dimension keys. Unmatched keys are null.

    A manually duplicated member resolves to its lowest key, so the join cannot fan out.
    """
    key_lookups = {
        dimension.column: star.read(dimension.table)
        .groupBy(F.col(dimension.natural_key).alias(dimension.column))
        .agg(F.min(dimension.key).alias(dimension.key))
        for dimension in KEYED_DIMENSIONS
    }
    return (
        join_lookups(sales_df, key_lookups)
        .withColumn("date_key", date_key("date"))
        .select(*FACTS.columns)
    )


def pending_changes(facts: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the sales in `batches` that would change `facts`, with `is_new` and the fact's `date_key`.

    A correction can have any date while its fact row keeps the original, so IDs are matched against
    the whole table. Resent sales with unchanged measures are dropped to avoid unnecessary rewrites.
    """
    existing_df = facts.select(
        "transaction_id", "date_key", F.struct(*MEASURES).alias("stored")
    )
    matched_df = filter_matched_rows(
        existing_df, valid_transactions(batches), "transaction_id"
    )
    return (
        compute_net_sales(batches)
        .join(matched_df, "transaction_id", "left")
        .where(~F.col("stored").eqNullSafe(F.struct(*MEASURES)))
        .withColumn("is_new", F.isnull("stored"))
        .withColumn(
            "date_key",
            F.when(F.col("is_new"), date_key("date")).otherwise(matched_df.date_key),
        )
        .drop("stored")
    )


def upsert_fact(warehouse: Warehouse, changes_df: DataFrame) -> None:
    """Apply `pending_changes`: rewrite the monthly partitions with updates, and append the inserts.

    The dimensions must already contain the members referenced by the new sales.
    """
    inserts_df = resolve_fact_keys(Star(warehouse.read), changes_df.where("is_new"))
    updates_df = changes_df.where(~F.col("is_new"))

    def apply_updates(existing_df: DataFrame) -> DataFrame:
        key_cols = ["date_key", "transaction_id"]
        return update_range_partitioned(
            existing_df, updates_df.select(*key_cols, *MEASURES), key_cols
        )

    def apply_upserts(existing_df: DataFrame) -> DataFrame:
        return apply_updates(existing_df.unionByName(inserts_df))

    if warehouse.exists(FACTS):
        warehouse.rewrite(FACTS, updates_df, apply_updates, gather=False)
        warehouse.append(FACTS, inserts_df)
    else:
        warehouse.rewrite(FACTS, changes_df, apply_upserts, gather=False)
