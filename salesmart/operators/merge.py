"""Strategies for merging incoming rows into a stored table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.frames import union_all
from salesmart.operators.lookup import join_lookups


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, key: str | list[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `stored`, for an insert-if-absent."""
    return incoming.join(stored, key, "anti")


def filter_matched_rows(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the stored rows whose key is in `incoming`, to prefilter the table before a join.

    Spark cannot broadcast the preserved side of an outer join. A semi join lets it broadcast the
    incoming keys or build a Bloom filter from them, which avoids shuffling a large table.
    """
    return stored.join(incoming.select(key).distinct(), key, "semi")


def update_matched(stored: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Update stored rows that match on `key` with the values in `updates_df`, including nulls.

    `key` must be unique in `updates_df`.
    """
    update_cols = [name for name in updates_df.columns if name != key]
    update = F.col("_update")
    merged_cols = {
        name: F.when(update.isNotNull(), update[name]).otherwise(F.col(name))
        for name in update_cols
    }
    return (
        stored.join(
            updates_df.select(key, F.struct(*update_cols).alias("_update")), key, "left"
        )
        .withColumns(merged_cols)
        .select(stored.columns)
    )


def update_range_partitioned(
    stored: DataFrame, updates_df: DataFrame, key: list[str]
) -> DataFrame:
    """Like `update_matched`, but with null-safe matching and output range-partitioned by `key`.

    A single shuffle co-locates updates with their rows and partitions the result for writing; a
    join would need a second one. Both inputs are scanned once more to sample the range boundaries.
    """
    update_cols = [name for name in updates_df.columns if name not in key]
    is_update = F.col("_is_update")
    update = F.col("_update")
    merged_cols = {
        name: F.when(update.isNotNull(), update[name]).otherwise(F.col(name))
        for name in update_cols
    }
    matched_update = F.max(F.when(is_update, F.struct(*update_cols))).over(
        Window.partitionBy(*key)
    )
    return (
        union_all([stored, updates_df.withColumn("_is_update", F.lit(True))])
        .repartitionByRange(*key)
        .withColumn("_update", matched_update)
        .where(is_update.isNull())
        .withColumns(merged_cols)
        .select(stored.columns)
    )


def replace_by_key(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert by deleting all stored rows for the incoming keys and inserting the incoming rows."""
    return join_lookups(
        stored, {key: incoming.select(key).distinct()}, "anti"
    ).unionByName(incoming)
