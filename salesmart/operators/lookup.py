"""Lookup joins that handle data skew by broadcasting or salting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import estimated_bytes

# A key is hot if it has at least 1 / MAX_HOT_KEYS of the rows, which bounds the number of hot keys.
MAX_HOT_KEYS = 500
# Number of salt buckets that a hot key's rows are distributed across.
NUM_SALTS = 256

JoinKey = tuple[str, ...]


def join_lookups(
    df: DataFrame, lookups: Mapping[str | JoinKey, DataFrame], how: str = "left"
) -> DataFrame:
    """Join `df` to each table in `lookups`, a mapping of join key to lookup table.

    Tables within the session's broadcast threshold are broadcast. Larger ones use a shuffle join
    with the hot keys salted. One extra scan of `df` detects the hot keys for all tables, so `df`
    should be cheap to read and already filtered. Join keys must have the same type on both
    sides, and `how` must be "left", "inner", "semi" or "anti".
    """
    lookups_by_key = {
        (key,) if isinstance(key, str) else key: lookup_df
        for key, lookup_df in lookups.items()
    }
    hot_hashes = _find_hot_key_hashes(
        df,
        [
            key
            for key, lookup_df in lookups_by_key.items()
            if not fits_broadcast(lookup_df)
        ],
    )
    if any(hot_hashes.values()):
        # Use a deterministic salt so that a retried task partitions rows the same way. Include the
        # input partition ID so that even identical rows are distributed.
        salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.lit(NUM_SALTS))
        df = df.withColumn("_spread", salt.cast("int"))
    for key, lookup_df in lookups_by_key.items():
        if key not in hot_hashes:
            df = df.join(F.broadcast(lookup_df), list(key), how)
        elif hot_hashes[key]:
            df = _salted_join(df, lookup_df, key, hot_hashes[key], how)
        else:
            df = df.join(lookup_df, list(key), how)
    return df.drop("_spread")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def _find_hot_key_hashes(
    df: DataFrame, join_keys: Sequence[JoinKey]
) -> dict[JoinKey, list[int]]:
    """Find the hashes of each join key's hot values, including null, with a frequent-items sketch."""
    if not join_keys:
        return {}
    sketches = [
        F.call_function("approx_top_k", F.xxhash64(*key), F.lit(MAX_HOT_KEYS))
        for key in join_keys
    ]
    row_count, *frequent_items = df.agg(F.count("*"), *sketches).first()
    return {
        key: [
            key_hash
            for key_hash, count in hash_counts
            if count * MAX_HOT_KEYS >= row_count
        ]
        for key, hash_counts in zip(join_keys, frequent_items)
    }


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: JoinKey, hot_hashes: list[int], how: str
) -> DataFrame:
    """Join with hot keys salted into `NUM_SALTS` buckets, replicating their lookup rows per salt."""
    is_hot = F.xxhash64(*key).isin(hot_hashes)
    salt = F.when(is_hot, F.col("_spread")).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, NUM_SALTS - 1).otherwise(0))
    )
    return (
        df.withColumn("_salt", salt)
        .join(lookup_df.withColumn("_salt", all_salts), [*key, "_salt"], how)
        .drop("_salt")
    )
