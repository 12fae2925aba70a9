"""Streaming deduplication that emits each version of a valid transaction exactly once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.plans.transactions import valid_transactions
from salesmart.sources.tables import TRANSACTION_COLUMNS
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    append_once,
    for_each_update,
    define_stream_table,
)

TRANSACTION_VERSIONS = define_stream_table("transaction_versions", TRANSACTION_COLUMNS)


def drop_redeliveries(
    warehouse: Warehouse, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each version to `TRANSACTION_VERSIONS` when it is first seen.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task, so a producer stuck in
    a retry loop would cause severe skew. An aggregation combines them before the shuffle. In a
    stream, `current_timestamp` is the micro-batch timestamp and is stable across replays, so a
    version is new if and only if its first-seen and last-seen timestamps are equal.
    """
    new_versions_df = (
        valid_transactions(rows)
        .withColumn("seen_at", F.current_timestamp())
        .groupBy(*TRANSACTION_COLUMNS)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .where("is_new")
    )
    append = partial(append_once, warehouse, TRANSACTION_VERSIONS)
    return for_each_update(
        warehouse,
        "drop_redeliveries",
        new_versions_df,
        append,
        every,
        ROCKSDB_STATE_SETTINGS,
    )


def transaction_versions(warehouse: Warehouse) -> DataFrame:
    """Return all deduplicated transaction versions written so far."""
    return warehouse.read(TRANSACTION_VERSIONS).select(*TRANSACTION_COLUMNS)
