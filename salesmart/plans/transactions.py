"""Filter and deduplicate raw transactions.

Deduplication uses `max` over a struct rather than a window, so partial aggregation collapses
duplicates of a hot key before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import reverse_time_key, timestamp_literal
from salesmart.functions.rules import is_valid
from salesmart.sources.tables import RAW_TRANSACTIONS, TRANSACTION_COLUMNS

# Duplicates within a batch are compared on these columns in order (nulls lowest); the max is kept.
TIEBREAK_COLUMNS = [name for name in TRANSACTION_COLUMNS if name != "transaction_id"]
# The only columns that a later batch can update.
MEASURES = ["revenue_usd", "units_sold"]

# Tiebreak columns after the measures cannot affect which measure values are selected.
_TIEBREAK_THROUGH_MEASURES = TIEBREAK_COLUMNS[
    : TIEBREAK_COLUMNS.index(MEASURES[-1]) + 1
]


def _build_fields_ddl(columns: list[str]) -> str:
    return ", ".join(
        f"{name}: {RAW_TRANSACTIONS.columns[name]}" for name in ["batch_at", *columns]
    )


# Output schema of `get_first_and_last_versions`, for jobs that persist its result to a table.
FIRST_AND_LAST_COLUMNS = {
    "transaction_id": "string",
    "first": f"struct<earliness: interval day to second, {_build_fields_ddl(TIEBREAK_COLUMNS)}>",
    "last": f"struct<{_build_fields_ddl(_TIEBREAK_THROUGH_MEASURES)}>",
}


def get_latest_batch_time(batches: DataFrame) -> Column:
    """Return the max `batch_at` as a literal, so filters on it push down to the Parquet scan."""
    return timestamp_literal(batches.agg(F.max("batch_at").cast("string")).first()[0])


def valid_transactions(batches: DataFrame) -> DataFrame:
    """Return the rows eligible for the mart: those with an ID, a date and a valid revenue."""
    return batches.where(is_valid())


def dedup_transactions(batches: DataFrame) -> DataFrame:
    """Deduplicate valid rows to one per transaction ID and batch."""
    return (
        valid_transactions(batches)
        .groupBy("transaction_id", "batch_at")
        .agg(F.max(F.struct(*TIEBREAK_COLUMNS)).alias("winner"))
        .select("transaction_id", "winner.*", "batch_at")
    )


def get_first_and_last_versions(
    batches: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Return each transaction's deduplicated valid version from its `first` and `last` batches.

    The first version determines the sale's dimensions. `previous` is an earlier result to merge
    in; the merge is idempotent and order-independent.
    """
    reverse_batch_key = reverse_time_key(F.col("batch_at")).alias("earliness")
    versions = valid_transactions(batches).select(
        "transaction_id",
        F.struct(reverse_batch_key, "batch_at", *TIEBREAK_COLUMNS).alias("first"),
        F.struct("batch_at", *_TIEBREAK_THROUGH_MEASURES).alias("last"),
    )
    if previous is not None:
        versions = versions.unionByName(previous)
    return versions.groupBy("transaction_id").agg(
        F.max("first").alias("first"), F.max("last").alias("last")
    )


def compute_net_sales(batches: DataFrame) -> DataFrame:
    """Return one row per transaction, with its original attributes and latest measures."""
    return get_first_and_last_versions(batches).select(
        "transaction_id",
        *(
            f"last.{name}" if name in MEASURES else f"first.{name}"
            for name in TIEBREAK_COLUMNS
        ),
        "first.batch_at",
    )
