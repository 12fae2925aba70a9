"""Update each batch's data quality score incrementally as its rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions import rules
from salesmart.functions.numbers import percent_or_zero
from salesmart.operators.merge import filter_new_rows, replace_by_key
from salesmart.sources.tables import REPORTS, Table
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import (
    MICRO_BATCH_COLUMN,
    ROCKSDB_STATE_SETTINGS,
    append_once,
    for_each_update,
    define_stream_table,
)

QUALITY_SCORES = Table(
    REPORTS,
    "live_quality_scores",
    {
        "batch_at": "timestamp_ntz",
        "records": "bigint",
        "duplicate_ids": "bigint",
        "quality_score": "double",
        "meets_target": "boolean",
    },
)
DUPLICATE_IDS = define_stream_table(
    "repeated_ids", {"batch_at": "timestamp_ntz", "transaction_id": "string"}
)

# The (failed, checked) count columns for each of the five standard checks.
_FAILURE_RATE_COLUMNS = [
    ("null_critical", "records"),
    ("bad_revenues", "revenues"),
    ("duplicate_ids", "records"),
    ("bad_dates", "dates"),
    ("missing_customers", "records"),
]


def track_quality(
    warehouse: Warehouse, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update `QUALITY_SCORES` as rows arrive.

    A single aggregation maintains running counts per batch and per transaction ID. Per-ID counts
    are emitted only for duplicates, which are recorded in a table so each is counted only once.
    """
    key_columns = ["batch_at", "transaction_id"]
    counts_df = rows.groupingSets([key_columns, ["batch_at"]], *key_columns).agg(
        (F.grouping("transaction_id") == 1).alias("is_batch"),
        F.count("*").alias("records"),
        F.count(rules.revenue()).alias("revenues"),
        F.count("date").alias("dates"),
        F.count_if(rules.has_null_critical_column()).alias("null_critical"),
        F.count_if(rules.has_invalid_revenue()).alias("bad_revenues"),
        F.count_if(rules.has_invalid_date()).alias("bad_dates"),
        F.count_if(rules.is_customer_missing()).alias("missing_customers"),
    )
    is_duplicate = F.isnotnull("transaction_id") & (F.col("records") > 1)

    def upsert_scores(updates_df: DataFrame, batch_id: int) -> None:
        # Let scans skip files for batches older than the earliest one in this micro-batch.
        is_recent = F.col("batch_at") >= updates_df.agg(F.min("batch_at")).scalar()
        known_duplicates_df = warehouse.read(DUPLICATE_IDS).where(
            is_recent & (F.col(MICRO_BATCH_COLUMN) < batch_id)
        )
        new_duplicates_df = filter_new_rows(
            updates_df.where(is_duplicate), known_duplicates_df, key_columns
        )
        duplicates_df = known_duplicates_df.unionByName(
            append_once(warehouse, DUPLICATE_IDS, new_duplicates_df, batch_id)
        )
        scores_df = _compute_quality_scores(updates_df.where("is_batch"), duplicates_df)
        existing_df = warehouse.read(QUALITY_SCORES)
        warehouse.replace(
            QUALITY_SCORES, replace_by_key(existing_df, scores_df, "batch_at")
        )

    output_df = counts_df.where(F.col("is_batch") | is_duplicate)
    return for_each_update(
        warehouse,
        "track_quality",
        output_df,
        upsert_scores,
        every,
        ROCKSDB_STATE_SETTINGS,
    )


def _compute_quality_scores(
    batch_counts_df: DataFrame, duplicates_df: DataFrame
) -> DataFrame:
    duplicate_counts_df = duplicates_df.groupBy("batch_at").agg(
        F.count("*").alias("duplicate_ids")
    )
    failure_rates = [
        percent_or_zero(F.col(failed), F.col(checked))
        for failed, checked in _FAILURE_RATE_COLUMNS
    ]
    score = 100 - sum(failure_rates) / len(failure_rates)
    return (
        batch_counts_df.join(duplicate_counts_df, "batch_at", "left")
        .fillna(0, ["duplicate_ids"])
        .withColumns(
            {"quality_score": score, "meets_target": score >= rules.QUALITY_TARGET}
        )
        .select(*QUALITY_SCORES.columns)
    )
