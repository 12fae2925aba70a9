"""The nightly pipeline: ingestion, validation and the mart load.

Each stage derives its pending work from warehouse state alone, so the stages are idempotent and
can be run together or separately.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import timestamp_literal
from salesmart.operators.checks import Check
from salesmart.operators.frames import union_all
from salesmart.operators.lookup import join_lookups
from salesmart.operators.merge import filter_new_rows
from salesmart.plans.audit import LOAD_USER, get_loaded_batches
from salesmart.plans.ingestion import IngestionResult, ingest, receipts
from salesmart.plans.load import LateBatchError, load_batches
from salesmart.plans.validation import validate
from salesmart.sources import tables
from salesmart.sources.warehouse import Warehouse

# Validation results per received batch. Separate from the validation log, which includes manual runs.
CHECKED_BATCHES = tables.Table(
    tables.STAGING,
    "checked_batches",
    {"batch_at": "timestamp_ntz", "check_name": "string", "records_failed": "bigint"},
)

# Maps each standard check to its column in the run report.
FAILURE_COLUMNS = {
    "null_critical_columns": "null_failures",
    "invalid_revenue_range": "revenue_failures",
    "duplicate_transaction_id": "duplicate_failures",
    "invalid_date_range": "date_failures",
    "missing_customer_id": "customer_failures",
}


@dataclass(frozen=True)
class Run:
    """A run's report (one row per loaded batch, from the persisted logs) and errors for skipped input."""

    report: DataFrame
    errors: tuple[str, ...] = ()


def run_pending_batches(warehouse: Warehouse, landing: Warehouse) -> Run:
    """Stage, validate and load all pending batches from the landing zone, and refresh both feeds.

    Failed checks and invalid responses never block the load. A batch that cannot be staged remains
    pending, as do all later batches.
    """
    ingestion_result = ingest_pending(warehouse, landing)
    validate_pending_batches(warehouse)
    load_result = load_pending_batches(warehouse)
    return Run(
        build_run_report(warehouse, load_result.report),
        ingestion_result.errors + load_result.errors,
    )


def ingest_pending(
    warehouse: Warehouse, landing: Warehouse, before: str | None = None
) -> IngestionResult:
    """Stage new batches and feed responses, optionally only those sent `before` a cutoff time."""

    def read_landing_table(table: tables.Table, timestamp_col: str) -> DataFrame:
        df = landing.read(table)
        return (
            df.where(F.col(timestamp_col) < timestamp_literal(before)) if before else df
        )

    return ingest(
        warehouse,
        transactions=read_landing_table(tables.RAW_TRANSACTIONS, "batch_at"),
        prices=read_landing_table(tables.PRICE_PAYLOADS, "fetched_at"),
        indicators=read_landing_table(tables.INDICATOR_PAYLOADS, "fetched_at"),
    )


def validate_pending_batches(
    warehouse: Warehouse, suite: Sequence[Check] | None = None
) -> DataFrame:
    """Validate all received batches that are not yet checked, and return the new log rows."""
    if (
        batches := _read_pending_batches(warehouse, warehouse.read(CHECKED_BATCHES))
    ) is None:
        warehouse.create(tables.VALIDATION_LOG)
        return tables.VALIDATION_LOG.empty(warehouse.spark)
    scores_df = validate(warehouse, batches, suite).scores
    warehouse.append(CHECKED_BATCHES, scores_df.withColumnRenamed("run_at", "batch_at"))
    return scores_df


def load_pending_batches(warehouse: Warehouse, user: str = LOAD_USER) -> Run:
    """Load all received batches that are not yet loaded, and report the new audit entries.

    A batch older than an already loaded one is rejected with an error but does not block the others.
    """
    if (
        batches := _read_pending_batches(warehouse, get_loaded_batches(warehouse))
    ) is None:
        batches = tables.RECEIVED_TRANSACTIONS.empty(warehouse.spark)
    try:
        return Run(load_batches(warehouse, batches, user))
    except LateBatchError as error:
        in_order_df = batches.where(
            F.col("batch_at") > timestamp_literal(error.newest_loaded)
        )
        return Run(load_batches(warehouse, in_order_df, user), errors=(str(error),))


def build_run_report(warehouse: Warehouse, audit_df: DataFrame) -> DataFrame:
    """Return the batch size, failure count per check and fact row count for each audit entry."""
    logs_df = union_all(
        [
            _get_received_batch_sizes(warehouse),
            warehouse.read(CHECKED_BATCHES),
            audit_df.select(F.col("logged_at").alias("batch_at"), "rows_affected"),
        ]
    )
    failure_aggs = [
        F.max(F.when(F.col("check_name") == check_name, F.col("records_failed"))).alias(
            column
        )
        for check_name, column in FAILURE_COLUMNS.items()
    ]
    report_df = logs_df.groupBy("batch_at").agg(
        F.max("records").alias("records_loaded"),
        *failure_aggs,
        F.max("rows_affected").alias("fact_rows"),
    )
    return report_df.where(F.isnotnull("fact_rows"))


def _get_received_batch_sizes(warehouse: Warehouse) -> DataFrame:
    """Return one row per ingested batch, with its `batch_at` and `records` count."""
    return receipts(warehouse, tables.TRANSACTIONS_SOURCE).withColumnRenamed(
        "sent_at", "batch_at"
    )


def _read_pending_batches(
    warehouse: Warehouse, processed_df: DataFrame
) -> DataFrame | None:
    """Return the rows of received batches not listed in `processed_df`, or None if none are pending.

    The `batch_at` range filter lets the scan prune older batches, however long the history grows.
    """
    warehouse.recover()
    processed_df = processed_df.select("batch_at")
    received_df = _get_received_batch_sizes(warehouse)
    bounds = (agg_func("batch_at").cast("string") for agg_func in (F.min, F.max))
    start, end = (
        filter_new_rows(received_df, processed_df, "batch_at")
        .coalesce(1)
        .agg(*bounds)
        .first()
    )
    if start is None:
        return None
    df = warehouse.read(tables.RECEIVED_TRANSACTIONS)
    in_range_df = df.where(
        F.col("batch_at").between(timestamp_literal(start), timestamp_literal(end))
    )
    return join_lookups(in_range_df, {"batch_at": processed_df}, "anti")
