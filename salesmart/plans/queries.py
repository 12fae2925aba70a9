"""Batch jobs exposed as queries over a folder of tables.

The input folder is never modified. A job that writes branches its tables into a new warehouse under
`spark.checkpoint.dir` and returns the output written there.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.numbers import sum_or_zero
from salesmart.operators.checks import Check
from salesmart.operators.frames import union_all
from salesmart.operators.scratch import materialize
from salesmart.plans import (
    audit,
    changes,
    dimensions,
    end_to_end,
    facts,
    ingestion,
    load,
    restatement,
    transactions,
    validation,
)
from salesmart.sources import tables
from salesmart.sources.star import Star
from salesmart.sources.warehouse import Warehouse


def _read_raw_batches(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse.open(spark, folder).read(tables.RAW_TRANSACTIONS)


def _branch_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.open(spark, folder).branch()


def run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, validate and load all pending batches, and return a report row for each."""
    landing = Warehouse.open(spark, folder)
    return end_to_end.run_pending_batches(landing.branch(), landing).report


def simulate_incremental_runs(
    spark: SparkSession, folder: str, first_run_at: str = "2025-07-02 12:00:00"
) -> DataFrame:
    """Simulate three incremental runs, invoking each stage separately, and return metrics per run.

    The first run processes data sent before `first_run_at`, the second processes the rest, and the
    third is a no-op.
    """
    landing = Warehouse.open(spark, folder)
    warehouse = landing.branch()

    def run_stages(run_number: int, before: str | None) -> DataFrame:
        ingestion_log_df = end_to_end.ingest_pending(warehouse, landing, before).log
        scores_df = end_to_end.validate_pending_batches(warehouse)
        audit_df = end_to_end.load_pending_batches(warehouse).report
        batch_log_df = ingestion_log_df.where(
            F.col("source") == tables.TRANSACTIONS_SOURCE
        )
        return materialize(
            union_all(
                [batch_log_df, scores_df, audit_df, warehouse.read(tables.FACTS)]
            ).agg(
                F.lit(run_number).alias("run_no"),
                sum_or_zero("records_loaded").alias("rows_ingested"),
                F.count("check_name").alias("checks_logged"),
                F.count("logged_at").alias("loads_logged"),
                F.count("transaction_id").alias("fact_rows"),
                sum_or_zero("revenue_usd").alias("total_revenue"),
            )
        )

    return union_all(
        [run_stages(1, first_run_at), run_stages(2, None), run_stages(3, None)]
    )


def run_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all three sources, and return the new ingestion log rows."""
    warehouse = _branch_warehouse(spark, folder)
    return ingestion.ingest(
        warehouse,
        transactions=warehouse.read(tables.RAW_TRANSACTIONS),
        prices=warehouse.read(tables.PRICE_PAYLOADS),
        indicators=warehouse.read(tables.INDICATOR_PAYLOADS),
    ).log


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the transaction batches, and return the staging table, which holds the latest batch."""
    warehouse = _branch_warehouse(spark, folder)
    ingestion.ingest(warehouse, transactions=warehouse.read(tables.RAW_TRANSACTIONS))
    return warehouse.read(tables.STAGED_TRANSACTIONS).drop("batch_at")


def refresh_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the stored prices of each fetched symbol, and return the price table."""
    warehouse = _branch_warehouse(spark, folder)
    ingestion.ingest(warehouse, prices=warehouse.read(tables.PRICE_PAYLOADS))
    return warehouse.read(tables.DAILY_PRICES)


def refresh_gdp_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the latest non-empty fetch of GDP growth figures, and return them."""
    warehouse = _branch_warehouse(spark, folder)
    ingestion.ingest(warehouse, indicators=warehouse.read(tables.INDICATOR_PAYLOADS))
    return warehouse.read(tables.GDP_GROWTH)


def conform_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the JSON records that match the schema, and return every record with its status."""
    warehouse = _branch_warehouse(spark, folder)
    return ingestion.stage_records(
        warehouse, warehouse.read(tables.TRANSACTION_RECORDS)
    )


def volume_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Return each batch's row count and whether it is below the expected volume."""
    return ingestion.check_batch_volume(_read_raw_batches(spark, folder))


def _score_batches(spark: SparkSession, folder: str, check: Check) -> DataFrame:
    return check.score(_read_raw_batches(spark, folder), by="batch_at")


def null_critical_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows with a null ID, date or revenue in each batch."""
    return _score_batches(spark, folder, validation.null_critical_columns())


def invalid_revenue_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows with out-of-range revenue in each batch."""
    return _score_batches(spark, folder, validation.invalid_revenue_range())


def duplicate_transaction_id(spark: SparkSession, folder: str) -> DataFrame:
    """Count the duplicated transaction IDs in each batch."""
    return _score_batches(spark, folder, validation.duplicate_transaction_id())


def invalid_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows dated outside the reporting window in each batch."""
    return _score_batches(spark, folder, validation.invalid_date_range())


def missing_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows with a missing customer ID in each batch."""
    return _score_batches(spark, folder, validation.missing_customer_id())


def run_validations(spark: SparkSession, folder: str) -> DataFrame:
    """Run the standard checks on each batch, and return the new validation log rows."""
    return validation.validate(
        _branch_warehouse(spark, folder), _read_raw_batches(spark, folder)
    ).scores


def run_custom_checks(
    spark: SparkSession, folder: str, suite: list[Check] | None = None
) -> DataFrame:
    """Run and log `suite` (the extended checks by default), skipping checks that fail to execute."""
    warehouse = _branch_warehouse(spark, folder)
    if suite is None:
        suite = validation.extended_checks(Star(warehouse.read))
    scores_df = validation.validate(
        warehouse, _read_raw_batches(spark, folder), suite
    ).scores
    return scores_df.select(F.col("run_at").alias("batch_at"), "*").drop(
        "run_id", "run_at"
    )


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every row that fails a check, and return those rows with their failure reasons."""
    return validation.quarantine(
        _branch_warehouse(spark, folder), _read_raw_batches(spark, folder)
    )


def valid_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw transactions that are valid for loading into the mart."""
    return transactions.valid_transactions(_read_raw_batches(spark, folder))


def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate valid rows by transaction ID within each batch."""
    return transactions.dedup_transactions(_read_raw_batches(spark, folder))


def _load_dimension(
    spark: SparkSession, folder: str, dimension: dimensions.Dimension
) -> DataFrame:
    warehouse = _branch_warehouse(spark, folder)
    dimensions.load_keyed_dimensions(
        warehouse, _read_raw_batches(spark, folder), [dimension]
    )
    return warehouse.read(dimension.table)


def load_dim_region(spark: SparkSession, folder: str) -> DataFrame:
    """Append new regions, and return the region dimension."""
    return _load_dimension(spark, folder, dimensions.REGION)


def load_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Append new SKUs, and return the product dimension."""
    return _load_dimension(spark, folder, dimensions.PRODUCT)


def load_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Append new customers, and return the customer dimension."""
    return _load_dimension(spark, folder, dimensions.CUSTOMER)


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Append new sales dates, and return the date dimension."""
    warehouse = _branch_warehouse(spark, folder)
    dimensions.load_dates(warehouse, _read_raw_batches(spark, folder))
    return warehouse.read(tables.DIM_DATE)


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surrogate key assigned to each new region, product and customer."""
    new_members_df = dimensions.assign_surrogate_keys(
        Star.open(spark, folder), _read_raw_batches(spark, folder)
    )
    return new_members_df.select(
        "dimension", "natural_key", "first_batch_at", "surrogate_key"
    )


def resolve_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Convert valid transactions to fact rows, using keys from the existing dimensions."""
    return facts.resolve_fact_keys(
        Star.open(spark, folder), valid_transactions(spark, folder)
    )


def audit_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write the audit entries for each batch load, and return the audit log."""
    warehouse = _branch_warehouse(spark, folder)
    batches = _read_raw_batches(spark, folder)
    facts_df = warehouse.read(tables.FACTS)
    audit_df = audit.build_audit_entries(
        facts_df, batches, audit.find_new_ids(facts_df, batches)
    )
    audit.record_loads(warehouse, audit_df)
    return warehouse.read(tables.AUDIT_LOG)


def transform_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load pending batches into the existing star schema, and return its facts with natural keys."""
    warehouse = _branch_warehouse(spark, folder)
    load.load_batches(warehouse, _read_raw_batches(spark, folder))
    return Star(warehouse.read).named_facts()


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery: stop the last batch before its fact load, restart and compare row counts."""
    warehouse = _branch_warehouse(spark, folder)
    raw_df = _read_raw_batches(spark, folder)
    is_latest_batch = F.col("batch_at") == transactions.get_latest_batch_time(raw_df)
    load.load_batches(warehouse, raw_df.where(~is_latest_batch))
    with suppress(load.LoadStoppedError):
        load.load_batches(
            warehouse, raw_df.where(is_latest_batch), should_stop=lambda: True
        )

    reopened_warehouse = Warehouse.open(spark, warehouse.root)
    load.load_batches(reopened_warehouse, raw_df)
    return load.compare_row_counts(
        Star.open(spark, folder), Star(reopened_warehouse.read)
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each batch's rows by outcome: rejected, superseded, inserted or matched."""
    return changes.load_reconciliation(
        Star.open(spark, folder).facts, _read_raw_batches(spark, folder)
    )


def fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Write the inserts and updates of each batch to the fact history, and return them."""
    return changes.record_fact_changes(
        _branch_warehouse(spark, folder), _read_raw_batches(spark, folder)
    )


def restate_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate existing facts by month and region, merge in the batches and return the summary."""
    warehouse = _branch_warehouse(spark, folder)
    star = Star.open(spark, folder)
    restatement.initialize_summary(warehouse, star)
    return restatement.merge_batches(warehouse, star, _read_raw_batches(spark, folder))
