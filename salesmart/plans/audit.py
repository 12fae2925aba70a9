"""Audit log for mart loads, also used to track which batches have been loaded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.dates import run_id
from salesmart.operators.frames import union_all
from salesmart.operators.lookup import join_lookups
from salesmart.operators.merge import (
    filter_new_rows,
    filter_matched_rows,
    update_matched,
)
from salesmart.plans.transactions import valid_transactions
from salesmart.sources.tables import AUDIT_LOG, MART, SUCCESS, Table
from salesmart.sources.warehouse import Warehouse

# Step name and user recorded in the audit log for each load.
LOAD_STEP = "Transform & Load"
LOAD_USER = "etl_user"

PREPARED_ENTRIES = Table(MART, "prepared_audit_entries", AUDIT_LOG.columns)


def find_new_ids(facts: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return the IDs of valid transactions not yet in `facts`, each with its earliest `batch_at`."""
    valid_df = valid_transactions(batches_df)
    ids_df = valid_df.groupBy("transaction_id").agg(F.min("batch_at").alias("batch_at"))
    return filter_new_rows(
        ids_df, filter_matched_rows(facts, valid_df, "transaction_id"), "transaction_id"
    )


def build_audit_entries(
    facts: DataFrame,
    batches_df: DataFrame,
    new_ids_df: DataFrame,
    user: str = LOAD_USER,
) -> DataFrame:
    """Build one entry per batch with the total fact count after it, given the `find_new_ids` output."""
    # Existing facts get a null batch_at, which sorts first. The window only has one row per batch.
    count_dfs = [
        facts.select(F.lit(1).alias("n")),
        new_ids_df.select("batch_at", F.lit(1).alias("n")),
    ]
    totals_df = (
        union_all([batches_df.select("batch_at"), *count_dfs])
        .groupBy("batch_at")
        .agg(
            F.sum(F.count("n")).over(Window.orderBy("batch_at")).alias("rows_affected")
        )
    )
    return totals_df.where(F.isnotnull("batch_at")).select(
        run_id("ETL", F.col("batch_at")).alias("run_id"),
        F.lit(LOAD_STEP).alias("step_name"),
        F.lit(user).alias("user_name"),
        "rows_affected",
        F.lit(SUCCESS).alias("status"),
        F.col("batch_at").alias("logged_at"),
    )


def prepare_entries(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Save a load's audit entries before the facts are written, and return the saved entries.

    After a partial fact write, a retry cannot tell which batch inserted which rows. It reuses the
    saved counts, unless a batch has since arrived that sorts before one of the saved batches.
    """
    if warehouse.exists(PREPARED_ENTRIES):
        saved_df = warehouse.read(PREPARED_ENTRIES).select("logged_at", "rows_affected")
        earlier_df = entries.where(
            F.col("logged_at") < saved_df.agg(F.max("logged_at")).scalar()
        )
        if filter_new_rows(
            earlier_df.select("logged_at"), saved_df, "logged_at"
        ).isEmpty():
            entries = update_matched(entries, saved_df, "logged_at")
    return warehouse.replace(PREPARED_ENTRIES, entries)


def record_loads(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Append audit entries for batches not yet logged, and return the written rows."""
    logged_df = get_loaded_batches(warehouse).toDF("logged_at")
    return warehouse.append(AUDIT_LOG, filter_new_rows(entries, logged_df, "logged_at"))


def get_loaded_batches(warehouse: Warehouse) -> DataFrame:
    """Return the `batch_at` of every batch with a successful load in the audit log."""
    is_successful_load = (F.col("step_name") == LOAD_STEP) & (
        F.col("status") == SUCCESS
    )
    return (
        warehouse.read(AUDIT_LOG)
        .where(is_successful_load)
        .select(F.col("logged_at").alias("batch_at"))
    )


def filter_pending_batches(warehouse: Warehouse, batches_df: DataFrame) -> DataFrame:
    """Return the rows of batches that have not been loaded yet."""
    return join_lookups(batches_df, {"batch_at": get_loaded_batches(warehouse)}, "anti")
