"""Fact table change capture and reconciliation for each pending batch. Run these before the load."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart.functions.numbers import sum_or_zero
from salesmart.functions.rules import is_valid
from salesmart.operators.merge import filter_new_rows, filter_matched_rows
from salesmart.plans.transactions import MEASURES, dedup_transactions
from salesmart.sources.tables import FACTS, MART, Table
from salesmart.sources.warehouse import Warehouse

# A new sale counts as late-arriving if it predates its batch by more than this many days.
LATE_AFTER_DAYS = 30

FACT_HISTORY = Table(
    MART,
    "fact_history",
    {
        "batch_at": "timestamp_ntz",
        "transaction_id": "string",
        "action": "string",
        "old_revenue": "double",
        "new_revenue": "double",
        "old_units": "int",
        "new_units": "int",
    },
)


def _transaction_window() -> WindowSpec:
    """Return a per-transaction window ordered by batch. Expects one row per ID and batch."""
    return Window.partitionBy("transaction_id").orderBy("batch_at")


def compute_fact_changes(facts: DataFrame, batches_df: DataFrame) -> DataFrame:
    """Return one row per insert or measure update, with the old and new values."""
    stored_df = facts.select("transaction_id", F.struct(*MEASURES).alias("stored"))
    return (
        dedup_transactions(batches_df)
        .select("batch_at", "transaction_id", F.struct(*MEASURES).alias("new"))
        .withColumn("previous", F.lag("new").over(_transaction_window()))
        .join(
            filter_matched_rows(stored_df, batches_df, "transaction_id"),
            "transaction_id",
            "left",
        )
        .withColumn("old", F.coalesce("previous", "stored"))
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "batch_at",
            "transaction_id",
            F.when(F.isnull("old"), "insert").otherwise("update").alias("action"),
            F.col("old.revenue_usd").alias("old_revenue"),
            F.col("new.revenue_usd").alias("new_revenue"),
            F.col("old.units_sold").alias("old_units"),
            F.col("new.units_sold").alias("new_units"),
        )
    )


def record_fact_changes(warehouse: Warehouse, batches_df: DataFrame) -> DataFrame:
    """Append changes not yet in the history table, and return the written rows."""
    warehouse.recover()
    changes_df = compute_fact_changes(warehouse.read(FACTS), batches_df)
    history_df = filter_matched_rows(
        warehouse.read(FACT_HISTORY), batches_df, "transaction_id"
    )
    new_changes_df = filter_new_rows(
        changes_df, history_df, ["transaction_id", "batch_at"]
    )
    return warehouse.append(FACT_HISTORY, new_changes_df)


def load_reconciliation(
    facts: DataFrame, batches_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Reconcile row counts per batch: staged = rejected + superseded + inserted + matched."""
    # Group each batch's invalid rows under a null transaction ID.
    counts_df = batches_df.groupBy(
        F.when(is_valid(), F.col("transaction_id")).alias("transaction_id"), "batch_at"
    ).agg(F.count("*").alias("copies"), F.max("date").alias("date"))
    stored_df = facts.select("transaction_id", F.lit(True).alias("stored"))
    ranked_df = counts_df.withColumn(
        "delivery", F.row_number().over(_transaction_window())
    ).join(
        filter_matched_rows(stored_df, batches_df, "transaction_id"),
        "transaction_id",
        "left",
    )

    row_count = F.col("copies")
    is_valid_row = F.isnotnull("transaction_id")
    is_insert = is_valid_row & F.isnull("stored") & (F.col("delivery") == 1)
    is_late = F.col("date") < F.col("batch_at") - F.make_dt_interval(
        F.lit(late_after_days)
    )
    return ranked_df.groupBy("batch_at").agg(
        F.sum(row_count).alias("staged"),
        sum_or_zero(F.when(~is_valid_row, row_count)).alias("rejected"),
        sum_or_zero(F.when(is_valid_row, row_count - 1)).alias("superseded"),
        F.count_if(is_insert).alias("inserted"),
        F.count_if(is_valid_row & ~is_insert).alias("matched"),
        F.count_if(is_insert & is_late).alias("late_inserts"),
    )
