"""Data quality validation: score batches, log the scores and quarantine invalid rows.

Validation does not filter the load. `rules.is_valid` determines which rows enter the mart.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import rules
from salesmart.functions.dates import run_id
from salesmart.operators.actions import run_concurrently
from salesmart.operators.checks import (
    Check,
    LookupCheck,
    RowCheck,
    SuiteResult,
    UniqueCheck,
    run_suite,
)
from salesmart.operators.lookup import join_lookups
from salesmart.operators.scratch import materialize
from salesmart.sources.star import Star
from salesmart.sources.tables import RAW_TRANSACTIONS, STAGING, VALIDATION_LOG, Table
from salesmart.sources.warehouse import Warehouse

QUARANTINE = Table(
    STAGING,
    "quarantined_transactions",
    {
        **RAW_TRANSACTIONS.columns,
        "null_critical": "boolean",
        "bad_revenue": "boolean",
        "duplicate_id": "boolean",
        "bad_date": "boolean",
        "missing_customer": "boolean",
        "rejected": "boolean",
    },
)


def null_critical_columns() -> RowCheck:
    """Build a completeness check for rows with a null ID, date or revenue."""
    return RowCheck("null_critical_columns", rules.has_null_critical_column())


def invalid_revenue_range() -> RowCheck:
    """Build a range check for revenue, evaluated on non-null values only."""
    return RowCheck(
        "invalid_revenue_range",
        rules.has_invalid_revenue(),
        rules.revenue().isNotNull(),
    )


def duplicate_transaction_id() -> UniqueCheck:
    """Build a uniqueness check that counts a batch's duplicated IDs relative to its row count."""
    return UniqueCheck("duplicate_transaction_id", "transaction_id")


def invalid_date_range() -> RowCheck:
    """Build a check for dates outside the reporting window, evaluated on non-null values only."""
    return RowCheck("invalid_date_range", rules.has_invalid_date(), F.isnotnull("date"))


def missing_customer_id() -> RowCheck:
    """Build a completeness check for rows without a customer ID."""
    return RowCheck("missing_customer_id", rules.is_customer_missing())


def standard_checks() -> list[Check]:
    """Return the five checks used to compute the quality score."""
    return [
        null_critical_columns(),
        invalid_revenue_range(),
        duplicate_transaction_id(),
        invalid_date_range(),
        missing_customer_id(),
    ]


def extended_checks(star: Star) -> list[Check]:
    """Return additional range and referential integrity checks.

    The discount check is skipped for input without discounts.
    """
    units = F.col("units_sold")
    discount = F.col("discount_usd")
    return [
        RowCheck("invalid_units_range", ~units.between(1, 100), units.isNotNull()),
        RowCheck("negative_discount", discount < 0, discount.isNotNull()),
        LookupCheck("unknown_customer", "customer_id", star.customers, "customer_id"),
        LookupCheck("unknown_product", "product_sku", star.products, "product_sku"),
        LookupCheck("unknown_region", "region", star.regions, "region_name"),
    ]


def validate(
    warehouse: Warehouse, batches: DataFrame, suite: Sequence[Check] | None = None
) -> SuiteResult:
    """Score each batch, append to the validation log and return the appended rows as `scores`."""
    suite = standard_checks() if suite is None else suite
    result, _ = run_concurrently(
        warehouse.spark,
        partial(run_suite, batches, suite, by="batch_at"),
        partial(warehouse.create, VALIDATION_LOG),
    )
    batch_at = F.col("batch_at")
    log_rows = result.scores.withColumns(
        {"run_id": run_id("RUN", batch_at), "run_at": batch_at}
    )
    return SuiteResult(warehouse.append(VALIDATION_LOG, log_rows), result.broken)


def flag_invalid_rows(batches: DataFrame) -> DataFrame:
    """Return rows that fail a standard check, with one flag per check and a load rejection flag."""
    join_key = ("transaction_id", "batch_at")
    duplicate_ids = materialize(
        batches.where(F.isnotnull("transaction_id"))
        .groupBy(*join_key)
        .count()
        .where(F.col("count") > 1)
    )
    flags = {
        "null_critical": rules.has_null_critical_column(),
        "bad_revenue": rules.has_invalid_revenue(),
        "duplicate_id": F.isnotnull("count"),
        "bad_date": rules.has_invalid_date(),
        "missing_customer": rules.is_customer_missing(),
        "rejected": rules.has_null_critical_column() | rules.has_invalid_revenue(),
    }
    return (
        join_lookups(
            batches.withColumn("revenue_usd", rules.revenue()),
            {join_key: duplicate_ids},
        )
        .withColumns(flags)
        .where("rejected OR duplicate_id OR bad_date OR missing_customer")
        .select(*QUARANTINE.columns)
    )


def quarantine(warehouse: Warehouse, batches: DataFrame) -> DataFrame:
    """Append invalid rows from batches not yet quarantined, and return the written rows."""
    quarantined_batches = warehouse.read(QUARANTINE).select("batch_at").distinct()
    return warehouse.append(
        QUARANTINE,
        flag_invalid_rows(
            join_lookups(batches, {"batch_at": quarantined_batches}, "anti")
        ),
    )
