"""Business rules for raw transactions, shared by checks, loads, reports and streams.

Predicates that flag a violation never return null, so they can be negated, counted and stored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue must be strictly between 0 and this limit, in dollars.
REVENUE_LIMIT = 1_000_000
# Maximum expected age of a sale when its batch arrives.
REPORTING_WINDOW_YEARS = 5
# Expected row count per batch, which is also the daily ingestion target.
EXPECTED_RECORDS = 5_000
# The lowest acceptable quality score, in percent.
QUALITY_TARGET = 99
# Placeholder for a missing region, country or category.
UNKNOWN = "Unknown"


def revenue() -> Column:
    """Return `revenue_usd` with NaN as null, since some sources send NaN for a missing amount."""
    return F.when(~F.isnan("revenue_usd"), F.col("revenue_usd"))


def sound_revenue() -> Column:
    """Check whether revenue is within bounds. Returns null if revenue is null."""
    return (F.col("revenue_usd") > 0) & (F.col("revenue_usd") < REVENUE_LIMIT)


def is_valid() -> Column:
    """Check whether the row can be loaded. Null counts as false; supports Parquet pushdown."""
    return F.isnotnull("transaction_id") & F.isnotnull("date") & sound_revenue()


def has_null_critical_column() -> Column:
    """Check whether the transaction id, date or revenue is missing."""
    return F.isnull("transaction_id") | F.isnull("date") | revenue().isNull()


def has_invalid_revenue() -> Column:
    """Check whether revenue is present but out of bounds."""
    return revenue().isNotNull() & ~sound_revenue()


def has_invalid_date() -> Column:
    """Check for a non-null date outside the reporting window ending at 00:00 on the batch date."""
    batch_date = F.to_date("batch_at")
    min_date = F.add_months(batch_date, -12 * REPORTING_WINDOW_YEARS)
    in_window = F.col("date").between(
        min_date.cast("timestamp_ntz"), batch_date.cast("timestamp_ntz")
    )
    return F.isnotnull("date") & ~in_window


def is_customer_missing() -> Column:
    """Check whether the customer id is null, empty or only spaces."""
    return F.isnull("customer_id") | (F.trim("customer_id") == "")
