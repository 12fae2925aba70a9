"""Synthetic transactions and anomalies for demos and for testing the data quality checks.

Random values are derived by hashing the seed and the row, so the output is independent of
partitioning and deterministic across task retries.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.sources.tables import (
    RAW_TRANSACTIONS,
    TRANSACTION_COLUMNS,
    conform_table,
)

# Values that generated transactions are sampled from. Ranges are inclusive.
REGIONS = ("North America", "EMEA", "APAC", "LATAM")
CHANNELS = ("Direct", "Partner", "Online", "Retail")
CUSTOMER_NUMBER_RANGE = (1000, 9999)
PRODUCT_NUMBER_RANGE = (100, 999)
REP_NUMBER_RANGE = (10, 99)
REVENUE_CENTS_RANGE = (10_00, 5000_00)
UNITS_RANGE = (1, 100)
SALES_PERIOD = timedelta(days=30)

# Fraction of rows to corrupt, and the equally likely anomalies as (column, value) pairs.
ANOMALY_RATE = 0.25
ANOMALIES = (
    ("revenue_usd", None),
    ("revenue_usd", -150.0),
    ("revenue_usd", 2_000_000.0),
    ("date", None),
    ("transaction_id", None),
)


def generate_transactions(
    spark: SparkSession, num_rows: int, batch_at: datetime, seed: int = 0
) -> DataFrame:
    """Generate `num_rows` valid transactions, uniformly over the period ending at `batch_at`."""
    batch_timestamp = F.lit(batch_at.isoformat()).cast("timestamp_ntz")
    row_key = F.concat_ws("/", F.lit(seed), batch_timestamp, "id")

    def sample_int(field: str, low: int, high: int) -> Column:
        return low + F.pmod(F.xxhash64(row_key, F.lit(field)), F.lit(high - low + 1))

    def sample_choice(field: str, choices: Sequence[str]) -> Column:
        return F.get(
            F.lit(list(choices)), sample_int(field, 0, len(choices) - 1).cast("int")
        )

    age_seconds = sample_int("date", 0, int(SALES_PERIOD.total_seconds()))
    transactions_df = spark.range(num_rows).withColumns(
        {
            "transaction_id": _format_as_uuid(F.md5(row_key)),
            "date": batch_timestamp - F.make_dt_interval(secs=age_seconds),
            "customer_id": F.format_string(
                "CUST-%d", sample_int("customer", *CUSTOMER_NUMBER_RANGE)
            ),
            "product_sku": F.format_string(
                "SKU-%d", sample_int("product", *PRODUCT_NUMBER_RANGE)
            ),
            "region": sample_choice("region", REGIONS),
            "revenue_usd": sample_int("revenue", *REVENUE_CENTS_RANGE) / 100,
            "units_sold": sample_int("units", *UNITS_RANGE),
            "channel": sample_choice("channel", CHANNELS),
            "rep_id": F.format_string("REP-%d", sample_int("rep", *REP_NUMBER_RANGE)),
            "batch_at": batch_timestamp,
        }
    )
    return conform_table(transactions_df, RAW_TRANSACTIONS)


def inject_anomalies(
    transactions_df: DataFrame, fraction: float = ANOMALY_RATE, seed: int = 0
) -> DataFrame:
    """Corrupt about `fraction` of the rows, applying one of the `ANOMALIES` to each."""
    num_buckets = 2**32
    random_value = (
        F.pmod(F.xxhash64(F.lit(seed), *TRANSACTION_COLUMNS), F.lit(num_buckets))
        / num_buckets
    )
    anomaly_index = F.floor(
        F.try_divide(random_value * len(ANOMALIES), F.lit(fraction))
    )
    corrupted_columns: dict[str, Column] = {}
    for index, (column, value) in enumerate(ANOMALIES):
        fallback = corrupted_columns.get(column, F.col(column))
        corrupted_columns[column] = F.when(
            anomaly_index == index, F.lit(value)
        ).otherwise(fallback)
    return transactions_df.withColumns(corrupted_columns)


def _format_as_uuid(digest: Column) -> Column:
    """Format 32 hex digits as a version 4 UUID."""
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
