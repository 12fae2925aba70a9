"""Schema definitions for the landing, staging and data mart tables.

Job-specific tables, such as quarantine or summary tables, are defined alongside their job.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

LANDING = "landing"
STAGING = "staging"
MART = "datamart"
REPORTS = "reports"


class Partition(NamedTuple):
    """A low-cardinality SQL `expression` that partitions rows into `<name>=<value>` directories."""

    name: str
    expression: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table's location, schema and file layout.

    `cluster_by` sorts the rows in each file of a partition so that filters can skip row groups.
    """

    area: str
    name: str
    columns: dict[str, str]
    partition: Partition | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins."""
        nulls_df = spark.range(0).selectExpr(
            *(f"NULL AS `{name}`" for name in self.columns)
        )
        return conform_table(nulls_df, self).limit(0)


def conform_table(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in table.columns.items()
        )
    )


TRANSACTION_COLUMNS = {
    "transaction_id": "string",
    "date": "timestamp_ntz",
    "customer_id": "string",
    "product_sku": "string",
    "region": "string",
    "revenue_usd": "double",
    "units_sold": "int",
    "channel": "string",
    "rep_id": "string",
}

RAW_TRANSACTIONS = Table(
    LANDING, "raw_transactions", {**TRANSACTION_COLUMNS, "batch_at": "timestamp_ntz"}
)
TRANSACTION_RECORDS = Table(
    LANDING,
    "transaction_records",
    {"record_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
)
PRICE_PAYLOADS = Table(
    LANDING,
    "price_payloads",
    {
        "payload_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "symbol": "string",
        "body": "string",
    },
)
INDICATOR_PAYLOADS = Table(
    LANDING,
    "indicator_payloads",
    {"payload_id": "bigint", "fetched_at": "timestamp_ntz", "body": "string"},
)

# Received holds all ingested batches so validation and loading can catch up; staged, the latest.
RECEIVED_TRANSACTIONS = Table(
    STAGING,
    "received_transactions",
    RAW_TRANSACTIONS.columns,
    Partition("batch", "translate(CAST(batch_at AS string), ' -:', 'T')"),
)
STAGED_TRANSACTIONS = Table(STAGING, "staged_transactions", RAW_TRANSACTIONS.columns)
DAILY_PRICES = Table(
    STAGING,
    "api_financial_data",
    {
        "symbol": "string",
        "date": "timestamp_ntz",
        "open": "double",
        "high": "double",
        "low": "double",
        "close": "double",
        "volume": "bigint",
    },
    Partition("symbol_bucket", "pmod(xxhash64(symbol), 16)"),
    cluster_by=("symbol",),
)
GDP_GROWTH = Table(
    STAGING,
    "api_economic_data",
    {"country_code": "string", "date": "timestamp_ntz", "gdp_growth": "double"},
)
INGESTION_LOG = Table(
    STAGING,
    "ingestion_log",
    {
        "run_timestamp": "timestamp_ntz",
        "source": "string",
        "records_loaded": "bigint",
        "status": "string",
    },
)
VALIDATION_LOG = Table(
    STAGING,
    "validation_log",
    {
        "run_id": "string",
        "check_name": "string",
        "records_checked": "bigint",
        "records_failed": "bigint",
        "failure_rate": "double",
        "run_at": "timestamp_ntz",
    },
)

DIM_REGION = Table(
    MART,
    "dim_region",
    {
        "region_key": "bigint",
        "region_name": "string",
        "country": "string",
        "territory": "string",
    },
)
DIM_PRODUCT = Table(
    MART,
    "dim_product",
    {
        "product_key": "bigint",
        "product_sku": "string",
        "category": "string",
        "subcategory": "string",
        "unit_cost": "double",
    },
)
DIM_CUSTOMER = Table(
    MART,
    "dim_customer",
    {
        "customer_key": "bigint",
        "customer_id": "string",
        "segment": "string",
        "region": "string",
        "acquisition_channel": "string",
    },
)
DIM_DATE = Table(
    MART,
    "dim_date",
    {
        "date_key": "bigint",
        "date": "date",
        "month": "int",
        "quarter": "int",
        "year": "int",
        "day_of_week": "int",
    },
)
FACTS = Table(
    MART,
    "fact_transactions",
    {
        "transaction_id": "string",
        "date_key": "bigint",
        "customer_key": "bigint",
        "product_key": "bigint",
        "region_key": "bigint",
        "revenue_usd": "double",
        "units_sold": "int",
        "channel": "string",
        "rep_id": "string",
    },
    Partition("month_key", "date_key div 100"),
    cluster_by=("date_key",),
)
AUDIT_LOG = Table(
    MART,
    "audit_log",
    {
        "run_id": "string",
        "step_name": "string",
        "user_name": "string",
        "rows_affected": "bigint",
        "status": "string",
        "logged_at": "timestamp_ntz",
    },
)

STAR_TABLES = (DIM_REGION, DIM_PRODUCT, DIM_CUSTOMER, DIM_DATE, FACTS)
LOG_TABLES = (INGESTION_LOG, VALIDATION_LOG, AUDIT_LOG)
STORED_TABLES = (
    STAGED_TRANSACTIONS,
    DAILY_PRICES,
    GDP_GROWTH,
    *STAR_TABLES,
    *LOG_TABLES,
)

# Ingestion log `source` values, and the `status` of a successful load.
TRANSACTIONS_SOURCE = "Transactions"
PRICES_SOURCE = "Prices"
INDICATORS_SOURCE = "Indicators"
SUCCESS = "Success"
