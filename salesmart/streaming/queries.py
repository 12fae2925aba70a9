"""Query entry points that run the streaming jobs on a directory of tables.

Each query streams the available data into a new warehouse under `spark.checkpoint.dir`, then stops
and returns its output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmart.sources import tables
from salesmart.sources.star import Star
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming import (
    load,
    outages,
    prices,
    quality,
    records,
    redeliveries,
    revenue,
)
from salesmart.streaming.runner import read_stream


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    table: tables.Table,
    job: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    source_warehouse = Warehouse.open(spark, folder)
    warehouse = source_warehouse.branch()
    job(warehouse, read_stream(source_warehouse, table)).awaitTermination()
    return warehouse


def stream_ingest_records(spark: SparkSession, folder: str) -> DataFrame:
    """Route JSON records to staging or quarantine, and count them per hour and outcome."""
    warehouse = _run_stream_to_completion(
        spark, folder, tables.TRANSACTION_RECORDS, records.ingest_records
    )
    return records.hourly_outcomes(warehouse)


def stream_quality_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live data quality score for each batch."""
    warehouse = _run_stream_to_completion(
        spark, folder, tables.RAW_TRANSACTIONS, quality.track_quality
    )
    return warehouse.read(quality.QUALITY_SCORES)


def stream_load_datamart(spark: SparkSession, folder: str) -> DataFrame:
    """Load incoming batches into the star schema and return its facts with natural keys."""
    warehouse = _run_stream_to_completion(
        spark, folder, tables.RAW_TRANSACTIONS, load.load_continuously
    )
    return Star(warehouse.read).named_facts()


def stream_drop_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered transactions and return one row per valid version."""
    warehouse = _run_stream_to_completion(
        spark, folder, tables.RAW_TRANSACTIONS, redeliveries.drop_redeliveries
    )
    return redeliveries.transaction_versions(warehouse)


def stream_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return live daily revenue per region, with corrections replacing earlier amounts."""
    warehouse = _run_stream_to_completion(
        spark, folder, tables.RAW_TRANSACTIONS, revenue.track_revenue
    )
    return revenue.daily_revenue(warehouse)


def stream_latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest quote for each symbol."""
    warehouse = _run_stream_to_completion(
        spark, folder, tables.PRICE_PAYLOADS, prices.track_prices
    )
    return warehouse.read(prices.LIVE_QUOTES)


def stream_ingestion_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Return every gap of more than 24 hours between a source's successful loads."""
    warehouse = _run_stream_to_completion(
        spark, folder, tables.INGESTION_LOG, outages.track_outages
    )
    return warehouse.read(outages.OUTAGES)
