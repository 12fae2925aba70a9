"""Entry points for running reports against a warehouse or a folder of tables.

Keyword defaults are the standard report parameters for the fiscal year ending on `YEAR_END`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.reports import (
    deliveries,
    insights,
    markets,
    operations,
    sharing,
    sketches,
)
from salesmart.sources import tables
from salesmart.sources.indicators import flatten_indicator
from salesmart.sources.star import Star
from salesmart.sources.warehouse import Warehouse

YEAR_START = date(2024, 7, 1)
YEAR_END = date(2025, 6, 30)


def _read(spark: SparkSession, folder: str, table: tables.Table) -> DataFrame:
    return Warehouse.open(spark, folder).read(table)


def publish_datamart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema and views to a new warehouse, then list them from a new session."""
    warehouse = Warehouse.open(spark, folder).branch()
    reader_session = spark.newSession()
    sharing.publish_mart(warehouse)
    sharing.attach_mart(reader_session, warehouse.root)
    return warehouse.replace(sharing.INVENTORY, sharing.build_inventory(reader_session))


def revenue_growth_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Return growth opportunities, each with a description, dollar value and suggested action."""
    return insights.revenue_growth_insights(Star.open(spark, folder))


def price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily return, moving average and running maximum of the staged prices."""
    return markets.price_trends(_read(spark, folder, tables.DAILY_PRICES))


def revenue_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate each region's daily revenue with each symbol's last known closing price."""
    prices = _read(spark, folder, tables.DAILY_PRICES)
    return markets.revenue_price_correlation(Star.open(spark, folder), prices)


def revenue_vs_gdp_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each region's annual revenue growth with its country's GDP growth."""
    indicators = flatten_indicator(_read(spark, folder, tables.INDICATOR_PAYLOADS))
    return markets.revenue_vs_gdp_growth(Star.open(spark, folder), indicators)


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return IDs duplicated within a batch, flagging those with conflicting valid versions."""
    return deliveries.duplicate_id_report(_read(spark, folder, tables.RAW_TRANSACTIONS))


def rejections_by_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected rows per channel and sales rep, broken down by rejection reason."""
    return deliveries.rejections_by_origin(
        _read(spark, folder, tables.RAW_TRANSACTIONS)
    )


def lookalike_members(spark: SparkSession, folder: str) -> DataFrame:
    """Find new customers, SKUs and regions that are near-duplicates of existing members."""
    batches = _read(spark, folder, tables.RAW_TRANSACTIONS)
    return deliveries.find_near_duplicate_members(Star.open(spark, folder), batches)


def restated_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored closing prices that are revised by the landed price payloads."""
    return deliveries.restated_prices(
        _read(spark, folder, tables.DAILY_PRICES),
        _read(spark, folder, tables.PRICE_PAYLOADS),
    )


def unusable_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return price and indicator payloads rejected by ingestion, each with the reason."""
    return deliveries.unusable_payloads(
        _read(spark, folder, tables.PRICE_PAYLOADS),
        _read(spark, folder, tables.INDICATOR_PAYLOADS),
    )


def quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each check's daily failure rate, flagging days well above the prior week's rate."""
    return operations.quality_trend(_read(spark, folder, tables.VALIDATION_LOG))


def ingestion_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily runs, failures, volume and freshness per source."""
    return operations.ingestion_health(_read(spark, folder, tables.INGESTION_LOG))


def mart_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report referential integrity per dimension, and the revenue excluded by unmatched keys."""
    return operations.mart_integrity_report(Star.open(spark, folder))


def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trailing 30-day active customers for each region and sale date."""
    return sketches.approx_active_customers(Star.open(spark, folder))


def approx_revenue_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per region and channel."""
    return sketches.approx_revenue_percentiles(Star.open(spark, folder))


def approx_staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per batch and column."""
    return sketches.approx_staging_profile(
        _read(spark, folder, tables.RAW_TRANSACTIONS)
    )


def approx_dominant_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent customers, products and reps in the raw transactions."""
    return sketches.approx_dominant_keys(_read(spark, folder, tables.RAW_TRANSACTIONS))
