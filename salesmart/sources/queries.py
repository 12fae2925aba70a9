"""Query entry points that run the feed readers on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.sources import indicators, prices, synthetic
from salesmart.sources.tables import (
    INDICATOR_PAYLOADS,
    PRICE_PAYLOADS,
    RAW_TRANSACTIONS,
)
from salesmart.sources.warehouse import Warehouse


def flatten_daily_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed daily prices from all valid price feed payloads."""
    return prices.flatten_daily_prices(
        Warehouse.open(spark, folder).read(PRICE_PAYLOADS)
    )


def flatten_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed growth figures from all valid GDP feed payloads."""
    payloads_df = Warehouse.open(spark, folder).read(INDICATOR_PAYLOADS)
    return indicators.flatten_indicator(payloads_df).drop("fetched_at")


def inject_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw transactions with anomalies in about 25% of rows, to test the quality checks."""
    return synthetic.inject_anomalies(
        Warehouse.open(spark, folder).read(RAW_TRANSACTIONS)
    )
