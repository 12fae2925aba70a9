"""Query entry points that run the models on a warehouse or a folder of tables.

The default cutoffs leave a holdout period ending 2025-06-30, to compare predictions with actuals.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.models import (
    families,
    forecast,
    missing_revenue,
    price_index,
    recommendations,
)
from salesmart.sources.star import Star
from salesmart.sources.tables import RAW_TRANSACTIONS
from salesmart.sources.warehouse import Warehouse


def product_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group products into families by their shared buyers."""
    return families.build_product_families(Star.open(spark, folder))


def rep_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sales rep's price index, controlling for product mix."""
    return price_index.rep_price_index(Star.open(spark, folder).facts)


def forecast_regional_revenue(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 6, 2)
) -> DataFrame:
    """Return forecast and actual daily revenue per region for the four weeks after the cutoff."""
    return forecast.forecast_regional_revenue(Star.open(spark, folder), cutoff)


def estimate_missing_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate revenue for the latest batch's sales using prices from earlier batches."""
    batches = Warehouse.open(spark, folder).read(RAW_TRANSACTIONS)
    return missing_revenue.estimate_missing_revenue(batches)


def recommend_products(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 12, 31)
) -> DataFrame:
    """Recommend five up-sell products per customer as of the cutoff, and flag those bought later."""
    return recommendations.recommend_products(Star.open(spark, folder), cutoff)
