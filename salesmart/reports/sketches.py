"""Approximate reports. Each scans once and shuffles fixed-size sketches instead of raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.rules import revenue
from salesmart.operators.frames import explode_structs, make_struct
from salesmart.sources.star import Star
from salesmart.sources.tables import TRANSACTION_COLUMNS

# 2^14 HyperLogLog registers: a standard error of 0.8%, and near-exact counts below a thousand.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# This many counters keep the count error for a frequent item below 0.04% of the total row count.
MAX_TRACKED_VALUES = 10_000


def approx_active_customers(star: Star, window_days: int = 30) -> DataFrame:
    """Count orders and estimate distinct customers per region over a trailing window.

    Each window spans `window_days` days and ends on a date with sales.
    """
    daily_sketches = (
        star.sales("region_name", "date", "customer_key")
        .groupBy("region_name", "date")
        .agg(
            F.count("*").alias("orders"),
            _build_hll_sketch(F.col("customer_key")).alias("sketch"),
        )
    )
    window = (
        Window.partitionBy("region_name")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.select(
        "region_name",
        "date",
        F.sum("orders").over(window).alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "active_customers"
        ),
    )


def approx_revenue_percentiles(
    star: Star, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per region and channel, without interpolation."""
    quantiles = F.percentile_approx(
        "revenue_usd", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        star.sales("region_name", "channel", "revenue_usd")
        .groupBy("region_name", "channel")
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def approx_staging_profile(batches: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts per batch and column."""
    profiles = explode_structs(
        make_struct(
            column_name=F.lit(name),
            records=F.count("*"),
            null_count=F.count_if(F.isnull(name)),
            distinct_values=F.hll_sketch_estimate(_build_hll_sketch(F.col(name))),
        )
        for name in TRANSACTION_COLUMNS
    )
    return (
        batches.withColumn("revenue_usd", revenue()).groupBy("batch_at").agg(profiles)
    )


def approx_dominant_keys(
    batches: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_sku", "rep_id"),
    min_support: float = 0.01,
) -> DataFrame:
    """Find heavy hitters: values that occur in at least a `min_support` fraction of rows.

    The result may include false positives just below the threshold.
    """
    relaxed_support = 0.9 * min_support
    top_k = F.lit(math.ceil(2 / min_support))
    frequent_items = explode_structs(
        make_struct(
            column_name=F.lit(name),
            records=F.count("*"),
            top=F.call_function(
                "approx_top_k", F.col(name), top_k, F.lit(MAX_TRACKED_VALUES)
            ),
        )
        for name in columns
    )
    return (
        batches.agg(frequent_items)
        .select("column_name", "records", F.inline("top"))
        .where(
            F.isnotnull("item") & (F.col("count") >= relaxed_support * F.col("records"))
        )
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("estimated_rows"),
        )
    )


def _build_hll_sketch(column: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch supports few types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), HLL_PRECISION
    )
