"""Impute revenue for sales where it is missing or implausible.

Unit price is modelled as the product's median price times a channel factor and a rep factor. It is
fitted on raw rows, so each step is robust to misplaced decimal points and incorrect unit counts.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.rules import sound_revenue
from salesmart.operators.lookup import join_lookups
from salesmart.operators.median import low_cardinality_median
from salesmart.operators.scratch import materialize
from salesmart.plans.transactions import get_latest_batch_time

# Log prices are binned in steps of 0.2% to bound the number of distinct prices per product.
PRICE_STEP = 0.002
# Prices over twice or under half the product's median are treated as data entry errors.
OUTLIER_LOG_THRESHOLD = math.log(2)
# Smoothing prior: each channel or rep gets this many pseudo-observations with zero markup.
PRIOR_SALES = 2


def estimate_missing_revenue(batches: DataFrame) -> DataFrame:
    """Estimate revenue for the latest batch's sales with positive units, using earlier batches.

    Rows with valid revenue are also estimated, so the accuracy of the estimates can be evaluated.
    """
    sales = batches.where(F.col("units_sold") > 0)
    is_latest = F.col("batch_at") == get_latest_batch_time(batches)
    history = sales.where(~is_latest & sound_revenue()).select(
        "product_sku",
        "channel",
        "rep_id",
        (F.log("revenue_usd") - F.log("units_sold")).alias("log_price"),
    )
    binned = history.withColumn(
        "log_price", F.rint(F.col("log_price") / PRICE_STEP) * PRICE_STEP
    )
    medians = materialize(low_cardinality_median(binned, "product_sku", "log_price"))
    channels, reps = _estimate_markups(history, medians)

    latest = sales.where(is_latest).withColumn(
        "sound_revenue", F.when(sound_revenue(), F.col("revenue_usd"))
    )
    baseline = F.coalesce("median", medians.agg(F.avg("median")).scalar())
    estimate = F.col("units_sold") * F.exp(
        baseline + F.col("channel_markup") + F.col("rep_markup")
    )
    return (
        join_lookups(
            latest, {"product_sku": medians, "channel": channels, "rep_id": reps}
        )
        .fillna(0.0, ["channel_markup", "rep_markup"])
        .withColumn("estimated_revenue", estimate)
        .select(
            "transaction_id",
            "product_sku",
            "units_sold",
            "sound_revenue",
            "estimated_revenue",
        )
    )


def _estimate_markups(
    history: DataFrame, medians: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Estimate the mean log markup over product medians per channel, then per rep on the residual."""
    log_markup = F.col("log_price") - F.col("median")
    channel_rep_stats = materialize(
        join_lookups(history, {"product_sku": medians}, "inner")
        .where(F.abs(log_markup) < OUTLIER_LOG_THRESHOLD)
        .groupBy("channel", "rep_id")
        .agg(F.count("*").alias("sales"), F.sum(log_markup).alias("gap"))
    )
    smoothed_count = F.sum("sales") + PRIOR_SALES
    channels = channel_rep_stats.groupBy("channel").agg(
        (F.sum("gap") / smoothed_count).alias("channel_markup")
    )
    residual = F.col("gap") - F.col("sales") * F.coalesce("channel_markup", F.lit(0.0))
    reps = (
        join_lookups(channel_rep_stats, {"channel": channels})
        .groupBy("rep_id")
        .agg((F.sum(residual) / smoothed_count).alias("rep_markup"))
    )
    return channels, reps
