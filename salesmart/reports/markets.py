"""Reports on the price and economic indicator feeds, including comparisons with mart revenue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.numbers import is_finite, percent_change
from salesmart.operators.frames import union_all
from salesmart.operators.lookup import join_lookups
from salesmart.operators.ordering import (
    RANGE_ID_COLUMN,
    assign_range_ids,
    top_per_group,
)
from salesmart.operators.scratch import materialize, reliable_checkpoint
from salesmart.reports.regions import daily_revenue
from salesmart.sources.star import Star

MOVING_AVERAGE_ROWS = 20


def filter_valid_quotes(prices: DataFrame) -> DataFrame:
    """Return quotes with a positive, finite closing price."""
    close = F.col("close")
    return prices.where((close > 0) & is_finite(close)).select(
        "symbol", "date", "close"
    )


def price_trends(prices: DataFrame) -> DataFrame:
    """Compute each quote's return since the previous quote, moving average and running maximum.

    Quotes are range-partitioned so that a long series is spread over several tasks.
    """
    quotes = filter_valid_quotes(prices).withColumn("high_mark", F.col("close"))
    partitioned = reliable_checkpoint(assign_range_ids(quotes, ["symbol", "date"]))
    with_lookback = union_all(
        [partitioned.withColumn("is_own", F.lit(True)), _get_lookback_rows(partitioned)]
    )
    trends = _add_trend_columns(with_lookback).where("is_own")
    return trends.select(
        "symbol", "date", "close", "return_pct", "average_20", "peak_close"
    )


def _add_trend_columns(quotes: DataFrame) -> DataFrame:
    window = Window.partitionBy("symbol", RANGE_ID_COLUMN).orderBy("date")
    moving_avg = F.avg("close").over(window.rowsBetween(1 - MOVING_AVERAGE_ROWS, 0))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return quotes.withColumns(
        {
            "return_pct": percent_change(F.col("close"), F.lag("close").over(window)),
            "average_20": F.when(
                F.row_number().over(window) >= MOVING_AVERAGE_ROWS, moving_avg
            ),
            "peak_close": F.max("high_mark").over(cumulative_window),
        }
    )


def _get_lookback_rows(partitioned: DataFrame) -> DataFrame:
    """Return the quotes just before each range partition of a symbol, with the prior peak close."""
    partition_keys = ["symbol", RANGE_ID_COLUMN]
    lookback = MOVING_AVERAGE_ROWS - 1
    partition_peaks = partitioned.groupBy(*partition_keys).agg(
        F.max("close").alias("peak")
    )
    partition_tails = (
        top_per_group(
            partitioned, partition_keys, [F.desc("date")], lookback, "from_end"
        )
        .groupBy(*partition_keys)
        .agg(F.collect_list(F.struct("date", "close")).alias("tail"))
    )
    # Partitions are non-empty, so the last `lookback` of them contain the last `lookback` quotes.
    window = Window.partitionBy("symbol").orderBy(RANGE_ID_COLUMN)
    prior_quotes = F.flatten(
        F.collect_list("tail").over(window.rowsBetween(-lookback, -1))
    )
    prior_peak = F.max("peak").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        partition_tails.join(partition_peaks, partition_keys)
        .select(
            *partition_keys,
            prior_peak.alias("high_mark"),
            F.sort_array(prior_quotes, asc=False).alias("earlier")
        )
        .select(*partition_keys, "high_mark", F.inline(F.slice("earlier", 1, lookback)))
    )


def revenue_price_correlation(
    star: Star, prices: DataFrame, min_days: int = 10
) -> DataFrame:
    """Correlate each region's daily revenue with each symbol's last known closing price.

    Prices are forward-filled up to the next quote, which turns the as-of join into an equi-join
    on date. The correlation is null if either series is constant.
    """
    next_quote_date = F.lead("day").over(Window.partitionBy("symbol").orderBy("day"))
    daily_closes = (
        filter_valid_quotes(prices)
        .groupBy("symbol", F.to_date("date").alias("day"))
        .agg(F.max_by("close", "date").alias("close"))
        .withColumn("until", F.coalesce(F.date_sub(next_quote_date, 1), "day"))
        .select("symbol", "close", F.explode(F.sequence("day", "until")).alias("date"))
    )

    def has_variation(column: str, rel_tol: float) -> Column:
        return F.max(column) - F.min(column) > rel_tol * F.max(column)

    stddev_product = F.stddev_pop("revenue") * F.stddev_pop("close")
    pearson = F.try_divide(F.covar_pop("revenue", "close"), stddev_product)
    # Allow for floating-point error: equal daily totals can differ slightly with summation order.
    both_vary = has_variation("revenue", rel_tol=1e-13) & has_variation(
        "close", rel_tol=0.0
    )
    return (
        join_lookups(daily_closes, {"date": materialize(daily_revenue(star))}, "inner")
        .groupBy("symbol", "region_name")
        .agg(
            F.count("*").alias("paired_days"),
            F.when(both_vary, pearson).alias("correlation"),
        )
        .where(F.col("paired_days") >= min_days)
    )


def revenue_vs_gdp_growth(star: Star, indicators: DataFrame) -> DataFrame:
    """Compare each region's annual revenue growth with its country's latest GDP growth figure.

    `indicators` holds flattened GDP growth payloads, in which later fetches supersede earlier ones.
    """
    latest_gdp = (
        indicators.where(F.col("country_code") != "")
        .groupBy(F.col("country_code").alias("country"), F.year("date").alias("year"))
        .agg(F.max(F.struct("fetched_at", "payload_id", "gdp_growth")).alias("latest"))
    )
    prior_year_window = (
        Window.partitionBy("region_name").orderBy("year").rangeBetween(-1, -1)
    )
    revenue_growth = percent_change(
        F.col("revenue"), F.sum("revenue").over(prior_year_window)
    )
    return (
        star.sales("region_name", "country", "year", "revenue_usd")
        .groupBy("region_name", "country", "year")
        .agg(F.sum("revenue_usd").alias("revenue"))
        .withColumn("revenue_growth", revenue_growth)
        .join(latest_gdp, ["country", "year"], "left")
        .select(
            "region_name",
            "year",
            "country",
            "revenue",
            "revenue_growth",
            "latest.gdp_growth",
        )
    )
