"""Exact medians of groups that may be far too large for one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.lookup import join_lookups
from salesmart.operators.scratch import materialize

# The quantile sketch has a relative rank error of at most 1 / ACCURACY.
ACCURACY = 10_000


def exact_median(
    df: DataFrame, key: str, value_col: str, accuracy: int = ACCURACY
) -> DataFrame:
    """Compute the `median` of a non-null `value_col` per key, averaging the middle two for even counts.

    A quantile sketch first bounds the median. Clamping all values to those bounds preserves the
    median but cuts the distinct values to about 4 / `accuracy` of the rows. These are counted
    before the shuffle, and the median is derived from the cumulative count.
    """
    values_df = df.select(key, value_col)
    margin = 2 / accuracy
    bounds_df = values_df.groupBy(key).agg(
        F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        )
    )
    clamped = F.least(F.greatest(value_col, F.get("bracket", 0)), F.get("bracket", 1))
    joined_df = join_lookups(values_df, {key: materialize(bounds_df)}, "inner")
    return low_cardinality_median(
        joined_df.withColumn(value_col, clamped), key, value_col
    )


def low_cardinality_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the `median` per key. Scales to any row count if each key has few distinct values."""
    counts_df = df.groupBy(key, value_col).count()
    window = Window.partitionBy(key)
    cumulative_df = counts_df.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy(value_col)),
            "total": F.sum("count").over(window),
        }
    )
    lower = F.min(F.when(2 * F.col("so_far") >= F.col("total"), F.col(value_col)))
    upper = F.min(F.when(2 * F.col("so_far") > F.col("total"), F.col(value_col)))
    return cumulative_df.groupBy(key).agg(((lower + upper) / 2).alias("median"))
