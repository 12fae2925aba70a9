"""Ranks and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.scratch import reliable_checkpoint

RANGE_ID_COLUMN = "_slice"


def assign_range_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Split `df` into roughly equal range partitions and add their IDs as `RANGE_ID_COLUMN`.

    Range boundaries are sampled, so checkpoint the result if it is read more than once.
    """
    return df.repartitionByRange(*order_by).withColumn(
        RANGE_ID_COLUMN, F.spark_partition_id()
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total, including the current row, for each named expression in `amounts`.

    `order_by` must have no ties, and amounts must be non-null and non-negative. A constant 1 gives
    row numbers. Each partition is summed separately, then offset by the total of preceding ones.
    """
    window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.sum(amount).over(window) for name, amount in amounts.items()
    }
    totals_df = reliable_checkpoint(
        assign_range_ids(df, order_by).withColumns(running_sums)
    )

    # Collects only one row per shuffle partition, regardless of table size.
    range_rows = sorted(totals_df.groupBy(RANGE_ID_COLUMN).max(*amounts).collect())
    if len(range_rows) > 1:
        range_ids, *totals = zip(*range_rows)
        for name, range_totals in zip(amounts, totals):
            totals_by_range = dict(zip(range_ids, range_totals))
            offsets = accumulate(
                (totals_by_range.get(i, 0) for i in range(range_ids[-1])), initial=0
            )
            totals_df = totals_df.withColumn(
                name, F.col(name) + F.get(F.lit(list(offsets)), RANGE_ID_COLUMN)
            )
    return totals_df.drop(RANGE_ID_COLUMN)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies a row number limit before the shuffle, so the final task for a skewed
    group receives at most `limit` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)
