"""Connected components by alternating star contractions (Kiveris et al., SoCC 2014).

The iteration count grows with the logarithm of a component's size rather than with its diameter,
and the number of edges never grows. Neighbourhoods are reduced with `min` and never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.frames import explode_structs, make_struct
from salesmart.operators.lookup import join_lookups
from salesmart.operators.scratch import Scratch


def connected_components(graph_df: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `graph_df` is an edge list with two non-null columns of the same sortable type.
    """
    src_col, dst_col = graph_df.columns
    scratch = Scratch(graph_df.sparkSession)
    edges_df = scratch.table(
        graph_df.where(F.col(src_col) != F.col(dst_col)).select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
    )
    while not _is_star_forest(edges_df):
        previous_df = edges_df
        large_star_df = scratch.table(_large_star(edges_df))
        edges_df = scratch.table(_small_star(large_star_df))
        scratch.release(previous_df, large_star_df)
    return edges_df.toDF("node", "root")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    relinked_df = join_lookups(edges_df, {"low": min_neighbours_df}).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )
    return relinked_df.distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_lookups(edges_df, {"high": _min_neighbours(edges_df)}, "inner")
    return joined_df.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf whose only edge is to a smaller node."""
    endpoints = explode_structs(
        make_struct(node=F.col(side), is_high=F.lit(side == "high"))
        for side in ("high", "low")
    )
    by_node = edges_df.select(endpoints).groupBy("node")
    status_df = by_node.agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("unsettled")
    )
    return status_df.where("unsettled").isEmpty()
