"""A monthly revenue summary showing how incoming batches restate previously reported months.

`initialize_summary` captures the baseline from a star schema. `merge_batches` can then be called
with the same star schema and batches in any order, any number of times. It stores one row per
affected sale and restates the summary from those rows instead of re-aggregating the fact table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import sum_or_zero
from salesmart.operators.frames import union_all
from salesmart.operators.merge import filter_matched_rows
from salesmart.operators.scratch import materialize
from salesmart.plans.transactions import (
    FIRST_AND_LAST_COLUMNS,
    get_first_and_last_versions,
)
from salesmart.reports.views import monthly_revenue_by_region
from salesmart.sources.star import Star
from salesmart.sources.tables import REPORTS, Table
from salesmart.sources.warehouse import Warehouse

_SUMMARY_GRAIN = ["year", "month", "region_name"]

MONTHLY_SUMMARY = Table(
    REPORTS,
    "monthly_revenue_summary",
    {
        "year": "int",
        "month": "int",
        "region_name": "string",
        "revenue_before": "double",
        "revenue_after": "double",
        "facts_added": "bigint",
        "facts_corrected": "bigint",
    },
)
MERGED_SALES = Table(REPORTS, "monthly_revenue_merged_sales", FIRST_AND_LAST_COLUMNS)


def initialize_summary(warehouse: Warehouse, star: Star) -> DataFrame:
    """Write the baseline summary from the fact table, clearing any previously merged sales."""
    if warehouse.exists(MERGED_SALES):
        warehouse.replace(MERGED_SALES, MERGED_SALES.empty(warehouse.spark))
    baseline_cols = {
        "revenue_before": F.col("total_revenue"),
        "revenue_after": F.col("total_revenue"),
        "facts_added": F.lit(0),
        "facts_corrected": F.lit(0),
    }
    return warehouse.replace(
        MONTHLY_SUMMARY, monthly_revenue_by_region(star).withColumns(baseline_cols)
    )


def merge_batches(warehouse: Warehouse, star: Star, batches: DataFrame) -> DataFrame:
    """Merge new sales and corrections from `batches`, and return the updated summary."""
    warehouse.recover()
    merged_df = warehouse.replace(
        MERGED_SALES, get_first_and_last_versions(batches, warehouse.read(MERGED_SALES))
    )
    baseline_df = warehouse.read(MONTHLY_SUMMARY).where(F.col("revenue_before") > 0)
    revenue_before = sum_or_zero("revenue_before")
    restated_df = (
        union_all(
            [
                baseline_df.select(*_SUMMARY_GRAIN, "revenue_before"),
                _compute_revenue_contributions(star, merged_df),
            ]
        )
        .groupBy(*_SUMMARY_GRAIN)
        .agg(
            revenue_before.alias("revenue_before"),
            (revenue_before + sum_or_zero("movement")).alias("revenue_after"),
            F.count_if("is_new").alias("facts_added"),
            F.count_if(~F.col("is_new") & (F.col("movement") != 0)).alias(
                "facts_corrected"
            ),
        )
    )
    return warehouse.replace(MONTHLY_SUMMARY, restated_df)


def _compute_revenue_contributions(star: Star, merged_df: DataFrame) -> DataFrame:
    """Return each sale's revenue delta, with the month and region it applies to.

    Existing sales use the month and region of their fact row; new sales use their first version's.
    """
    affected_star = star.with_facts(
        materialize(filter_matched_rows(star.facts, merged_df, "transaction_id"))
    )
    existing_df = affected_star.sales(
        "transaction_id", "revenue_usd", *_SUMMARY_GRAIN, how="left"
    )
    is_new = F.isnull("revenue_usd")
    first_version_cols = [
        F.year("first.date"),
        F.month("first.date"),
        F.col("first.region"),
    ]
    grain_cols = [
        F.when(is_new, first_version_col).otherwise(F.col(name)).alias(name)
        for name, first_version_col in zip(_SUMMARY_GRAIN, first_version_cols)
    ]
    revenue_delta = F.col("last.revenue_usd") - F.coalesce("revenue_usd", F.lit(0.0))
    return (
        merged_df.join(existing_df, "transaction_id", "left")
        .select(*grain_cols, is_new.alias("is_new"), revenue_delta.alias("movement"))
        .dropna(subset=_SUMMARY_GRAIN)
    )
