"""Test that the approximate reports stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from salesmart.plain_sql import statement
from salesmart.reports import queries
from salesmart.sources.tables import RAW_TRANSACTIONS
from tests.support import read_table, collect_sorted_rows, run_sql


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.approx_active_customers, "exact_active_customers"),
        (queries.approx_staging_profile, "exact_staging_profile"),
    ],
)
def test_distinct_counts_are_within_five_percent(spark, folder, query, definition):
    exact_counts = {
        row[:-1]: row[-1] for row in run_sql(folder, statement(definition))[1]
    }
    approx_counts = {
        row[:-1]: row[-1] for row in collect_sorted_rows(query(spark, folder))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05)


def test_percentiles_are_observed_values_within_rank_error_bound(spark, folder):
    _, groups = run_sql(
        folder,
        """SELECT region_name, channel, list(revenue_usd ORDER BY revenue_usd)
           FROM fact_transactions JOIN dim_region USING (region_key) GROUP BY ALL""",
    )
    percentiles_df = queries.approx_revenue_percentiles(spark, folder)
    estimates = {row[:2]: row[2:] for row in collect_sorted_rows(percentiles_df)}
    assert len(estimates) == len(groups)
    for region, channel, values in groups:
        count, *percentiles = estimates[region, channel]
        assert count == len(values)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_all_dominant_keys_are_found_with_counts_within_error_bound(spark, folder):
    rows = read_table(folder, RAW_TRANSACTIONS)
    key_columns = ("customer_id", "product_sku", "rep_id")
    exact_counts = Counter(
        (column, row[column])
        for row in rows
        for column in key_columns
        if row[column] is not None
    )
    approx_counts = {
        row[:2]: row[2]
        for row in collect_sorted_rows(queries.approx_dominant_keys(spark, folder))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.008 * len(rows)
        assert abs(estimate - exact_counts[key]) <= 0.002 * len(rows)
