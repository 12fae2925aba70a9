"""Tests for filtering, ordering and the reports that have no plain SQL definition."""

from datetime import date, timedelta

import pytest

from salesmart import Warehouse
from salesmart.plain_sql import statement
from salesmart.reports import markets, queries
from salesmart.reports.insights import revenue_growth_insights
from salesmart.sources.tables import DAILY_PRICES
from tests.support import assert_matches_sql, collect_sorted_rows, settings


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("slices", ["5", "60"])
def test_price_trends_match_sql_when_symbol_spans_partitions(spark, awkward, slices):
    prices_df = Warehouse.open(spark, awkward).read(DAILY_PRICES)
    with settings(spark, {"spark.sql.shuffle.partitions": slices}):
        assert_matches_sql(markets.price_trends(prices_df), awkward, "price_trends")


def make_constant_weekly_sales():
    """Return 65 identical weeks of sales, with 90 customers in three regions buying once a week."""
    return [
        {
            "date": date(2025, 6, 29) - timedelta(weeks=weeks_ago),
            "customer_id": f"CUST-{customer}",
            "product_sku": f"SKU-{customer}",
            "region": ["EMEA", "APAC", "LATAM"][customer % 3],
            "channel": ["Online", "Retail"][customer % 2],
        }
        for weeks_ago in range(65)
        for customer in range(90)
    ]


def test_constant_sales_produce_no_insights(star_of):
    assert revenue_growth_insights(star_of(*make_constant_weekly_sales())).isEmpty()


def test_injected_opportunities_are_detected_quantified_and_ranked(star_of):
    sales = []
    for row in make_constant_weekly_sales():
        is_recent = row["date"] > date(2025, 3, 30)
        lapsed_customer_sale = row | {
            "customer_id": f"{row['customer_id']}b",
            "product_sku": "bulk",
        }
        if not is_recent and row["region"] == "APAC":
            sales.append(lapsed_customer_sale | {"channel": "Partner"})
        if row["date"] == date(2025, 6, 29) and row["product_sku"] == "SKU-1":
            row["units_sold"] = 12
        if is_recent and row["channel"] == "Online":
            row["revenue_usd"] = 125.0
        sales.append(row)

    insights = revenue_growth_insights(star_of(*sales)).collect()
    insights_by_key = {(row.kind, row.subject): row for row in insights}
    assert (
        insights_by_key["lapsed_customers", "Partner"].opportunity_usd == 30 * 13 * 100
    )
    assert (
        insights_by_key["rising_customer_value", "Online"].opportunity_usd
        == 45 * 13 * 25
    )
    assert "25% more" in insights_by_key["rising_customer_value", "Online"].finding
    assert "500% more units" in insights_by_key["demand_spike", "SKU-1"].finding
    assert (
        "-44% on the year, against +13%"
        in insights_by_key["lagging_region", "APAC"].finding
    )
    assert (
        "Partner in EMEA"
        in insights_by_key["channel_gap", "EMEA / Partner"].suggested_action
    )
    assert sum(row.kind != "channel_gap" for row in insights) == 4

    assert [row.rank for row in insights] == list(range(1, len(insights) + 1))
    opportunity_amounts = [row.opportunity_usd for row in insights]
    assert opportunity_amounts == sorted(opportunity_amounts, reverse=True)
    assert not any(row.is_tentative for row in insights)


def test_insights_are_not_capped_per_kind_and_include_rare_channels(star_of):
    sales = make_constant_weekly_sales()
    for i in range(6):
        lapsed_customer = {
            "customer_id": f"quiet-{i}",
            "channel": f"Fair {i}",
            "region": "EMEA",
        }
        sales += [
            lapsed_customer | {"date": date(2025, 1, 5), "revenue_usd": 10_000.0 + i}
        ] * 30
    insights = revenue_growth_insights(star_of(*sales)).collect()
    assert [row[:3] for row in insights if row.kind == "lapsed_customers"] == [
        (rank, "lapsed_customers", f"Fair {6 - rank}") for rank in range(1, 7)
    ]
    assert "APAC / Fair 0" in {row.subject for row in insights}


def test_statistically_insignificant_gap_is_marked_tentative(star_of):
    sales = make_constant_weekly_sales()
    dropped_sales = [row for row in sales if row["region"] == "APAC"][:45]
    insights_df = revenue_growth_insights(
        star_of(*(row for row in sales if row not in dropped_sales))
    )
    assert collect_sorted_rows(
        insights_df.select("kind", "subject", "opportunity_usd", "is_tentative")
    ) == [("lagging_region", "APAC", 4_500.0, True)]


def test_insights_handle_edge_case_and_empty_marts(spark, awkward, empty):
    insights = queries.revenue_growth_insights(spark, awkward).collect()
    assert insights and all(None not in row for row in insights)
    assert queries.revenue_growth_insights(spark, empty).isEmpty()
