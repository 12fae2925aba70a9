"""Test reports against hand-calculated results, with a row on either side of each boundary."""

from datetime import date, datetime, timedelta

import pytest
from salesmart.plans.changes import load_reconciliation
from salesmart.reports import (
    deliveries,
    markets,
    operations,
)
from salesmart.sources import tables
from salesmart.sources.indicators import flatten_indicator
from tests.support import (
    MONDAY,
    TUESDAY,
    assert_same_rows,
    make_growth_body,
    make_price_body,
    collect_sorted_rows,
    sale,
)

NEW_YEAR = date(2024, 1, 1)


def day(offset):
    return NEW_YEAR + timedelta(days=offset)


def timestamp_at(offset, **timedelta_kwargs):
    return datetime(2024, 1, 1) + timedelta(days=offset, **timedelta_kwargs)


def assert_report_rows(report_df, *expected):
    assert_same_rows(collect_sorted_rows(report_df), expected)


@pytest.fixture
def mart(star_of):
    """Return a star schema factory taking space-separated column names and one tuple per sale."""
    return lambda columns, *rows: star_of(
        *(dict(zip(columns.split(), row)) for row in rows)
    )


def test_correlation_forward_fills_to_last_quote_and_requires_ten_days(mart, frame):
    star = mart(
        "date revenue_usd", *((day(n), 1.0 if n < 9 else 5.0) for n in range(12))
    )
    quotes = [("falls", 0, 3.0), ("falls", 4, 0.0), ("falls", 9, 2.0), ("flat", 0, 1.0)]
    quotes += [("flat", 9, 1.0), ("short", 1, 1.0), ("short", 9, 2.0)]
    price_rows = [
        {"symbol": symbol, "date": timestamp_at(n), "close": close}
        for symbol, n, close in quotes
    ]
    prices_df = frame(tables.DAILY_PRICES, price_rows)
    correlations_df = markets.revenue_price_correlation(star, prices_df)
    assert_report_rows(
        correlations_df, ("falls", "EMEA", 10, -1.0), ("flat", "EMEA", 10, None)
    )


def test_gdp_growth_uses_latest_fetched_value(mart, frame):
    revenue_by_year = {2020: 1.0, 2022: 4.0, 2023: 5.0}
    sales = [
        (date(year, 5, 1), "XAB", revenue) for year, revenue in revenue_by_year.items()
    ]
    payloads = [(1, TUESDAY, make_growth_body(2.5)), (2, MONDAY, make_growth_body(9.0))]
    indicators_df = flatten_indicator(frame(tables.INDICATOR_PAYLOADS, payloads))
    report_df = markets.revenue_vs_gdp_growth(
        mart("date country revenue_usd", *sales), indicators_df
    )
    assert_report_rows(
        report_df.select("year", "revenue_growth", "gdp_growth"),
        (2020, None, None),
        (2022, None, None),
        (2023, 25.0, 2.5),
    )


def test_duplicate_ids_conflict_only_when_valid_versions_differ(batches):
    rows = [
        *map(sale, ["copy", "copy", None, None, "two"]),
        sale("two", units_sold=None),
    ]
    rows += [sale("nan", revenue_usd=value) for value in (None, float("nan"), 1.0)]
    assert_report_rows(
        deliveries.duplicate_id_report(batches(*rows, sale("copy", batch_at=TUESDAY))),
        (MONDAY, "copy", 2, 1, 1, False),
        (MONDAY, "two", 2, 2, 2, True),
        (MONDAY, "nan", 3, 2, 1, False),
    )


def test_row_failing_multiple_checks_counts_as_one_rejection(batches):
    rows = [sale(revenue_usd=value) for value in (0.0, 0.01, 999_999.99, 1e6)]
    rows.append(sale(None, date=None, revenue_usd=float("nan")))
    report_df = deliveries.rejections_by_origin(batches(*rows))
    assert_report_rows(report_df, ("Direct", "REP-1", 5, 1, 1, 1, 2, 3, 60.0))


def test_reconciliation_covers_all_rows_and_exactly_thirty_days_is_not_late(
    star_of, batches
):
    cutoff = MONDAY - timedelta(days=30)
    rows = [sale("t0"), sale("t0"), sale(None), sale("edge", date=cutoff)]
    rows += [
        sale("late", date=cutoff - timedelta(microseconds=1)),
        sale("late", batch_at=TUESDAY),
    ]
    report_df = load_reconciliation(star_of({}).facts, batches(*rows))
    assert_report_rows(
        report_df, (MONDAY, 5, 1, 1, 2, 1, 1), (TUESDAY, 1, 0, 0, 0, 1, 0)
    )


def test_check_is_degraded_above_twice_prior_seven_day_failure_rate(frame):
    failures = [(0, 10), (7, 20), (8, 41), (16, 99)]
    runs = [
        ("r", "c", 100, failed, 0.0, timestamp_at(offset))
        for offset, failed in failures
    ]
    log_df = frame(tables.VALIDATION_LOG, runs)
    assert_report_rows(
        operations.quality_trend(log_df).select("day", "prior_rate", "degraded"),
        (day(0), None, False),
        (day(7), 10.0, False),
        (day(8), 20.0, True),
        (day(16), None, False),
    )


def test_ingestion_health_includes_days_without_runs_through_end_of_log(frame):
    runs = [
        (timestamp_at(0), "a", 5, "Success"),
        (timestamp_at(2), "a", 0, "Failed: x"),
        (timestamp_at(1), "b", 0, "Failed: x"),
    ]
    assert_report_rows(
        operations.ingestion_health(frame(tables.INGESTION_LOG, runs)),
        ("a", day(0), 1, 0, 5, timestamp_at(0)),
        ("a", day(1), 0, 0, 0, timestamp_at(0)),
        ("a", day(2), 1, 1, 0, timestamp_at(0)),
        ("b", day(1), 1, 1, 0, None),
        ("b", day(2), 0, 0, 0, None),
    )


def test_null_and_orphaned_foreign_keys_are_counted_separately(mart, frame):
    rows = [(0, 1.0), (None, 2.0), (9, 4.0), (9, 8.0)]
    facts_df = frame(
        tables.FACTS, [{"region_key": key, "revenue_usd": value} for key, value in rows]
    )
    report_df = operations.mart_integrity_report(
        mart("region", ["used"], ["idle"]).with_facts(facts_df)
    )
    assert_report_rows(
        report_df.where("dimension = 'region'"), ("region", 2, 1, 1, 1, 2, 14.0)
    )


def test_near_duplicate_members_differ_only_in_case_or_surrounding_whitespace(
    star_of, batches
):
    rows = [sale(region=name) for name in ("EMEA", " emea\t", " emea\t", "EM EA")]
    report_df = deliveries.find_near_duplicate_members(
        star_of({}), batches(*rows, sale(None, region="Emea"))
    )
    assert_report_rows(report_df, ("region", " emea\t", "EMEA", 2, 200.0))


def test_restated_prices_reports_only_changes_to_existing_closing_prices(frame):
    price_rows = [
        {"symbol": "X", "date": timestamp_at(n), "close": c}
        for n, c in enumerate([1.0, 2.0, None])
    ]
    body = make_price_body({str(day(n)): close for n, close in enumerate([1, 3, 4, 5])})
    payloads = [
        (1, TUESDAY, "X", body),
        (2, MONDAY, "X", make_price_body({str(day(0)): 9})),
    ]
    assert_report_rows(
        deliveries.restated_prices(
            frame(tables.DAILY_PRICES, price_rows),
            frame(tables.PRICE_PAYLOADS, payloads),
        ),
        ("X", timestamp_at(1), 2.0, 3.0, 50.0),
        ("X", timestamp_at(2), None, 4.0, None),
    )
