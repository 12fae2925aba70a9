"""Tests for the JSON parsers and the data generator. All payloads, valid or not, are synthetic."""

import json
from datetime import datetime, timedelta
from uuid import UUID

import pytest

from salesmart.plans.transactions import valid_transactions
from salesmart.reports.deliveries import unusable_payloads
from salesmart.sources import synthetic, tables
from salesmart.sources.indicators import flatten_indicator
from salesmart.sources.prices import flatten_daily_prices
from salesmart.sources.queries import inject_anomalies
from salesmart.sources.records import parse_records
from tests.support import (
    MONDAY,
    TUESDAY,
    make_growth_body,
    make_price_body,
    read_table,
    collect_sorted_rows,
)


def test_parse_records_preserves_valid_fields(frame):
    cases = {
        '{"rep_id": 17, "units_sold": "-3", "Rep_id": "x"}': ("17", None, -3, "ok"),
        '{"rep_id": "a", "revenue_usd": "NaN", "units_sold": null}': (
            "a",
            None,
            None,
            "ok",
        ),
        '{"rep_id": "a", "rep_id": "b", "revenue_usd": "1.50"}': ("b", 1.5, None, "ok"),
        '{"rep_id": "a", "revenue_usd": "", "units_sold": 1}': (
            "a",
            None,
            1,
            "bad_value",
        ),
        '{"rep_id": true, "revenue_usd": 2}': ("true", 2.0, None, "ok"),
        '{"revenue_usd": "1e999"}': (None, None, None, "bad_value"),
        '{"revenue_usd": 1e100}': (None, 1e100, None, "ok"),
        '{"revenue_usd": "1.5e+002"}': (None, 150.0, None, "ok"),
        '{"revenue_usd": "%s7"}' % ("0" * 300): (None, 7.0, None, "ok"),
        '{"rep_id":"a"},null] junk': (None, None, None, "malformed"),
        '{"rep_id":"a"},{"_end":""}]': (None, None, None, "malformed"),
        '{"units_sold": 2147483648}': (None, None, None, "bad_value"),
        '{"date": "0000-01-01"}': (None, None, None, "bad_value"),
        '{"rep_id": "a"} and more': (None, None, None, "malformed"),
        '[{"rep_id": "a"}]': (None, None, None, "malformed"),
        '{"rep_id": "a", "units': (None, None, None, "malformed"),
        None: (None, None, None, "malformed"),
    }
    records_df = frame(
        tables.TRANSACTION_RECORDS, [(0, MONDAY, body) for body in cases]
    )
    parsed_df = parse_records(records_df).select(
        "body", "rep_id", "revenue_usd", "units_sold", "status"
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(parsed_df)} == cases


def test_price_payload_with_any_invalid_field_is_rejected(frame):
    bodies = [
        make_price_body({"2024-01-02": 1, "2024-01-03": "n/a"}),
        make_price_body({"2024-01-02": "7.5"}),
    ]
    payloads_df = frame(
        tables.PRICE_PAYLOADS, [(n, MONDAY, "X", body) for n, body in enumerate(bodies)]
    )
    expected = (1, "X", datetime(2024, 1, 2), 1.0, 2.0, 0.5, 7.5, 2**40)
    assert collect_sorted_rows(flatten_daily_prices(payloads_df)) == [expected]


def test_duplicate_price_dates_keep_last_entry(frame):
    body = make_price_body({"2024-01-02": 1, "2024-01-03": 2, "again": 3}).replace(
        "again", "2024-01-02"
    )
    prices_df = flatten_daily_prices(
        frame(tables.PRICE_PAYLOADS, [(1, MONDAY, "X", body)])
    )
    assert collect_sorted_rows(prices_df.selectExpr("day(date)", "close")) == [
        (2, 3.0),
        (3, 2.0),
    ]


def test_duplicate_json_keys_in_price_payload_keep_last_value(frame):
    valid_body = make_price_body({"2024-01-02": "1e100"})
    series_json = json.dumps(json.loads(valid_body)["Time Series (Daily)"])
    usable_bodies = [
        valid_body.replace('{"2024', '{"2024-01-02": 5, "2024'),
        valid_body.replace(
            '{"Time', '{"Time Series (Daily)": [], "note": "\\\\ \\"quoted\\"", "Time'
        ),
        valid_body.replace('{"1. open"', '{"4. close": {}, "1. open"'),
    ]
    unusable_bodies = [
        f"{valid_body},null] junk",
        valid_body[:-2] + ', "2024-01-02": 5}}',
        valid_body[:-1] + ', "Time Series (Daily)": 5}',
        json.dumps({"Time Series (Daily)": series_json}),
        f'{{"Time Series (Daily)": [{series_json}]}}',
        valid_body.replace('{"1. open"', '[{"1. open"')[:-2] + "]}}",
    ]
    rows = [
        (n, MONDAY, "X", body) for n, body in enumerate(usable_bodies + unusable_bodies)
    ]
    prices_df = flatten_daily_prices(frame(tables.PRICE_PAYLOADS, rows)).select(
        "payload_id", "close"
    )
    assert collect_sorted_rows(prices_df) == [
        (n, 1e100) for n in range(len(usable_bodies))
    ]


def test_indicator_payload_validation_checks_items_and_ignores_metadata(frame):
    item = '{"area":{"id":1,"id":1},"countryiso3code":"XAB","date":"2021","value":0,"value":1e100}'
    usable_bodies = [f'[{{"page":1,"page":1}},[{item}]]', f"[null,[{item}],7]"]
    unusable_bodies = [
        f"[{{}},[{item}]],null] junk",
        f"[{{}},{item}]",
        json.dumps([{}, f"[{item}]"]),
    ]
    unusable_bodies += [f"[{{}},[{item},5]]", f"[{{}},[[{item}]]]"]
    rows = [(n, MONDAY, body) for n, body in enumerate(usable_bodies + unusable_bodies)]
    indicators_df = flatten_indicator(frame(tables.INDICATOR_PAYLOADS, rows))
    assert collect_sorted_rows(indicators_df.select("payload_id", "gdp_growth")) == [
        (0, 1e100),
        (1, 1e100),
    ]


def test_null_indicator_value_is_skipped_but_missing_field_invalidates_payload(frame):
    valid_item = {"countryiso3code": "", "date": "2021", "value": "1.5"}
    bodies = [
        json.dumps([{}, [valid_item, other_item]])
        for other_item in ({"value": None}, {"date": "2021"})
    ]
    payloads_df = frame(
        tables.INDICATOR_PAYLOADS, [(n, MONDAY, body) for n, body in enumerate(bodies)]
    )
    assert collect_sorted_rows(flatten_indicator(payloads_df)) == [
        (0, MONDAY, "", datetime(2021, 1, 1), 1.5)
    ]


def test_unusable_payloads_are_reported_with_rejection_reason(frame):
    valid_body = make_price_body({"2024-01-02": 1})
    invalid_date_body = make_price_body({"2024-02-30": 1})
    price_bodies = [valid_body, "<html>", make_price_body({}), invalid_date_body]
    growth_bodies = [make_growth_body(None), "[{", "[{}]", make_growth_body("withheld")]
    report_df = unusable_payloads(
        frame(
            tables.PRICE_PAYLOADS,
            [(n, MONDAY, "X", body) for n, body in enumerate(price_bodies)],
        ),
        frame(
            tables.INDICATOR_PAYLOADS,
            [(n, MONDAY, body) for n, body in enumerate(growth_bodies)],
        ),
    )
    assert collect_sorted_rows(report_df.drop("fetched_at")) == [
        ("Indicators", 1, None, "not readable JSON"),
        ("Indicators", 2, None, "no list of items"),
        ("Indicators", 3, None, "bad item"),
        ("Prices", 1, "X", "not a readable JSON object"),
        ("Prices", 2, "X", "no daily series"),
        ("Prices", 3, "X", "bad date or field"),
    ]


def test_generated_transactions_are_valid_and_cover_expected_ranges(spark):
    batch_df = synthetic.generate_transactions(spark, 5_000, MONDAY)
    sales_pdf = valid_transactions(batch_df).toPandas()
    assert sales_pdf.transaction_id.nunique() == 5_000
    assert {
        UUID(transaction_id).version for transaction_id in sales_pdf.transaction_id
    } == {4}
    assert sales_pdf.date.between(MONDAY - timedelta(days=30), MONDAY).all()
    assert sales_pdf.date.dt.date.nunique() == 31
    assert sales_pdf.revenue_usd.between(10, 5_000).all()
    assert sales_pdf.customer_id.str.fullmatch(r"CUST-[1-9]\d{3}").all()
    assert sales_pdf.product_sku.str.fullmatch(r"SKU-[1-9]\d{2}").all()
    assert set(sales_pdf.rep_id) == {f"REP-{n}" for n in range(10, 100)}
    assert set(sales_pdf.units_sold) == set(range(1, 101))
    assert set(sales_pdf.region) == set(synthetic.REGIONS)
    assert set(sales_pdf.channel) == set(synthetic.CHANNELS)


def test_generation_is_deterministic_per_batch_and_differs_between_batches(spark):
    monday_rows, rerun_rows, tuesday_rows = (
        collect_sorted_rows(synthetic.generate_transactions(spark, 50, batch_at))
        for batch_at in (MONDAY, MONDAY, TUESDAY)
    )
    assert monday_rows == rerun_rows
    assert not {row[0] for row in monday_rows} & {row[0] for row in tuesday_rows}


def test_quarter_of_rows_get_one_anomaly_regardless_of_partitioning(spark):
    clean_df = synthetic.generate_transactions(spark, 20_000, MONDAY)
    corrupted_df = synthetic.inject_anomalies(clean_df)
    rows = corrupted_df.collect()
    anomaly_counts = [
        sum(row[column] == value for row in rows)
        for column, value in synthetic.ANOMALIES
    ]
    assert anomaly_counts == pytest.approx([1_000] * 5, rel=0.1)
    assert valid_transactions(corrupted_df).count() == 20_000 - sum(anomaly_counts)
    assert valid_transactions(corrupted_df).exceptAll(clean_df).isEmpty()
    assert (
        synthetic.inject_anomalies(clean_df.repartition(3))
        .exceptAll(corrupted_df)
        .isEmpty()
    )


@pytest.mark.parametrize(("share", "valid"), [(0.0, 100), (1.0, 0)])
def test_anomaly_rate_supports_zero_and_one(spark, share, valid):
    clean_df = synthetic.generate_transactions(spark, 100, MONDAY)
    assert (
        valid_transactions(synthetic.inject_anomalies(clean_df, share)).count() == valid
    )


def test_injecting_anomalies_into_dirty_rows_preserves_other_columns(spark, awkward):
    unaffected_columns = [
        "customer_id",
        "product_sku",
        "region",
        "units_sold",
        "channel",
        "rep_id",
        "batch_at",
    ]
    raw_rows = [
        tuple(map(row.get, unaffected_columns))
        for row in read_table(awkward, tables.RAW_TRANSACTIONS)
    ]
    corrupted_rows = collect_sorted_rows(
        inject_anomalies(spark, awkward).select(unaffected_columns)
    )
    assert sorted(corrupted_rows, key=str) == sorted(raw_rows, key=str)
