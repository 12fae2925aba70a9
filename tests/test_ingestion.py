"""Test what ingestion overwrites, retains and logs, including when a source fails."""

import pytest
from pyspark.sql import functions as F

from salesmart import Warehouse
from salesmart.plans import ingestion
from salesmart.plans.end_to_end import (
    load_pending_batches,
    run_pending_batches,
    validate_pending_batches,
)
from salesmart.plans.ingestion import ingest
from salesmart.sources import tables
from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_growth_body,
    make_price_body,
    collect_sorted_rows,
    sale,
    write_table,
)


def read_staged_ids(warehouse):
    return [
        row[0]
        for row in collect_sorted_rows(warehouse.read(tables.STAGED_TRANSACTIONS))
    ]


def read_facts(warehouse):
    return collect_sorted_rows(
        warehouse.read(tables.FACTS).select("transaction_id", "revenue_usd")
    )


def test_each_batch_overwrites_staging_and_is_logged_once(warehouse, batches):
    ingest(warehouse, batches(sale("a"), sale("b"), sale("c", batch_at=TUESDAY)))
    assert read_staged_ids(warehouse) == ["c"]
    for _ in range(2):
        ingest(warehouse, batches(sale("d", batch_at=WEDNESDAY)))
    ingest(warehouse, batches())
    assert read_staged_ids(warehouse) == ["d"]
    assert collect_sorted_rows(warehouse.read(tables.INGESTION_LOG)) == [
        (batch_at, "Transactions", count, "Success")
        for batch_at, count in [(MONDAY, 2), (TUESDAY, 1), (WEDNESDAY, 1)]
    ]


def test_staging_failure_blocks_later_batches(warehouse, batches):
    correction = sale("bad", revenue_usd=7.0, batch_at=WEDNESDAY)
    raw_df = batches(sale("a"), sale("bad", batch_at=TUESDAY), correction)
    units = F.when(F.day("batch_at") == TUESDAY.day, "a dozen").otherwise("1")
    success_entry, (batch_at, _, records_loaded, status) = collect_sorted_rows(
        ingest(warehouse, raw_df.withColumn("units_sold", units)).log
    )
    assert success_entry == (MONDAY, "Transactions", 1, "Success")
    assert (batch_at, records_loaded) == (TUESDAY, 0)
    assert status.startswith("Failed: ") and "a dozen" in status
    assert read_staged_ids(warehouse) == ["a"]

    assert [row[0] for row in collect_sorted_rows(ingest(warehouse, raw_df).log)] == [
        TUESDAY,
        WEDNESDAY,
    ]
    load_pending_batches(warehouse)
    assert read_facts(warehouse) == [("a", 100.0), ("bad", 7.0)]


def test_downstream_stages_process_all_pending_batches_and_reject_late_arrivals(
    warehouse, batches
):
    ingest(warehouse, batches(sale("a"), sale("b")))
    ingest(warehouse, batches(sale("a", revenue_usd=7.0, batch_at=TUESDAY)))
    assert [validate_pending_batches(warehouse).count() for _ in range(2)] == [10, 0]
    assert [
        row.rows_affected for row in load_pending_batches(warehouse).report.collect()
    ] == [2, 2]

    ingest(warehouse, batches(sale("c", batch_at=WEDNESDAY)))
    ingest(warehouse, batches(sale("a", batch_at=MONDAY.replace(hour=12))))
    assert read_staged_ids(warehouse) == ["c"]
    (error,) = load_pending_batches(warehouse).errors
    assert "2024-01-08 12:00:00 is refused" in error
    assert read_facts(warehouse) == [("a", 7.0), ("b", 100.0), ("c", 100.0)]


@pytest.mark.parametrize(
    ("damaged", "source", "facts"),
    [
        (tables.RAW_TRANSACTIONS, "Transactions", 0),
        (tables.PRICE_PAYLOADS, "Prices", 1),
    ],
)
def test_corrupt_source_does_not_block_other_sources(
    spark, warehouse, tmp_path, damaged, source, facts
):
    write_table(tmp_path, tables.RAW_TRANSACTIONS, [sale()])
    write_table(
        tmp_path,
        tables.PRICE_PAYLOADS,
        [(1, MONDAY, "X", make_price_body({"2024-01-02": 1}))],
    )
    write_table(
        tmp_path, tables.INDICATOR_PAYLOADS, [(1, MONDAY, make_growth_body(2.5))]
    )
    # Simulate a corrupt source file.
    (tmp_path / f"{damaged.name}.parquet").write_text("this is not Parquet")

    run_pending_batches(warehouse, Warehouse.open(spark, str(tmp_path)))
    log_by_source = {
        row.source: row for row in warehouse.read(tables.INGESTION_LOG).collect()
    }
    failure = log_by_source.pop(source)
    assert failure.records_loaded == 0 and failure.status.startswith("Failed: ")
    assert [(row.records_loaded, row.status) for row in log_by_source.values()] == [
        (1, "Success")
    ] * 2
    assert all(map(warehouse.exists, tables.STORED_TABLES))
    assert warehouse.read(tables.FACTS).count() == facts


@pytest.mark.usefixtures("as_if_large")
def test_price_response_overwrites_its_symbol_once_and_only_if_newer(warehouse, frame):
    def ingest_prices(*responses):
        rows = [
            (*metadata, make_price_body(close_by_day))
            for *metadata, close_by_day in responses
        ]
        ingest(warehouse, prices=frame(tables.PRICE_PAYLOADS, rows))
        prices_df = warehouse.read(tables.DAILY_PRICES)
        return collect_sorted_rows(prices_df.selectExpr("symbol", "day(date)", "close"))

    initial = (0, MONDAY, "A/B", {"2024-01-02": 1, "2024-01-03": 2})
    ingest_prices(initial, (1, MONDAY, "C", {"2024-01-02": 3}))
    updates = [
        (2, WEDNESDAY, "A/B", {"2024-01-04": 4}),
        (3, TUESDAY, "C", {"2024-01-02": "n/a"}),
    ]
    stale = (4, TUESDAY, "A/B", {"2024-01-03": 9})
    assert (
        ingest_prices(*updates)
        == ingest_prices(initial, *updates, stale)
        == [("A/B", 4, 4.0), ("C", 2, 3.0)]
    )
    assert warehouse.read(tables.INGESTION_LOG).count() == 4
    assert collect_sorted_rows(
        warehouse.read(ingestion.RECEIPTS).where("problem IS NOT NULL")
    ) == [("Prices", TUESDAY, None, 3, "C", "bad date or field")]


def test_only_newer_fetch_with_valid_values_overwrites_staged_indicators(
    warehouse, frame, caplog
):
    payload_rows = []

    def ingest_indicators(*pages):
        payload_rows.extend(
            (len(payload_rows), fetched_at, make_growth_body(value))
            for fetched_at, value in pages
        )
        log_df = ingest(
            warehouse, indicators=frame(tables.INDICATOR_PAYLOADS, payload_rows)
        ).log
        return log_df.count(), [
            row[2] for row in collect_sorted_rows(warehouse.read(tables.GDP_GROWTH))
        ]

    assert ingest_indicators((TUESDAY, 2.5)) == (1, [2.5])
    assert ingest_indicators((WEDNESDAY, None), (WEDNESDAY, "withheld")) == (0, [2.5])
    assert "1 responses could not be used" in caplog.text
    assert ingest_indicators((MONDAY, 9.0)) == (1, [2.5])
    assert ingest_indicators((TUESDAY, 3.5)) == (1, [2.5, 3.5])


def test_nonconforming_records_are_quarantined_with_raw_body(warehouse, frame):
    bodies = ['{"transaction_id": "a"}', '{"units_sold": "many"}', "not JSON"]
    records_df = frame(
        tables.TRANSACTION_RECORDS, [(n, MONDAY, b) for n, b in enumerate(bodies)]
    )
    ingestion.stage_records(warehouse, records_df)
    assert collect_sorted_rows(
        warehouse.read(ingestion.CONFORMED_RECORDS).select("transaction_id")
    ) == [("a",)]
    quarantined_df = warehouse.read(ingestion.NONCONFORMING_RECORDS).select(
        "status", "body"
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("bad_value", bodies[1]),
        ("malformed", bodies[2]),
    ]


def test_volume_check_flags_only_batches_below_expected_size(batches):
    alerts_df = ingestion.check_batch_volume(
        batches(sale(), sale(), sale(batch_at=TUESDAY)), expected=2
    )
    assert collect_sorted_rows(alerts_df) == [
        (MONDAY, 2, 2, False),
        (TUESDAY, 1, 2, True),
    ]
