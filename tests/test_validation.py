"""Test validation check boundary conditions and error handling for broken checks."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from salesmart.operators.actions import SPARK_ERRORS
from salesmart.operators.checks import RowCheck, UniqueCheck, run_suite
from salesmart.plans import validation
from salesmart.sources.tables import VALIDATION_LOG
from tests.support import MONDAY, TUESDAY, collect_sorted_rows, sale

LEAP_DAY = datetime(2024, 2, 29, 6)


@pytest.mark.parametrize(
    ("check", "rows", "checked", "failed"),
    [
        (
            validation.null_critical_columns,
            [
                sale(None, date=None, revenue_usd=None),
                sale(revenue_usd=float("nan")),
                sale(""),
            ],
            3,
            2,
        ),
        (
            validation.invalid_revenue_range,
            [
                sale(revenue_usd=r)
                for r in (0.0, 0.01, 999_999.99, 1e6, None, float("nan"))
            ],
            4,
            2,
        ),
        (
            validation.duplicate_transaction_id,
            [*map(sale, ["a", "a", "a", "A", None, None])],
            6,
            1,
        ),
        (
            validation.invalid_date_range,
            [
                sale(date=date, batch_at=LEAP_DAY)
                for date in (
                    datetime(2019, 2, 27, 23, 59, 59),
                    datetime(2019, 2, 28),
                    datetime(2024, 2, 29),
                    datetime(2024, 2, 29, 0, 0, 1),
                    None,
                )
            ],
            4,
            2,
        ),
        (
            validation.missing_customer_id,
            [sale(customer_id=customer_id) for customer_id in (None, "", "  ", "\t")],
            4,
            3,
        ),
    ],
)
def test_check_counts_applicable_and_failed_records(
    batches, check, rows, checked, failed
):
    (score,) = check().score(batches(*rows), by="batch_at").collect()
    assert (score.records_checked, score.records_failed) == (checked, failed)


def test_broken_checks_are_reported_and_working_checks_are_logged(
    warehouse, batches, caplog
):
    suite = [
        RowCheck("unknown_column", "discount_usd < 0"),
        RowCheck("bad_syntax", "units_sold >"),
        RowCheck("fails_on_the_data", "raise_error(rep_id) IS NULL"),
        UniqueCheck("unknown_key", "order_no"),
        RowCheck("bulk_order", F.col("units_sold") > 10),
    ]
    result = validation.validate(warehouse, batches(sale(), sale(units_sold=50)), suite)
    assert set(result.broken) == {check.name for check in suite[:-1]}
    assert "discount_usd" in result.broken["unknown_column"]
    assert "Skipping check bad_syntax" in caplog.text
    assert collect_sorted_rows(warehouse.read(VALIDATION_LOG)) == [
        ("RUN-20240108060000", "bulk_order", 2, 1, 50.0, MONDAY)
    ]


def test_suite_returns_no_scores_when_all_checks_are_broken(batches):
    assert run_suite(
        batches(sale()), [RowCheck("broken", "nothing")], "batch_at"
    ).scores.isEmpty()


def test_suite_propagates_input_read_errors(batches):
    unreadable_df = batches(sale()).where(F.raise_error(F.col("rep_id")).isNull())
    with pytest.raises(SPARK_ERRORS):
        run_suite(unreadable_df, validation.standard_checks(), "batch_at")


def test_validation_log_retains_previous_runs(warehouse, batches):
    validation.validate(warehouse, batches(sale()))
    assert (
        validation.validate(warehouse, batches(sale(batch_at=TUESDAY))).scores.count()
        == 5
    )
    assert collect_sorted_rows(
        warehouse.read(VALIDATION_LOG).groupBy("run_at").count()
    ) == [
        (MONDAY, 5),
        (TUESDAY, 5),
    ]


def test_quarantine_is_idempotent_per_batch(warehouse, batches):
    monday_rows = [sale("good"), sale(None)]
    validation.quarantine(warehouse, batches(*monday_rows))
    validation.quarantine(
        warehouse, batches(*monday_rows, sale(customer_id="", batch_at=TUESDAY))
    )
    quarantined_df = warehouse.read(validation.QUARANTINE).select(
        "batch_at", "rejected"
    )
    assert collect_sorted_rows(quarantined_df) == [(MONDAY, True), (TUESDAY, False)]
