"""Tests for the mart load: upsert behavior, idempotency, incremental runs and recovery."""

import re
from datetime import date, datetime
from unittest.mock import Mock

import duckdb
import pytest
from pyspark.sql import functions as F

from salesmart import Star, Warehouse
from salesmart.plain_sql import statement
from salesmart.plans import changes, load, restatement
from salesmart.plans.audit import filter_pending_batches
from salesmart.plans.end_to_end import run_pending_batches
from salesmart.plans.facts import pending_changes, resolve_fact_keys
from salesmart.plans.load import LateBatchError, LoadStoppedError, load_batches
from salesmart.plans.queries import resume_interrupted_load
from salesmart.reports import sharing
from salesmart.sources import tables
from tests.support import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    assert_matches_sql,
    list_parquet_files,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
    sale,
    settings,
)


def snapshot_mart(warehouse):
    """Return the star schema and audit log rows as strings, so that NaN values compare equal."""
    mart_tables = (*tables.STAR_TABLES, tables.AUDIT_LOG)
    return {
        table.name: [str(row) for row in collect_sorted_rows(warehouse.read(table))]
        for table in mart_tables
    }


@pytest.fixture(scope="module")
def landing(spark, awkward):
    return Warehouse.open(spark, awkward)


@pytest.fixture(scope="module")
def landed(landing):
    return landing.read(tables.RAW_TRANSACTIONS)


@pytest.fixture(scope="module")
def in_one_go(landing, landed):
    warehouse = landing.branch()
    load_batches(warehouse, landed)
    return snapshot_mart(warehouse)


def test_correction_updates_only_revenue_and_units(warehouse, batches):
    load_batches(warehouse, batches(sale("a"), sale("b")))
    overrides = {
        "date": datetime(2023, 5, 1),
        "region": "APAC",
        "rep_id": "REP-9",
        "batch_at": TUESDAY,
    }
    valid_sale = sale("a", revenue_usd=7.0, units_sold=None, **overrides)
    invalid_sale = sale("b", revenue_usd=-1.0, **overrides)
    load_batches(warehouse, batches(valid_sale, invalid_sale), user="night_shift")

    assert collect_sorted_rows(Star(warehouse.read).named_facts()) == [
        ("a", 20240107, "CUST-1", "SKU-1", "EMEA", 7.0, None, "Direct", "REP-1"),
        ("b", 20240107, "CUST-1", "SKU-1", "EMEA", 100.0, 2, "Direct", "REP-1"),
    ]
    assert collect_sorted_rows(warehouse.read(tables.AUDIT_LOG)) == [
        ("ETL-20240108060000", "Transform & Load", "etl_user", 2, "Success", MONDAY),
        (
            "ETL-20240109060000",
            "Transform & Load",
            "night_shift",
            2,
            "Success",
            TUESDAY,
        ),
    ]


def test_duplicate_dimension_member_does_not_duplicate_facts(warehouse, frame, batches):
    duplicate_regions_df = frame(tables.DIM_REGION, [(9, "EMEA"), (4, "EMEA")])
    warehouse.replace(tables.DIM_REGION, duplicate_regions_df)
    resolved_df = resolve_fact_keys(Star(warehouse.read), batches(sale()))
    assert collect_sorted_rows(resolved_df.select("region_key", "customer_key")) == [
        (4, None)
    ]


def test_small_batch_matches_facts_with_broadcast_semi_join(spark, sample, batches):
    facts_df = Star.open(spark, sample).facts
    existing_fact = facts_df.first()
    pending_df = pending_changes(
        facts_df, batches(sale(existing_fact.transaction_id), sale("new"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert re.search("BroadcastHashJoin.*LeftSemi", get_executed_plan(pending_df))
    assert collect_sorted_rows(pending_df.select("is_new", "date_key")) == [
        (False, existing_fact.date_key),
        (True, 20240107),
    ]


def test_rewrites_only_month_partitions_with_updated_facts(spark, warehouse, batches):
    sales = [sale(f"t{month}", date=datetime(2023, month, 5)) for month in (1, 2, 3)]
    load_batches(warehouse, batches(*sales))
    facts_path = warehouse.path(tables.FACTS)
    reader_session = spark.newSession()
    files_before = list_parquet_files(facts_path)
    sharing.attach_mart(reader_session, warehouse.root)

    unchanged = sales[0]
    corrected = sales[1] | {"revenue_usd": 1.0, "date": datetime(2023, 3, 9)}
    second_batch = [unchanged, corrected, sales[2] | {"transaction_id": "inserted"}]
    load_batches(
        warehouse, batches(*(row | {"batch_at": TUESDAY} for row in second_batch))
    )
    assert [
        file.parent.name for file in files_before - list_parquet_files(facts_path)
    ] == ["month_key=202302"]

    expected = [(1, 100.0), (2, 1.0), (3, 200.0)]
    view_df = reader_session.sql(
        "SELECT month, total_revenue FROM monthly_revenue_by_region"
    )
    assert collect_sorted_rows(view_df) == expected
    duckdb_query = f"SELECT month_key % 100, sum(revenue_usd) FROM '{facts_path}/*/*.parquet' GROUP BY ALL"
    assert sorted(duckdb.sql(duckdb_query).fetchall()) == expected


def test_replayed_or_late_batch_does_not_overwrite_correction(warehouse, batches):
    monday_sales = [sale("a"), sale("b")]
    load_batches(
        warehouse,
        batches(*monday_sales, sale("a", revenue_usd=7.0, batch_at=WEDNESDAY)),
    )
    files_before = list_parquet_files(warehouse.root)

    assert load_batches(warehouse, batches(*monday_sales)).isEmpty()
    with pytest.raises(LateBatchError, match="2024-01-09"):
        load_batches(warehouse, batches(sale("a", customer_id="new", batch_at=TUESDAY)))
    assert list_parquet_files(warehouse.root) == files_before
    facts_df = warehouse.read(tables.FACTS).select("transaction_id", "revenue_usd")
    assert collect_sorted_rows(facts_df) == [("a", 7.0), ("b", 100.0)]


@pytest.mark.usefixtures("as_if_large")
def test_incremental_loads_match_single_load(landing, landed, in_one_go):
    warehouse = landing.branch()
    for months in (["2024-02"], ["2024-03"], ["2025-01", "2025-07"]):
        load_batches(
            warehouse, landed.where(F.substring("batch_at", 1, 7).isin(months))
        )
    assert snapshot_mart(warehouse) == in_one_go


def test_load_is_idempotent(landing, landed, in_one_go):
    warehouse = landing.branch()
    assert run_pending_batches(warehouse, landing).report.count() == 5
    files_before = list_parquet_files(warehouse.root)
    assert run_pending_batches(warehouse, landing).report.isEmpty()
    assert load_batches(warehouse, landed).isEmpty()
    assert list_parquet_files(warehouse.root) == files_before
    assert snapshot_mart(warehouse) == in_one_go


def test_interrupted_load_leaves_facts_unchanged_and_completes_on_restart(
    spark, landing, landed, in_one_go
):
    warehouse = landing.branch()
    load_batches(warehouse, landed.where("month(batch_at) = 2"))
    snapshot_before = snapshot_mart(warehouse)
    with pytest.raises(LoadStoppedError):
        load_batches(
            warehouse,
            filter_pending_batches(warehouse, landed),
            should_stop=lambda: True,
        )
    unchanged_tables = {
        name: snapshot_before[name] for name in ("fact_transactions", "audit_log")
    }
    assert snapshot_mart(warehouse) == in_one_go | unchanged_tables

    reopened_warehouse = Warehouse.open(spark, warehouse.root)
    load_batches(reopened_warehouse, filter_pending_batches(reopened_warehouse, landed))
    assert snapshot_mart(reopened_warehouse) == in_one_go


def test_pending_changes_are_computed_once_across_stop_and_restart(
    warehouse, batches, monkeypatch
):
    pending_changes_spy = Mock(wraps=pending_changes)
    batch_df = batches(sale("a"))
    monkeypatch.setattr(load, "pending_changes", pending_changes_spy)
    with pytest.raises(LoadStoppedError):
        load_batches(warehouse, batch_df, should_stop=lambda: True)
    assert pending_changes_spy.call_count == 0

    audit_df = load_batches(warehouse, batch_df, should_stop=lambda: False)
    assert pending_changes_spy.call_count == 1
    assert collect_sorted_rows(audit_df.select("logged_at", "rows_affected")) == [
        (MONDAY, 1)
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.FACTS).select("transaction_id")
    ) == [("a",)]


def test_resume_interrupted_load_reports_row_counts_per_table(spark, awkward):
    def count_rows(sql):
        return len(run_sql(awkward, sql)[1])

    statement_names = [f"load_{table.name}" for table in tables.STAR_TABLES[:-1]] + [
        "transform_and_load"
    ]
    expected = [
        (
            table.name,
            count_rows(f"FROM {table.name}"),
            count_rows(statement(name)),
            count_rows(statement(name)),
        )
        for table, name in zip(tables.STAR_TABLES, statement_names)
    ]
    assert collect_sorted_rows(resume_interrupted_load(spark, awkward)) == sorted(
        expected
    )


def test_fact_history_records_each_change_once(awkward, landing, landed):
    warehouse = landing.branch()
    changes.record_fact_changes(warehouse, landed.where("year(batch_at) = 2024"))
    changes.record_fact_changes(warehouse, landed)
    assert_matches_sql(
        warehouse.read(changes.FACT_HISTORY), awkward, "fact_change_feed"
    )


def test_summary_merge_is_order_independent_and_idempotent(awkward, landing, landed):
    warehouse = landing.branch()
    star = Star(landing.read)
    restatement.initialize_summary(warehouse, star)
    for year in (2025, 2024, 2024):
        restatement.merge_batches(
            warehouse, star, landed.where(F.year("batch_at") == year)
        )
    summary_df = warehouse.read(restatement.MONTHLY_SUMMARY)
    assert_matches_sql(summary_df, awkward, "restate_monthly_revenue")

    restatement.initialize_summary(warehouse, star)
    reinitialized_df = restatement.merge_batches(warehouse, star, landed.limit(0))
    assert reinitialized_df.where(
        "revenue_before != revenue_after OR facts_added > 0"
    ).isEmpty()
