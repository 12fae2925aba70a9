"""Tests for the physical plan properties that the jobs rely on at scale."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from salesmart.catalog import QUERIES
from salesmart.plans.ingestion import ingest
from salesmart.plans.load import load_batches
from salesmart.sources.tables import FACTS, RECEIVED_TRANSACTIONS
from tests.support import (
    TUESDAY,
    get_executed_plan,
    collect_sorted_rows,
    sale,
    settings,
)


@pytest.fixture
def plan_of(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_executed_plan(QUERIES[name](spark, sample))


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the physical plans of subsequent Parquet writes, keyed by partition column."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **options):
        for partition_column in options.get("partitionBy") or []:
            plans[partition_column].append(get_executed_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("valid_transactions", "LessThan(revenue_usd,1000000.0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    ("name", "levels"), [("flatten_daily_prices", 3), ("flatten_indicator", 2)]
)
def test_each_json_nesting_level_is_parsed_once(plan_of, name, levels):
    assert plan_of(name).count("from_json") == levels


@pytest.mark.parametrize(
    "name",
    [
        "dedup_transactions",
        "approx_staging_profile",
    ],
)
def test_partial_aggregation_precedes_single_shuffle(plan_of, name):
    _, pre_shuffle_plan = plan_of(name).split("Exchange hashpartitioning")
    assert "partial_" in pre_shuffle_plan


def test_batches_are_ingested_without_shuffle(warehouse, batches, write_plans):
    ingest(warehouse, transactions=batches(sale("a"), sale("b", batch_at=TUESDAY)))
    (plan,) = write_plans[RECEIVED_TRANSACTIONS.partition.name]
    assert "Exchange hashpartitioning" not in plan
    assert warehouse.read(RECEIVED_TRANSACTIONS).count() == 2


@pytest.mark.usefixtures("as_if_large")
def test_large_correction_batch_shuffles_facts_once(warehouse, batches, write_plans):
    load_batches(warehouse, batches(sale("a"), sale("b")))
    correction = sale("a", revenue_usd=7.0, units_sold=None, batch_at=TUESDAY)
    load_batches(warehouse, batches(correction))
    _, rewrite_plan, _ = write_plans[FACTS.partition.name]
    assert rewrite_plan.count("Exchange") == 1
    facts_df = warehouse.read(FACTS).select(
        "transaction_id", "revenue_usd", "units_sold"
    )
    assert collect_sorted_rows(facts_df) == [("a", 7.0, None), ("b", 100.0, 2)]
