"""Test that streams match batch results regardless of arrival order, restarts and crashes."""

from contextlib import contextmanager
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from salesmart import Star, Warehouse
from salesmart.catalog import STREAMS
from salesmart.sources import tables
from salesmart.streaming import outages, prices, quality, records, redeliveries, revenue
from salesmart.streaming.runner import ROCKSDB_STATE_SETTINGS, read_stream
from tests.support import (
    TUESDAY,
    assert_matches_sql,
    read_table,
    collect_sorted_rows,
    sale,
    write_file,
)

# Maps each job to the name of its reference SQL query and a function that reads its output.
RESULTS = {
    "records": ("stream_ingest_records", records.hourly_outcomes),
    "quality": ("stream_quality_score", lambda w: w.read(quality.QUALITY_SCORES)),
    "load": ("stream_load_datamart", lambda w: Star(w.read).named_facts()),
    "redeliveries": ("stream_drop_redeliveries", redeliveries.transaction_versions),
    "revenue": ("stream_revenue_trend", revenue.daily_revenue),
    "prices": ("stream_latest_prices", lambda w: w.read(prices.LIVE_QUOTES)),
    "outages": ("stream_ingestion_outages", lambda w: w.read(outages.OUTAGES)),
}


class CrashingWarehouse(Warehouse):
    """Warehouse that simulates a node failure right after the first write to each table."""

    def __init__(self, *args, survived):
        super().__init__(*args)
        self.survived = survived

    @contextmanager
    def _draft(self, table, df):
        with super()._draft(table, df) as staged:
            yield staged
        if table not in self.survived:
            self.survived.add(table)
            raise RuntimeError("machine lost")


def split_into_deliveries(job, rows):
    """Split rows into three deliveries: whole batches in order for "load", else round-robin."""
    if job != "load":
        return [rows[start::3] for start in range(3)]
    batch_times = sorted({row["batch_at"] for row in rows})
    batch_groups = batch_times[:1], batch_times[1:3], batch_times[3:]
    return [[row for row in rows if row["batch_at"] in group] for group in batch_groups]


@pytest.mark.parametrize("job", STREAMS)
def test_stream_recovers_from_restarts_and_post_write_crashes(
    spark, awkward, tmp_path, job
):
    table, start_query = STREAMS[job]
    landing = Warehouse(spark, str(tmp_path / "landing"))
    warehouse_args = (
        spark,
        str(tmp_path / "warehouse"),
        Warehouse.open(spark, awkward),
    )

    def run_and_detect_crash(warehouse):
        try:
            start_query(warehouse, read_stream(landing, table)).awaitTermination()
        except StreamingQueryException as error:
            assert "machine lost" in str(error)
            return True
        return False

    crashed_tables = set()
    for index, rows in enumerate(
        split_into_deliveries(job, read_table(awkward, table))
    ):
        write_file(f"{landing.plain_path(table)}/{index}.parquet", table, rows)
        while index == 1 and run_and_detect_crash(
            CrashingWarehouse(*warehouse_args, survived=crashed_tables)
        ):
            pass
        assert not run_and_detect_crash(Warehouse(*warehouse_args))

    assert crashed_tables
    sql_name, read_result = RESULTS[job]
    assert_matches_sql(read_result(Warehouse(*warehouse_args)), awkward, sql_name)
    if job == "load":
        assert_matches_sql(
            Warehouse(*warehouse_args).read(tables.AUDIT_LOG), awkward, "audit_load"
        )


@pytest.mark.parametrize("job", ["redeliveries", "outages"])
def test_many_micro_batches_in_one_run(spark, awkward, tmp_path, warehouse, job):
    table, start_query = STREAMS[job]
    landing = Warehouse(spark, str(tmp_path))
    rows = read_table(awkward, table)
    for index in range(6):
        write_file(
            f"{landing.plain_path(table)}/{index}.parquet", table, rows[index::6]
        )
    query = start_query(warehouse, read_stream(landing, table, max_files=1))
    query.awaitTermination()

    assert query.lastProgress.batchId == 5
    sql_name, read_result = RESULTS[job]
    assert_matches_sql(read_result(warehouse), awkward, sql_name)
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_SETTINGS)


def test_correction_updates_single_state_row(spark, tmp_path, warehouse):
    table = tables.RAW_TRANSACTIONS
    landing = Warehouse(spark, str(tmp_path))
    history = [sale(f"t{index}", region="a b") for index in range(50)]
    for index, rows in enumerate(
        [history, [sale("t0", revenue_usd=7.0, batch_at=TUESDAY)] * 9]
    ):
        write_file(f"{landing.plain_path(table)}/{index}.parquet", table, rows)
        query = revenue.track_revenue(warehouse, read_stream(landing, table))
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    assert collect_sorted_rows(revenue.daily_revenue(warehouse)) == [
        (date(2024, 1, 7), "a b", 50, 4907.0)
    ]


def test_late_rows_update_sale_date_and_region_using_native_aggregation(
    spark, tmp_path, warehouse
):
    table = tables.RAW_TRANSACTIONS
    landing = Warehouse(spark, str(tmp_path))
    retries = [sale("a", revenue_usd=n + 0.5, batch_at=TUESDAY) for n in range(25_000)]
    late_rows = [
        sale("a", date=datetime(2024, 1, 2), region=region)
        for region in (None, "APAC", "A")
    ]
    steps = [
        (retries, (date(2024, 1, 7), "EMEA", 1, 24_999.5)),
        (late_rows, (date(2024, 1, 2), "APAC", 1, 24_999.5)),
        (late_rows + retries[:3], (date(2024, 1, 2), "APAC", 1, 24_999.5)),
    ]
    for index, (rows, expected) in enumerate(steps):
        write_file(f"{landing.plain_path(table)}/{index}.parquet", table, rows)
        query = revenue.track_revenue(warehouse, read_stream(landing, table))
        query.awaitTermination()
        assert collect_sorted_rows(revenue.daily_revenue(warehouse)) == [expected]
        assert [op.operatorName for op in query.lastProgress.stateOperators] == [
            "stateStoreSave"
        ]
