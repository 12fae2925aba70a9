"""Detect ingestion outages: gaps of more than 24 hours between a source's successful loads.

An outage cannot fall within a single calendar day, so only each day's first and last success and
the failures outside that range matter. Only these boundary runs are stored between micro-batches,
which is enough for a late-arriving success to shorten, split or remove an outage.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.numbers import sum_or_zero
from salesmart.operators.lookup import join_lookups
from salesmart.operators.scratch import cached
from salesmart.sources.tables import REPORTS, STAGING, SUCCESS, Table
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import MICRO_BATCH_COLUMN, for_each_batch, replace_once

OUTAGES = Table(
    REPORTS,
    "live_ingestion_outages",
    {
        "source": "string",
        "last_success_at": "timestamp_ntz",
        "recovered_at": "timestamp_ntz",
        "failed_runs": "bigint",
    },
)
BOUNDARY_RUNS = Table(
    STAGING,
    "live_edge_runs",
    {
        "source": "string",
        "day": "date",
        "run_timestamp": "timestamp_ntz",
        "succeeded": "boolean",
        "runs": "bigint",
        "first_success": "timestamp_ntz",
        "last_success": "timestamp_ntz",
        MICRO_BATCH_COLUMN: "bigint",
    },
)
_SOURCE_DAY_KEYS = ("source", "day")


def track_outages(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update `OUTAGES` as ingestion log rows arrive, in any order."""

    def update_outages(batch_df: DataFrame, batch_id: int) -> None:
        state_df = warehouse.read(BOUNDARY_RUNS).select(batch_df.columns)
        with cached(state_df.unionByName(batch_df)) as runs_df:
            boundary_runs_df = replace_once(
                warehouse, BOUNDARY_RUNS, _filter_boundary_runs(runs_df), batch_id
            )
        warehouse.replace(OUTAGES, _detect_outages(boundary_runs_df))

    run_events_df = log.select(
        "source",
        F.to_date("run_timestamp").alias("day"),
        "run_timestamp",
        (F.col("status") == SUCCESS).alias("succeeded"),
        F.lit(1).alias("runs"),
    )
    return for_each_batch(
        warehouse, "track_outages", run_events_df, update_outages, every
    )


def _filter_boundary_runs(runs_df: DataFrame) -> DataFrame:
    """Drop runs that fall strictly between a source's first and last success of the day."""
    run_timestamp = F.col("run_timestamp")
    success_bounds_df = (
        runs_df.where("succeeded")
        .groupBy(*_SOURCE_DAY_KEYS)
        .agg(
            F.min(run_timestamp).alias("first_success"),
            F.max(run_timestamp).alias("last_success"),
        )
    )
    is_between_successes = (run_timestamp > F.col("first_success")) & (
        run_timestamp < F.col("last_success")
    )
    return (
        join_lookups(runs_df, {_SOURCE_DAY_KEYS: success_bounds_df})
        .where(F.isnull("first_success") | ~is_between_successes)
        .groupBy(
            *(
                name
                for name in BOUNDARY_RUNS.columns
                if name not in ("runs", MICRO_BATCH_COLUMN)
            )
        )
        .agg(F.sum("runs").alias("runs"))
    )


def _detect_outages(boundary_runs_df: DataFrame) -> DataFrame:
    """Find outages, aggregating to one row per source and day before applying window functions."""
    run_timestamp = F.col("run_timestamp")
    run_count = F.col("runs")
    is_early_failure = F.isnull("first_success") | (
        run_timestamp < F.col("first_success")
    )
    daily_df = boundary_runs_df.groupBy(
        *_SOURCE_DAY_KEYS, "first_success", "last_success"
    ).agg(
        sum_or_zero(F.when(is_early_failure, run_count)).alias("early_failures"),
        sum_or_zero(F.when(run_timestamp > F.col("last_success"), run_count)).alias(
            "late_failures"
        ),
    )
    source_window = Window.partitionBy("source").orderBy("day")
    cumulative_failures = F.sum(F.col("early_failures") + F.col("late_failures")).over(
        source_window
    )
    prior_failures = F.col("failures_before")
    return (
        daily_df.withColumn(
            "failures_before", cumulative_failures - F.col("late_failures")
        )
        .where(F.isnotnull("first_success"))
        .select(
            "source",
            F.lag("last_success").over(source_window).alias("last_success_at"),
            F.col("first_success").alias("recovered_at"),
            (prior_failures - F.lag(prior_failures).over(source_window)).alias(
                "failed_runs"
            ),
        )
        .where(
            F.col("recovered_at") - F.col("last_success_at")
            > F.expr("INTERVAL 24 HOURS")
        )
    )
