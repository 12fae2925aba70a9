"""Streaming ingestion and routing of JSON transaction records."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import hour_start
from salesmart.functions.rules import is_valid
from salesmart.operators.actions import run_concurrently
from salesmart.operators.frames import union_all
from salesmart.operators.scratch import cached
from salesmart.sources.records import OK, parse_records
from salesmart.sources.tables import TRANSACTION_COLUMNS, TRANSACTION_RECORDS
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import append_once, for_each_batch, define_stream_table

ACCEPTED = "accepted"
REJECTED = "rejected"
UNREADABLE = "unreadable"

ACCEPTED_RECORDS = define_stream_table(
    "accepted_records",
    {"record_id": "bigint", "received_at": "timestamp_ntz", **TRANSACTION_COLUMNS},
)
QUARANTINED_RECORDS = define_stream_table(
    "quarantined_records", {**TRANSACTION_RECORDS.columns, "outcome": "string"}
)


def ingest_records(
    warehouse: Warehouse, records: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append parsed, valid records to staging and quarantine the rest with their raw body."""
    outcome = (
        F.when(F.col("status") != OK, UNREADABLE)
        .when(is_valid(), ACCEPTED)
        .otherwise(REJECTED)
    )
    is_accepted = F.col("outcome") == ACCEPTED

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        append = partial(append_once, warehouse, number=batch_id)
        with cached(
            parse_records(batch_df).withColumn("outcome", outcome)
        ) as classified_df:
            run_concurrently(
                warehouse.spark,
                partial(append, ACCEPTED_RECORDS, classified_df.where(is_accepted)),
                partial(append, QUARANTINED_RECORDS, classified_df.where(~is_accepted)),
            )

    return for_each_batch(warehouse, "ingest_records", records, route_batch, every)


def hourly_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return record counts and accepted revenue by arrival hour and outcome."""
    accepted_df = warehouse.read(ACCEPTED_RECORDS).withColumn(
        "outcome", F.lit(ACCEPTED)
    )
    return (
        union_all([accepted_df, warehouse.read(QUARANTINED_RECORDS)])
        .groupBy(hour_start("received_at").alias("hour_start"), "outcome")
        .agg(F.count("*").alias("records"), F.sum("revenue_usd").alias("revenue"))
    )
