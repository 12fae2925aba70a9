"""Ingest landed batches and feed responses into staging, logging each load once."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import timestamp_literal
from salesmart.functions.rules import EXPECTED_RECORDS, revenue
from salesmart.operators.actions import SPARK_ERRORS, error_summary, run_concurrently
from salesmart.operators.frames import union_all
from salesmart.operators.lookup import join_lookups
from salesmart.operators.merge import filter_new_rows, replace_by_key
from salesmart.operators.scratch import cached, materialize
from salesmart.sources import tables
from salesmart.sources.indicators import flatten_indicator, parse_indicator_payloads
from salesmart.sources.prices import get_latest_prices, parse_price_payloads
from salesmart.sources.records import OK, parse_records
from salesmart.sources.tables import STAGING, TRANSACTION_COLUMNS, Table
from salesmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# One row per processed batch or feed response. `problem` is set if it was unusable.
RECEIPTS = Table(
    STAGING,
    "ingestion_receipts",
    {
        "source": "string",
        "sent_at": "timestamp_ntz",
        "records": "bigint",
        "payload_id": "bigint",
        "symbol": "string",
        "problem": "string",
    },
)

CONFORMED_RECORDS = Table(
    STAGING, "conformed_records", {"record_id": "bigint", **TRANSACTION_COLUMNS}
)
NONCONFORMING_RECORDS = Table(
    STAGING,
    "nonconforming_records",
    {**CONFORMED_RECORDS.columns, "status": "string", "body": "string"},
)


@dataclass(frozen=True)
class IngestionResult:
    """The receipts, log rows and errors from one or more loads."""

    receipts: DataFrame
    log: DataFrame
    errors: tuple[str, ...] = ()


def ingest(
    warehouse: Warehouse,
    transactions: DataFrame | None = None,
    prices: DataFrame | None = None,
    indicators: DataFrame | None = None,
) -> IngestionResult:
    """Stage new data from the given landing tables concurrently, and log each load.

    Input that already has a receipt is skipped before parsing. Receipts are written last, so an
    interrupted job can be completed by rerunning it. If a source fails, its staged rows are
    preserved, the error is logged and the other sources continue.
    """
    sources = [
        (
            transactions,
            _stage_batches,
            tables.TRANSACTIONS_SOURCE,
            tables.STAGED_TRANSACTIONS,
        ),
        (prices, _refresh_prices, tables.PRICES_SOURCE, tables.DAILY_PRICES),
        (indicators, _refresh_gdp_growth, tables.INDICATORS_SOURCE, tables.GDP_GROWTH),
    ]
    steps = [
        partial(_try_ingest_source, warehouse, *source)
        for source in sources
        if source[0] is not None
    ]
    if not steps:
        raise ValueError("give at least one source to ingest")
    warehouse.recover()
    *results, _ = run_concurrently(
        warehouse.spark, *steps, partial(warehouse.create, tables.INGESTION_LOG)
    )
    combined = _combine_results(results)
    if not (_warn_and_count_receipts(combined.receipts) or combined.errors):
        return combined
    log_df = warehouse.append(tables.INGESTION_LOG, combined.log)
    return IngestionResult(
        warehouse.append(RECEIPTS, combined.receipts), log_df, combined.errors
    )


def receipts(warehouse: Warehouse, source: str) -> DataFrame:
    """Return the receipts for the batches or responses already processed from `source`."""
    return warehouse.read(RECEIPTS).where(F.col("source") == source)


def check_batch_volume(
    batches: DataFrame, expected: int = EXPECTED_RECORDS
) -> DataFrame:
    """Return each batch's row count and whether it is below `expected`."""
    return batches.groupBy("batch_at").agg(
        F.count("*").alias("records"),
        F.lit(expected).cast("bigint").alias("expected"),
        (F.count("*") < expected).alias("is_short"),
    )


def stage_records(warehouse: Warehouse, records_df: DataFrame) -> DataFrame:
    """Stage the JSON records that match the schema and quarantine the rest with their raw body.

    Returns every record as written, with its status.
    """
    with cached(parse_records(records_df)) as parsed_df:
        is_ok = F.col("status") == OK
        conformed_df, nonconforming_df = run_concurrently(
            warehouse.spark,
            partial(warehouse.replace, CONFORMED_RECORDS, parsed_df.where(is_ok)),
            partial(warehouse.replace, NONCONFORMING_RECORDS, parsed_df.where(~is_ok)),
        )
    return conformed_df.withColumn("status", F.lit(OK)).unionByName(
        nonconforming_df.drop("body")
    )


def _try_ingest_source(
    warehouse: Warehouse,
    landed: DataFrame,
    stage: Callable[[Warehouse, DataFrame, DataFrame], IngestionResult],
    source: str,
    table: Table,
) -> IngestionResult:
    try:
        result = stage(warehouse, landed, receipts(warehouse, source))
    except SPARK_ERRORS as error:
        result = _build_failure_result(
            warehouse.spark, source, F.localtimestamp(), error
        )
    warehouse.create(table)
    return result


def _stage_batches(
    warehouse: Warehouse, landed: DataFrame, earlier: DataFrame
) -> IngestionResult:
    """Store all new batches for downstream stages, and keep the latest overall in the staging table."""
    processed_df = earlier.select(F.col("sent_at").alias("batch_at"))
    result = _ingest_batches_in_order(
        warehouse, join_lookups(landed, {"batch_at": processed_df}, "anti")
    )
    if (
        latest_time := _get_latest_time_unless_stale(result.receipts, earlier)
    ) is not None:
        received_df = warehouse.read(tables.RECEIVED_TRANSACTIONS)
        warehouse.replace(
            tables.STAGED_TRANSACTIONS,
            received_df.where(F.col("batch_at") == latest_time),
        )
    return result


def _ingest_batches_in_order(
    warehouse: Warehouse, batches: DataFrame
) -> IngestionResult:
    """Ingest all batches in one job, falling back to one at a time and stopping at the first failure.

    Later batches also remain pending: if they were loaded first, retrying the failed batch would
    overwrite their corrections.
    """
    try:
        return _write_received_batches(warehouse, batches)
    except SPARK_ERRORS as error:
        logger.warning("Staging the batches one by one after: %s", error_summary(error))
        if batches.isEmpty():
            raise

    results = []
    while earliest_time := batches.agg(F.min("batch_at").cast("string")).first()[0]:
        batch_at = timestamp_literal(earliest_time)
        try:
            results.append(
                _write_received_batches(
                    warehouse, batches.where(F.col("batch_at") == batch_at)
                )
            )
        except SPARK_ERRORS as error:
            results.append(
                _build_failure_result(
                    warehouse.spark, tables.TRANSACTIONS_SOURCE, batch_at, error
                )
            )
            break
        batches = batches.where(F.col("batch_at") > batch_at)
    return _combine_results(results)


def _write_received_batches(
    warehouse: Warehouse, batches: DataFrame
) -> IngestionResult:
    enriched_df = batches.withColumn("revenue_usd", revenue())
    written_df = warehouse.replace_partitions(
        tables.RECEIVED_TRANSACTIONS, enriched_df, gather=False
    )
    batch_sizes_df = materialize(
        written_df.groupBy("batch_at").count().toDF("sent_at", "records")
    )
    return _build_success_result(
        tables.TRANSACTIONS_SOURCE, batch_sizes_df, loads=batch_sizes_df
    )


def _refresh_prices(
    warehouse: Warehouse, landed: DataFrame, earlier: DataFrame
) -> IngestionResult:
    """Replace each symbol's prices with its latest valid response, unless that was already ingested."""
    parsed_df = materialize(parse_price_payloads(_get_new_responses(landed, earlier)))
    # Include previous responses without their bars, so a symbol yields no rows if one is still the latest.
    previous_df = earlier.withColumnRenamed("sent_at", "fetched_at")
    incoming_df = get_latest_prices(union_all([parsed_df, previous_df]))
    replace_prices = partial(replace_by_key, incoming=incoming_df, key="symbol")
    warehouse.rewrite(tables.DAILY_PRICES, incoming_df, replace_prices)
    processed_df = parsed_df.withColumns(
        {"sent_at": F.col("fetched_at"), "records": F.array_size("bars")}
    )
    return _build_success_result(
        tables.PRICES_SOURCE,
        processed_df,
        loads=processed_df.where(F.isnull("problem")),
    )


def _refresh_gdp_growth(
    warehouse: Warehouse, landed: DataFrame, earlier: DataFrame
) -> IngestionResult:
    """Overwrite the GDP growth table with all landed pages of the latest non-empty fetch."""
    processed_df = materialize(
        parse_indicator_payloads(_get_new_responses(landed, earlier)).select(
            F.col("fetched_at").alias("sent_at"),
            F.array_size("figures").alias("records"),
            "payload_id",
            "problem",
        )
    )
    if (
        latest_time := _get_latest_time_unless_stale(processed_df, earlier)
    ) is not None:
        pages_df = landed.where(F.col("fetched_at") == latest_time)
        warehouse.replace(tables.GDP_GROWTH, flatten_indicator(pages_df))
    loads = (
        processed_df.where("records > 0")
        .groupBy("sent_at")
        .agg(F.sum("records").alias("records"))
    )
    return _build_success_result(tables.INDICATORS_SOURCE, processed_df, loads)


def _get_new_responses(landed: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return the responses without a receipt, repartitioned for parallel parsing.

    They are concentrated in the last few files of the landing table, and parsing costs far more
    than the shuffle. The partition count is explicit because Spark would size partitions by bytes.
    """
    num_partitions = int(landed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return filter_new_rows(landed, earlier, "payload_id").repartition(
        num_partitions, "payload_id"
    )


def _get_latest_time_unless_stale(
    new_receipts_df: DataFrame, earlier: DataFrame
) -> Column | None:
    """Return the timestamp of the latest non-empty delivery if it is new, otherwise None."""
    deliveries_df = union_all(
        [new_receipts_df.withColumn("is_new", F.lit(True)), earlier]
    ).where("records > 0")
    sorted_df = deliveries_df.orderBy(F.desc("sent_at"), F.desc_nulls_last("is_new"))
    latest_row = sorted_df.select(
        F.col("sent_at").cast("string").alias("time"), "is_new"
    ).first()
    return (
        timestamp_literal(latest_row.time) if latest_row and latest_row.is_new else None
    )


def _warn_and_count_receipts(receipts_df: DataFrame) -> int:
    """Warn about low-volume batches and invalid responses, and return the number of new receipts."""
    is_low_volume = (F.col("source") == tables.TRANSACTIONS_SOURCE) & (
        receipts_df.records < EXPECTED_RECORDS
    )
    total, num_low_volume, num_invalid = receipts_df.agg(
        F.count("*"), F.count_if(is_low_volume), F.count("problem")
    ).first()
    if num_low_volume:
        logger.warning(
            "%d batches brought fewer than %d records", num_low_volume, EXPECTED_RECORDS
        )
    if num_invalid:
        logger.warning(
            "%d responses could not be used; %s lists them", num_invalid, RECEIPTS.name
        )
    return total


def _build_success_result(
    source: str, processed_df: DataFrame, loads: DataFrame
) -> IngestionResult:
    """Build receipts for everything in `processed_df`, and log rows for the successful `loads`."""
    log_df = loads.select(
        F.col("sent_at").alias("run_timestamp"),
        F.lit(source).alias("source"),
        F.col("records").cast("bigint").alias("records_loaded"),
        F.lit(tables.SUCCESS).alias("status"),
    )
    with_source_df = processed_df.withColumn("source", F.lit(source))
    receipts_df = union_all([RECEIPTS.empty(processed_df.sparkSession), with_source_df])
    return IngestionResult(receipts_df.select(*RECEIPTS.columns), log_df)


def _build_failure_result(
    spark: SparkSession, source: str, timestamp: Column, error: Exception
) -> IngestionResult:
    cause = error_summary(error)
    logger.error("A load of %s failed: %s", source, cause)
    log_df = spark.range(1).select(
        timestamp.alias("run_timestamp"),
        F.lit(source).alias("source"),
        F.lit(0).alias("records_loaded"),
        F.lit(f"Failed: {cause}").alias("status"),
    )
    return IngestionResult(
        RECEIPTS.empty(spark), log_df, errors=(f"{source}: {cause}",)
    )


def _combine_results(results: list[IngestionResult]) -> IngestionResult:
    return IngestionResult(
        receipts=union_all(result.receipts for result in results),
        log=union_all(result.log for result in results),
        errors=tuple(error for result in results for error in result.errors),
    )
