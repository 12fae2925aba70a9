"""Live daily revenue per region, in which a correction replaces the earlier amount.

Spark's state store holds the versions of each sale with the time at which they were seen. When new
versions arrive, the stream retracts the sale's previous contribution and adds the updated one, so
the daily totals change by the delta. A micro-batch therefore reads state only for the IDs it
contains. An ID's state grows with each delivery, but not with duplicates within one micro-batch.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import reverse_time_key
from salesmart.functions.rules import UNKNOWN
from salesmart.operators.frames import explode_structs, make_struct
from salesmart.plans.transactions import TIEBREAK_COLUMNS, valid_transactions
from salesmart.sources.tables import REPORTS, Table
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import (
    MICRO_BATCH_COLUMN,
    ROCKSDB_STATE_SETTINGS,
    for_each_update,
    replace_once,
)

# Use decimals so that retractions are exact and no rounding error accumulates over time.
DAILY_REVENUE = Table(
    REPORTS,
    "live_daily_revenue",
    {
        "date": "date",
        "region_name": "string",
        "order_count": "bigint",
        "rev": "decimal(38, 10)",
        MICRO_BATCH_COLUMN: "bigint",
    },
)
_AMOUNT_TYPE = "decimal(18, 10)"
# Tiebreak columns after revenue cannot affect which date, region or revenue is selected.
_TIEBREAK_THROUGH_REVENUE = TIEBREAK_COLUMNS[
    : TIEBREAK_COLUMNS.index("revenue_usd") + 1
]


def track_revenue(
    warehouse: Warehouse, rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `DAILY_REVENUE`, handling out-of-order rows and split source batches."""

    def apply_deltas(deltas_df: DataFrame, batch_id: int) -> None:
        known_region_df = deltas_df.where(F.col("region_name") != UNKNOWN)
        totals_df = _aggregate_by_day(
            warehouse.read(DAILY_REVENUE)
            .drop(MICRO_BATCH_COLUMN)
            .unionByName(known_region_df)
        )
        replace_once(
            warehouse,
            DAILY_REVENUE,
            totals_df.where(F.col("order_count") > 0),
            batch_id,
        )

    signed_versions = explode_structs(
        make_struct(versions=F.col(name), sign=F.lit(sign))
        for name, sign in (("before", -1), ("after", 1))
    )
    entries = (
        _build_version_histories(_preaggregate_versions(rows))
        .select(signed_versions)
        .where(F.size("versions") > 0)
    )
    return for_each_update(
        warehouse,
        "track_revenue",
        entries.select(_build_signed_entry()),
        apply_deltas,
        every,
        ROCKSDB_STATE_SETTINGS,
        _aggregate_by_day,
    )


def daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the current totals, casting revenue to double to match the rest of the library."""
    totals_df = warehouse.read(DAILY_REVENUE).drop(MICRO_BATCH_COLUMN)
    return totals_df.withColumn("rev", F.col("rev").cast("double"))


def _preaggregate_versions(rows: DataFrame) -> DataFrame:
    """Keep each ID's earliest and latest version per Arrow batch to reduce hot-key skew."""

    def select_earliest_and_latest(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiebreak_keys = [(name, "descending") for name in _TIEBREAK_THROUGH_REVENUE]
        for batch in batches:
            selected_indices = []
            for direction in ("ascending", "descending"):
                sorted_indices = pc.sort_indices(
                    batch, [("batch_at", direction), *tiebreak_keys]
                )
                ids = batch["transaction_id"].take(sorted_indices)
                selected_indices.append(
                    sorted_indices.take(pc.index_in(ids.unique(), ids))
                )
            yield batch.take(pa.concat_arrays(selected_indices).unique())

    versions_df = valid_transactions(rows).select(
        "transaction_id", "batch_at", *_TIEBREAK_THROUGH_REVENUE
    )
    return versions_df.mapInArrow(select_earliest_and_latest, versions_df.schema)


def _build_version_histories(versions_df: DataFrame) -> DataFrame:
    """Return each updated ID's version history `before` and `after` the current micro-batch.

    In a stream, `current_timestamp` is the micro-batch timestamp and is stable across replays.
    """
    batch_timestamp = F.current_timestamp()
    return (
        versions_df.withColumn("seen_at", batch_timestamp)
        .groupBy("transaction_id")
        .agg(
            F.collect_set(
                F.struct("batch_at", *_TIEBREAK_THROUGH_REVENUE, "seen_at")
            ).alias("after")
        )
        .select(
            F.filter(
                "after", lambda version: version["seen_at"] != batch_timestamp
            ).alias("before"),
            "after",
        )
    )


def _build_signed_entry() -> list[Column]:
    """Resolve `versions` to one sale, as an addition or a retraction depending on `sign`."""

    def earliest_version_key(version: Column) -> Column:
        return make_struct(
            early=reverse_time_key(version["batch_at"]),
            **{name: version[name] for name in _TIEBREAK_THROUGH_REVENUE}
        )

    earliest = F.array_max(F.transform("versions", earliest_version_key))
    latest = F.array_max("versions")
    return [
        earliest["date"].cast("date").alias("date"),
        earliest["region"].alias("region_name"),
        F.col("sign").alias("order_count"),
        (F.col("sign") * latest["revenue_usd"]).cast(_AMOUNT_TYPE).alias("rev"),
    ]


def _aggregate_by_day(entries: DataFrame) -> DataFrame:
    return entries.groupBy("date", "region_name").agg(
        F.sum("order_count").alias("order_count"), F.sum("rev").alias("rev")
    )
