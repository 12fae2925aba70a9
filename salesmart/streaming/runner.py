"""Helpers for streaming from the landing zone and writing micro-batches exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from posixpath import split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.files import HadoopFiles
from salesmart.operators.scratch import reliable_checkpoint
from salesmart.session import get_local_defaults
from salesmart.sources.tables import STAGING, Partition, Table
from salesmart.sources.warehouse import Warehouse

# Per-transaction state eventually exceeds the JVM heap, so store it on disk with RocksDB.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Takes a micro-batch and its batch ID. Must be idempotent, as a batch is replayed after a crash.
MicroBatchWriter = Callable[[DataFrame, int], object]

MICRO_BATCH_COLUMN = "micro_batch"


def define_stream_table(name: str, columns: Mapping[str, str]) -> Table:
    """Define a staging table for `append_once`, partitioned by micro-batch ID."""
    all_columns = {**columns, MICRO_BATCH_COLUMN: "bigint"}
    return Table(
        STAGING, name, all_columns, Partition(MICRO_BATCH_COLUMN, MICRO_BATCH_COLUMN)
    )


def append_once(
    warehouse: Warehouse, table: Table, rows: DataFrame, number: int
) -> DataFrame:
    """Idempotently append a micro-batch as its own partition, which a replay overwrites."""
    return warehouse.replace_partitions(
        table, rows.withColumn(MICRO_BATCH_COLUMN, F.lit(number))
    )


def replace_once(
    warehouse: Warehouse, table: Table, rows: DataFrame, number: int
) -> DataFrame:
    """Overwrite a table with `rows` derived from it, unless the micro-batch was already applied."""
    existing_df = warehouse.read(table)
    if existing_df.where(F.col(MICRO_BATCH_COLUMN) == number).isEmpty():
        return warehouse.replace(
            table, rows.withColumn(MICRO_BATCH_COLUMN, F.lit(number))
        )
    return existing_df


def read_stream(
    landing_zone: Warehouse, table: Table, max_files: int | None = None
) -> DataFrame:
    """Read the table's files as a stream, optionally limited to `max_files` per micro-batch."""
    path = landing_zone.plain_path(table)
    if HadoopFiles(landing_zone.spark, path).is_file(path):
        # The file source requires a directory or glob, so convert a single file path to a glob.
        path = "{}/{{{}}}".format(*split(path))
    reader = landing_zone.spark.readStream.schema(table.schema)
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(path)


def for_each_batch(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    write_batch: MicroBatchWriter,
    every: str | None,
) -> StreamingQuery:
    """Start an append-mode query that passes each micro-batch to `write_batch`."""
    return _start_query(warehouse, name, rows, write_batch, every, "append")


def for_each_update(
    warehouse: Warehouse,
    name: str,
    aggregated_df: DataFrame,
    write_batch: MicroBatchWriter,
    every: str | None,
    settings: Mapping[str, str] | None = None,
    reduce_updates: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch's updated groups to `write_batch`.

    `settings` apply to this query only and do not override values already set on the session.
    `reduce_updates` reduces the groups to what `write_batch` needs before they are checkpointed.
    """

    def checkpoint_and_write(updates_df: DataFrame, batch_id: int) -> None:
        # Computing the updates commits the state, so they must be fully materialized exactly once,
        # even on a replay where `write_batch` is a no-op.
        write_batch(reliable_checkpoint(reduce_updates(updates_df)), batch_id)

    with _session_defaults(warehouse.spark, settings or {}):
        return _start_query(
            warehouse, name, aggregated_df, checkpoint_and_write, every, "update"
        )


def _start_query(
    warehouse: Warehouse,
    name: str,
    rows: DataFrame,
    write_batch: MicroBatchWriter,
    every: str | None,
    output_mode: str,
) -> StreamingQuery:
    """Start a query with its checkpoint inside the warehouse, as the two must stay consistent."""
    warehouse.recover()
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}")
        .trigger(**trigger)
    )
    with _session_defaults(warehouse.spark, get_local_defaults(warehouse.spark)):
        return writer.start()


@contextmanager
def _session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    A query copies the session config at startup, so they can be unset as soon as it has started.
    """
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
