"""Materialization, checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.files import HadoopFiles
from salesmart.session import is_local

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which every executor can reach.

    Only a local session may leave the setting out; it gets a folder that goes when it ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="salesmart-")
        HadoopFiles(spark, checkpoint_dir).remove_at_exit(checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back. The table is deleted on application exit.

    This truncates the lineage and gives the optimizer an accurate size, so later joins broadcast
    the result exactly when it is small.
    """
    return Scratch(rows.sparkSession).table(rows)


class Scratch:
    """Manage the scratch tables of a job with large or numerous intermediate results.

    As a context manager, it deletes its tables on exit and has Spark clean up each table's shuffle
    files as soon as the table is written. Use `materialize` for results that must outlive the
    block.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._tables: list[tuple[DataFrame, str]] = []

    def table(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to a new table under the checkpoint directory and read it back."""
        path = new_scratch_path(self._spark, "scratch")
        rows.write.parquet(path)
        HadoopFiles(self._spark, path).remove_at_exit(path)
        table_df = self._spark.read.schema(rows.schema).parquet(path)
        self._tables.append((table_df, path))
        return table_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete any of `dfs` written by this instance. They must not be read afterwards."""
        for table_df, path in self._tables:
            if any(table_df is df for df in dfs):
                HadoopFiles(self._spark, path).remove(path)

    def __enter__(self) -> "Scratch":
        self._cleanup_before = self._spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._cleanup_before)
        self.release(*(table_df for table_df, _ in self._tables))


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to reliable storage, which also fixes each row's partition assignment."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed from the lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
