"""Store tables as plain Parquet directories at `<root>/<area>/<table>`, readable by any tool.

Spark's overwrite mode deletes existing data before the new data is committed, and cannot read from
the path it overwrites. Writes therefore go to a temporary directory and are moved into place once
complete. Replaced data is archived under `<root>/_replaced`, which is never read and can be deleted
at any time. Each table supports only one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from posixpath import basename, split

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.actions import run_concurrently
from salesmart.operators.files import HadoopFiles
from salesmart.operators.scratch import new_scratch_path
from salesmart.sources.tables import Table, conform_table


class Warehouse:
    """Reads and writes the tables under `root`.

    Until a table is written here, reads fall back to `<root>/<table>.parquet`, then `seed`, then an
    empty DataFrame. Fallback sources are never modified: their rows are copied on first write.
    A DataFrame read from a table becomes invalid once its underlying files are replaced.
    """

    def __init__(self, spark: SparkSession, root: str, seed: "Warehouse | None" = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._seed = seed
        self._files = HadoopFiles(spark, root)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open an existing warehouse. A missing path raises rather than reading as empty tables."""
        warehouse = cls(spark, root)
        if not warehouse._files.exists(root):
            raise FileNotFoundError(f"no such folder: {root}")
        return warehouse

    @classmethod
    def new(cls, spark: SparkSession, seed: "Warehouse | None" = None) -> "Warehouse":
        """A warehouse in a new folder under `spark.checkpoint.dir`."""
        return cls(spark, new_scratch_path(spark, "warehouse"), seed)

    def branch(self) -> "Warehouse":
        """Create a copy-on-write warehouse seeded from this one, which is left unchanged."""
        return Warehouse.new(self.spark, seed=self)

    def path(self, table: Table) -> str:
        """Return the table's directory, which contains only its current data."""
        return f"{self.root}/{table.area}/{table.name}"

    def plain_path(self, table: Table) -> str:
        """Return the Parquet file or directory path where external systems deliver the table."""
        return f"{self.root}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written to this warehouse."""
        return any(
            map(
                self._files.exists,
                (self.path(table), _get_hidden_sibling_path(self.path(table))),
            )
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows using its declared schema."""
        if self.exists(table):
            return self._scan(table, self.path(table)).select(*table.columns)
        if self._files.exists(self.plain_path(table)):
            return self._scan(table, self.plain_path(table))
        return self._seed.read(table) if self._seed else table.empty(self.spark)

    def create(self, *tables: Table) -> None:
        """Create any missing tables, populating them from their fallback source if there is one."""
        missing_tables = [table for table in tables if not self.exists(table)]
        writes = [
            partial(self._write_whole, t, _rebalance_partitions(t, self.read(t)))
            for t in missing_tables
        ]
        run_concurrently(self.spark, *writes)

    def compact(self, table: Table) -> None:
        """Rewrite the table to compact small files."""
        self.replace(table, self.read(table).hint("rebalance"))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df` and return the written rows."""
        self._write_whole(table, _rebalance_partitions(table, df))
        return self.read(table)

    def replace_partitions(
        self, table: Table, df: DataFrame, gather: bool = True
    ) -> DataFrame:
        """Overwrite the partitions present in `df` and return the written rows.
        This operation is idempotent.

        With `gather=False`, the shuffle is skipped and each task writes one file per table
        partition it has rows for. Use this when the rows are already colocated by partition.
        """
        self._take_over(table)
        with self._draft(
            table, _rebalance_partitions(table, df) if gather else df
        ) as temp_dir:
            partition_names = [
                basename(directory) for directory in self._files.glob(f"{temp_dir}/*=*")
            ]
            for name in partition_names:
                self._swap(f"{temp_dir}/{name}", f"{self.path(table)}/{name}")
        return self._part_of(table, partition_names)

    def rewrite(
        self,
        table: Table,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        gather: bool = True,
    ) -> None:
        """Rewrite the partitions present in `affected_df` by applying `transform` to their rows.

        Other partitions are not read or written, except on the table's first write. `transform`
        must not leave a partition empty. See `replace_partitions` for `gather`.
        """
        if not self.exists(table):
            df = transform(self.read(table))
            self._write_whole(table, _rebalance_partitions(table, df) if gather else df)
            return
        name, expression = table.partition
        if partition_values := [
            value
            for (value,) in affected_df.selectExpr(expression).distinct().collect()
        ]:
            existing_df = self._scan(table, self.path(table)).where(
                F.col(name).isin(partition_values)
            )
            self.replace_partitions(
                table, transform(existing_df.select(*table.columns)), gather
            )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table as new files and return only the newly written rows."""
        self._take_over(table)
        with self._draft(table, _rebalance_partitions(table, df)) as temp_dir:
            files = self._files.glob(
                temp_dir + ("/*=*/part-*" if table.partition else "/part-*")
            )
            relative_paths = [
                file.partition(f"{basename(temp_dir)}/")[2] for file in files
            ]
            for path in relative_paths:
                self._files.move(f"{temp_dir}/{path}", f"{self.path(table)}/{path}")
        return self._part_of(table, relative_paths)

    def recover(self) -> None:
        """Restore or archive backup directories left by a crashed job. Called at job startup."""
        for pattern in ("[!_]*/.*", "[!_]*/*/.*=*"):
            for backup_path in self._files.glob(f"{self.root}/{pattern}"):
                if not self._files.is_file(backup_path):
                    parent_dir, name = split(backup_path)
                    self._settle(f"{parent_dir}/{name[1:]}")

    def _write_whole(self, table: Table, df: DataFrame) -> None:
        with self._draft(table, df) as temp_dir:
            if table.partition and not self._files.glob(f"{temp_dir}/*=*"):
                # Write an empty file so that other readers can infer the schema.
                table.empty(self.spark).write.parquet(
                    f"{temp_dir}/{table.partition.name}=0"
                )
            self._swap(temp_dir, self.path(table))

    def _take_over(self, table: Table) -> None:
        if self._has_starting_rows(table):
            self.create(table)

    def _has_starting_rows(self, table: Table) -> bool:
        seed = self._seed
        return self._files.exists(self.plain_path(table)) or (
            seed is not None and (seed.exists(table) or seed._has_starting_rows(table))
        )

    def _scan(self, table: Table, *paths: str, **options: str) -> DataFrame:
        return self.spark.read.schema(table.schema).options(**options).parquet(*paths)

    def _part_of(self, table: Table, relative_paths: list[str]) -> DataFrame:
        if not relative_paths:
            return table.empty(self.spark)
        paths = [f"{self.path(table)}/{path}" for path in relative_paths]
        return self._scan(table, *paths, basePath=self.path(table)).select(
            *table.columns
        )

    @contextmanager
    def _draft(self, table: Table, df: DataFrame) -> Iterator[str]:
        """Write `df` in the table's layout and yield the temporary directory, removed on exit."""
        df = conform_table(df, table)
        partition_columns = []
        if table.partition:
            name, expression = table.partition
            df = df.withColumn(name, F.expr(expression))
            df = df.sortWithinPartitions(name, *table.cluster_by)
            partition_columns = [name]
        temp_dir = f"{self.root}/_drafts/{uuid.uuid4().hex}"
        try:
            df.write.parquet(
                temp_dir, partitionBy=partition_columns or None, compression="zstd"
            )
            yield temp_dir
        finally:
            self._files.remove(temp_dir)

    def _swap(self, source: str, target: str) -> None:
        self._settle(target)
        if self._files.exists(target):
            self._files.move(target, _get_hidden_sibling_path(target))
        self._files.move(source, target)
        self._settle(target)

    def _settle(self, target: str) -> None:
        """Archive any backup of `target` if `target` exists; otherwise restore the backup."""
        if self._files.exists(_get_hidden_sibling_path(target)):
            archive_path = (
                f"{self.root}/_replaced/{basename(target)}-{uuid.uuid4().hex}"
            )
            self._files.move(
                _get_hidden_sibling_path(target),
                archive_path if self._files.exists(target) else target,
            )


def _rebalance_partitions(table: Table, df: DataFrame) -> DataFrame:
    """Rebalance so each small partition writes one file and skewed ones are split across tasks."""
    if not table.partition:
        return df
    name, expression = table.partition
    return (
        conform_table(df, table)
        .withColumn(name, F.expr(expression))
        .hint("rebalance", name)
    )


def _get_hidden_sibling_path(path: str) -> str:
    """Return the dot-prefixed sibling of `path`, which readers ignore."""
    return "{}/.{}".format(*split(path))
