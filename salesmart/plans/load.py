"""Load the data mart: dimensions first, then facts, then the audit log."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.actions import run_concurrently
from salesmart.operators.frames import union_all
from salesmart.operators.scratch import Scratch
from salesmart.plans import audit
from salesmart.plans.dimensions import load_dimensions
from salesmart.plans.facts import pending_changes, upsert_fact
from salesmart.reports.sharing import VIEW_DEFINITIONS, publish_mart
from salesmart.reports.views import register_views
from salesmart.sources.star import Star
from salesmart.sources.tables import AUDIT_LOG, FACTS, STAR_TABLES, Table
from salesmart.sources.warehouse import Warehouse


class LoadStoppedError(Exception):
    """Raised when the caller stops a load before the facts are written."""


class LateBatchError(Exception):
    """Raised when a pending batch is older than a loaded one and would overwrite its corrections."""

    def __init__(self, batch_at: str, newest_loaded: str):
        super().__init__(
            f"the batch of {batch_at} is refused: that of {newest_loaded} is loaded"
        )
        self.newest_loaded = newest_loaded


def load_batches(
    warehouse: Warehouse,
    batches: DataFrame,
    user: str = audit.LOAD_USER,
    should_stop: Callable[[], bool] | None = None,
) -> DataFrame:
    """Load `batches` into the star schema, register its views and return the new audit entries.

    Already loaded batches are skipped. A pending batch older than a loaded one raises
    `LateBatchError` before anything is written.

    The writes are idempotent and ordered to keep the mart consistent between steps, so a load
    interrupted at any point can be completed by rerunning it. `should_stop` is called after the
    dimensions are written and before fact processing starts, so callers can defer that costly step.
    """
    warehouse.recover()
    batches = audit.filter_pending_batches(warehouse, batches)
    if not _has_batches_in_order(warehouse, batches):
        warehouse.create(*STAR_TABLES, AUDIT_LOG)
        _register_star_views(warehouse)
        return AUDIT_LOG.empty(warehouse.spark)
    audit_df = _load(warehouse, batches, user, should_stop)
    logged_df, _ = run_concurrently(
        warehouse.spark,
        partial(audit.record_loads, warehouse, audit_df),
        partial(_register_star_views, warehouse),
    )
    return logged_df


def _register_star_views(warehouse: Warehouse) -> None:
    if not warehouse.exists(VIEW_DEFINITIONS):
        publish_mart(warehouse)
    register_views(Star(warehouse.read))


def _has_batches_in_order(warehouse: Warehouse, batches: DataFrame) -> bool:
    loaded_df = audit.get_loaded_batches(warehouse).toDF("loaded_at")
    oldest_pending = F.min("batch_at")
    newest_loaded = F.max("loaded_at")
    *timestamps, is_late = (
        union_all([batches.select("batch_at"), loaded_df])
        .agg(
            oldest_pending.cast("string"),
            newest_loaded.cast("string"),
            oldest_pending < newest_loaded,
        )
        .first()
    )
    if is_late:
        raise LateBatchError(*timestamps)
    return timestamps[0] is not None


def _load(
    warehouse: Warehouse,
    batches: DataFrame,
    user: str,
    should_stop: Callable[[], bool] | None,
) -> DataFrame:
    """Write the dimensions and then the facts, and return the audit entries to record."""
    facts = warehouse.read(FACTS)
    scratch = Scratch(warehouse.spark)

    def prepare_changes() -> tuple[DataFrame, DataFrame]:
        changes_df = scratch.table(pending_changes(facts, batches))
        audit_df = audit.build_audit_entries(
            facts, batches, changes_df.where("is_new"), user
        )
        return changes_df, audit.prepare_entries(warehouse, audit_df)

    write_dimensions = partial(load_dimensions, warehouse, batches)
    if should_stop is None:
        (changes_df, audit_df), _ = run_concurrently(
            warehouse.spark, prepare_changes, write_dimensions
        )
    else:
        write_dimensions()
        if should_stop():
            raise LoadStoppedError(
                "the dimensions are written; load the batches again to finish"
            )
        changes_df, audit_df = prepare_changes()
    upsert_fact(warehouse, changes_df)
    scratch.release(changes_df)
    return audit_df


def compare_row_counts(before: Star, after: Star) -> DataFrame:
    """Return each star table's row counts before and after a load, and its final distinct key count."""

    def count_rows(table: Table) -> DataFrame:
        key_col = next(iter(table.columns))
        after_counts_df = after.read(table).agg(
            F.count("*").alias("rows_after"),
            F.count_distinct(key_col).alias("distinct_keys"),
        )
        rows_before = before.read(table).agg(F.count("*")).scalar()
        return after_counts_df.select(
            F.lit(table.name).alias("table_name"), rows_before.alias("rows_before"), "*"
        )

    return union_all(map(count_rows, STAR_TABLES))
