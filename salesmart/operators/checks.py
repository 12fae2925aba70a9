"""Data quality checks, and a runner that evaluates a suite of them per group of rows."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.numbers import percent_or_zero, sum_or_zero
from salesmart.operators.actions import SPARK_ERRORS, error_summary
from salesmart.operators.frames import explode_structs, make_struct, union_all
from salesmart.operators.scratch import reliable_checkpoint

logger = logging.getLogger(__name__)


def _score_struct(name: str, checked_count: Column, failed_count: Column) -> Column:
    return make_struct(
        check_name=F.lit(name),
        records_checked=checked_count,
        records_failed=failed_count,
    )


def _aggregate_scores(
    rows: DataFrame, by: str, score_exprs: Sequence[Column]
) -> DataFrame:
    return rows.groupBy(by).agg(explode_structs(score_exprs))


def _predicate(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


@dataclass(frozen=True, eq=False)
class RowCheck:
    """Check rows matching `applies` and fail those matching `fails`. Both accept SQL strings."""

    name: str
    fails: Column | str
    applies: Column | str = "true"

    def aggregate(self) -> Column:
        """Return the check as one aggregate expression so that row checks can share a scan."""
        applies = _predicate(self.applies)
        return _score_struct(
            self.name, F.count_if(applies), F.count_if(applies & _predicate(self.fails))
        )

    def score(self, rows: DataFrame, by: str) -> DataFrame:
        """Return the checked and failed counts for each value of `by`."""
        return _aggregate_scores(rows, by, [self.aggregate()])


@dataclass(frozen=True, eq=False)
class UniqueCheck:
    """Check all rows for uniqueness; each duplicated non-null value counts as one failure."""

    name: str
    column: str

    def score(self, rows: DataFrame, by: str) -> DataFrame:
        """Return the checked and failed counts for each value of `by`."""
        counts_df = rows.groupBy(by, F.col(self.column).alias("value")).count()
        is_duplicate = F.isnotnull("value") & (F.col("count") > 1)
        return _aggregate_scores(
            counts_df,
            by,
            [_score_struct(self.name, F.sum("count"), F.count_if(is_duplicate))],
        )


@dataclass(frozen=True, eq=False)
class LookupCheck:
    """Check referential integrity: non-null values must exist in `table.table_column`."""

    name: str
    column: str
    table: DataFrame
    table_column: str

    def score(self, rows: DataFrame, by: str) -> DataFrame:
        """Return the checked and failed counts for each value of `by`, aggregating before the join."""
        counts_df = rows.groupBy(by, F.col(self.column).alias("value")).count()
        lookup_df = self.table.select(
            F.col(self.table_column).alias("known")
        ).distinct()
        checked_count = F.when(F.isnotnull("value"), F.col("count"))
        failed_count = F.when(F.isnull("known"), checked_count)
        return _aggregate_scores(
            counts_df.join(lookup_df, F.col("value") == F.col("known"), "left"),
            by,
            [
                _score_struct(
                    self.name, sum_or_zero(checked_count), sum_or_zero(failed_count)
                )
            ],
        )


Check = RowCheck | UniqueCheck | LookupCheck


@dataclass(frozen=True)
class SuiteResult:
    """`scores` has one row per group and executed check; `broken` maps skipped checks to errors."""

    scores: DataFrame
    broken: dict[str, str]


def run_suite(rows: DataFrame, suite: Sequence[Check], by: str) -> SuiteResult:
    """Score `rows` for each value of `by`. A check that cannot run is reported and skipped.

    Analysis errors are caught before any data is read. If the combined query then fails at
    runtime, each check is run separately to isolate the cause. Errors from reading the input are
    raised rather than attributed to a check.
    """
    errors: dict[str, str] = {}

    def can_run(check: Check, execute: bool) -> bool:
        try:
            check_df = check.score(rows, by)
            if execute:
                _force_evaluation(check_df)
        except SPARK_ERRORS as error:
            errors[check.name] = error_summary(error)
            logger.warning("Skipping check %s: %s", check.name, errors[check.name])
            return False
        return True

    resolved_checks = [check for check in suite if can_run(check, execute=False)]
    try:
        scores_df = reliable_checkpoint(_score_checks_fused(rows, resolved_checks, by))
    except SPARK_ERRORS:
        _force_evaluation(rows)
        runnable_checks = [
            check for check in resolved_checks if can_run(check, execute=True)
        ]
        scores_df = reliable_checkpoint(_score_checks_fused(rows, runnable_checks, by))
    failure_rate = percent_or_zero(F.col("records_failed"), F.col("records_checked"))
    return SuiteResult(scores_df.withColumn("failure_rate", failure_rate), errors)


def _force_evaluation(rows: DataFrame) -> None:
    rows.write.format("noop").mode("append").save()


def _score_checks_fused(rows: DataFrame, suite: Sequence[Check], by: str) -> DataFrame:
    if not suite:
        return RowCheck("", "false").score(rows.limit(0), by)
    row_aggs = [check.aggregate() for check in suite if isinstance(check, RowCheck)]
    other_dfs = [
        check.score(rows, by) for check in suite if not isinstance(check, RowCheck)
    ]
    return union_all(
        [_aggregate_scores(rows, by, row_aggs), *other_dfs] if row_aggs else other_dfs
    )
