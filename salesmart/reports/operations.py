"""Reports on the health of the mart and its upstream jobs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.numbers import percent, percent_or_zero, sum_or_zero
from salesmart.operators.frames import explode_structs, make_struct, union_all
from salesmart.sources.star import DIMENSION_KEYS, Star
from salesmart.sources.tables import SUCCESS


def quality_trend(
    validation_log: DataFrame, prior_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Compute each check's daily failure rate.

    A day is `degraded` if its rate exceeds `factor` times the rate over the preceding `prior_days`.
    """
    daily_totals = validation_log.groupBy(
        F.to_date("run_at").alias("day"), "check_name"
    ).agg(
        F.count("*").alias("runs"),
        F.sum("records_checked").alias("records_checked"),
        F.sum("records_failed").alias("records_failed"),
    )
    window = Window.partitionBy("check_name").orderBy(F.unix_date("day"))
    prior_window = window.rangeBetween(-prior_days, -1)
    failed = F.col("records_failed")
    checked = F.col("records_checked")
    is_degraded = F.col("failure_rate") > factor * F.col("prior_rate")
    return daily_totals.withColumns(
        {
            "failure_rate": percent_or_zero(failed, checked),
            "prior_rate": percent(
                F.sum(failed).over(prior_window), F.sum(checked).over(prior_window)
            ),
        }
    ).withColumn("degraded", F.coalesce(is_degraded, F.lit(False)))


def ingestion_health(ingestion_log: DataFrame) -> DataFrame:
    """Report runs, failures, volume and freshness per source for every day since its first run."""
    succeeded = F.col("status") == SUCCESS
    metrics = {
        "runs": F.count("*"),
        "failed_runs": F.count_if(~succeeded),
        "records_loaded": F.sum("records_loaded"),
    }
    active_days = ingestion_log.groupBy(
        "source", F.to_date("run_timestamp").alias("active")
    ).agg(
        *(metric.alias(name) for name, metric in metrics.items()),
        F.max(F.when(succeeded, F.col("run_timestamp"))).alias("last_success_at"),
    )
    # Fill date gaps by expanding each active day to cover the following days with no runs.
    window = Window.partitionBy("source").orderBy("active")
    last_run_date = ingestion_log.agg(F.to_date(F.max("run_timestamp"))).scalar()
    is_active = F.col("day") == F.col("active")
    return (
        active_days.withColumns(
            {
                "last_success_at": F.max("last_success_at").over(window),
                "until": F.date_sub(F.lead("active").over(window), 1),
            }
        )
        .withColumn("until", F.coalesce("until", last_run_date))
        .withColumn("day", F.explode(F.sequence("active", "until")))
        .withColumns(
            {name: F.when(is_active, F.col(name)).otherwise(0) for name in metrics}
        )
        .select("source", "day", *metrics, "last_success_at")
    )


def mart_integrity_report(star: Star) -> DataFrame:
    """Count matched, null and orphaned foreign keys per dimension, and sum unmatched revenue.

    References to all four dimensions are counted in a single fact table scan. They are matched to
    dimension members with a union and aggregation rather than a join.
    """
    dimension_names = {
        table: table.name.removeprefix("dim_") for table in DIMENSION_KEYS
    }
    key_structs = {
        table: make_struct(dimension=F.lit(dimension_names[table]), key=F.col(key))
        for table, key in DIMENSION_KEYS.items()
    }
    fact_keys = star.facts.select(
        explode_structs(key_structs.values()), "revenue_usd", F.lit(1).alias("uses")
    )
    member_keys = [
        star.read(table).select(
            explode_structs([key_struct]), F.lit(1).alias("members")
        )
        for table, key_struct in key_structs.items()
    ]
    key_totals = (
        union_all([fact_keys, *member_keys])
        .groupBy("dimension", "key")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("members", "uses", "revenue_usd")
            )
        )
    )
    # Ensure every dimension appears in the output, even if it has no members or facts.
    placeholder_rows = star.facts.sparkSession.range(1).select(
        F.explode(F.lit(list(dimension_names.values()))).alias("dimension")
    )

    fact_count = F.col("uses")
    is_matched = F.col("members") > 0
    return (
        union_all([key_totals, placeholder_rows])
        .groupBy("dimension")
        .agg(
            sum_or_zero("members").alias("members"),
            F.count_if(fact_count == 0).alias("unused_members"),
            sum_or_zero(F.when(is_matched, fact_count)).alias("matched_facts"),
            sum_or_zero(F.when(F.isnull("key"), fact_count)).alias("null_key_facts"),
            sum_or_zero(F.when(F.isnotnull("key") & ~is_matched, fact_count)).alias(
                "orphan_facts"
            ),
            sum_or_zero(F.when(~is_matched, F.col("revenue_usd"))).alias(
                "dropped_revenue"
            ),
        )
    )
