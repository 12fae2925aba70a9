"""Source data quality reports: duplicates, rejected rows, near-duplicate keys and restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import rules
from salesmart.functions.numbers import is_finite, percent, percent_change
from salesmart.operators.frames import explode_structs, make_struct, union_all
from salesmart.operators.merge import filter_new_rows
from salesmart.plans.dimensions import KEYED_DIMENSIONS, get_existing_members
from salesmart.sources.indicators import parse_indicator_payloads
from salesmart.sources.prices import get_latest_prices, parse_price_payloads
from salesmart.sources.star import Star
from salesmart.sources.tables import INDICATORS_SOURCE, PRICES_SOURCE, RAW_TRANSACTIONS


def duplicate_id_report(batches: DataFrame) -> DataFrame:
    """Return IDs duplicated within a batch, flagging those with conflicting valid versions."""
    valid_versions = F.count_if(rules.is_valid())
    return (
        batches.where(F.isnotnull("transaction_id"))
        .withColumn("revenue_usd", rules.revenue())
        .groupBy(*RAW_TRANSACTIONS.columns)
        .count()
        .groupBy("batch_at", "transaction_id")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            valid_versions.alias("valid_versions"),
            (valid_versions > 1).alias("conflicting"),
        )
        .where(F.col("copies") > 1)
    )


def rejections_by_origin(batches: DataFrame) -> DataFrame:
    """Count rejected rows per channel and sales rep, broken down by rejection reason."""
    rejected_count = F.count_if(
        rules.has_null_critical_column() | rules.has_invalid_revenue()
    )
    return batches.groupBy("channel", "rep_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.isnull("transaction_id")).alias("null_ids"),
        F.count_if(F.isnull("date")).alias("null_dates"),
        F.count_if(rules.revenue().isNull()).alias("null_revenues"),
        F.count_if(rules.has_invalid_revenue()).alias("out_of_range"),
        rejected_count.alias("rejected"),
        percent(rejected_count, F.count("*")).alias("rejected_pct"),
    )


def find_near_duplicate_members(star: Star, batches: DataFrame) -> DataFrame:
    """Find new dimension members that differ from an existing one only in case or padding.

    The mart matches natural keys exactly and never merges members, so loading these would
    permanently duplicate a customer, product or region. Fix them at the source before loading.
    """
    key_columns = ["dimension", "natural_key"]
    member_keys = explode_structs(
        make_struct(
            dimension=F.lit(dimension.name), natural_key=F.col(dimension.column)
        )
        for dimension in KEYED_DIMENSIONS
    )
    incoming = (
        batches.where(rules.is_valid())
        .select(member_keys, "revenue_usd")
        .groupBy(*key_columns)
        .agg(F.count("*").alias("records"), F.sum("revenue_usd").alias("revenue"))
    )
    existing = get_existing_members(star)
    normalized_key = F.lower(F.btrim("natural_key", F.lit(" \t\r\n"))).alias("plain")
    key_lookup = existing.groupBy("dimension", normalized_key).agg(
        F.min("natural_key").alias("stored_as")
    )
    return (
        filter_new_rows(incoming, existing, key_columns)
        .withColumn("plain", normalized_key)
        .join(key_lookup, ["dimension", "plain"])
        .select(*key_columns, "stored_as", "records", "revenue")
    )


def restated_prices(prices: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return stored closing prices that the next refresh would overwrite with a different value."""
    stored_prices = prices.select(
        "symbol", "date", F.col("close").alias("stored_close")
    )
    old_close = F.col("stored_close")
    new_close = F.col("close")
    return (
        get_latest_prices(parse_price_payloads(payloads))
        .join(stored_prices, ["symbol", "date"])
        .where(~old_close.eqNullSafe(new_close))
        .select(
            *stored_prices.columns,
            new_close.alias("fetched_close"),
            F.when(is_finite(old_close), percent_change(new_close, old_close)).alias(
                "change_pct"
            ),
        )
    )


def unusable_payloads(
    price_payloads: DataFrame, indicator_payloads: DataFrame
) -> DataFrame:
    """Return payloads rejected by ingestion, with the reason, so they can be refetched."""
    parsed = {
        PRICES_SOURCE: parse_price_payloads(price_payloads),
        INDICATORS_SOURCE: parse_indicator_payloads(indicator_payloads),
    }
    return (
        union_all(
            df.withColumn("source", F.lit(source)) for source, df in parsed.items()
        )
        .where(F.isnotnull("problem"))
        .select("source", "payload_id", "fetched_at", "symbol", "problem")
    )
