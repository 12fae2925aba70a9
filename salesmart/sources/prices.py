"""Parse daily price payloads, each a JSON object that maps dates to OHLCV bars."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.parsing import parse_date, parse_decimal, parse_integer
from salesmart.operators.frames import (
    evaluate_once,
    parse_json,
    make_struct,
    with_json_object,
)

# Field names in the source feed.
SERIES_FIELD = "Time Series (Daily)"
PRICE_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
}
VOLUME_FIELD = "5. volume"

_BAR_FIELDS_DDL = ", ".join(
    f"`{field}`: string" for field in [*PRICE_FIELDS.values(), VOLUME_FIELD]
)
# Mask escaped quotes so strings cannot parse as nested objects. Valid dates and numbers have none.
_ESCAPE_PATTERN = r'\\[\\"]|\\u0022'


def parse_price_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse `body` into `bars`, an array of typed daily structs, and a `problem` column.

    Each payload is accepted or rejected as a whole, so exactly one of the two columns is null. Each
    nesting level is read as strings first, so a later duplicate key can override an invalid value.
    """
    sanitized_df = payloads_df.withColumn(
        "body", F.regexp_replace("body", _ESCAPE_PATTERN, "?")
    )
    series = parse_json(F.col("document")[SERIES_FIELD], "map<string, string>")
    series_df = evaluate_once(
        with_json_object(sanitized_df, "body", f"`{SERIES_FIELD}`: string"),
        series=series,
    )
    daily_entries = F.transform(
        _last_entry_per_key(F.col("series")),
        lambda day: day.withField(
            "value", parse_json(day["value"], f"struct<{_BAR_FIELDS_DDL}>")
        ),
    )
    parsed_df = evaluate_once(series_df, bars=F.transform(daily_entries, _parse_bar))
    error_reason = (
        F.when(F.isnull("document"), "not a readable JSON object")
        .when(F.isnull("bars") | (F.size("bars") == 0), "no daily series")
        .when(F.exists("bars", _is_incomplete), "bad date or field")
    )
    return evaluate_once(parsed_df, problem=error_reason).select(
        "payload_id",
        "fetched_at",
        "symbol",
        F.when(F.isnull("problem"), F.col("bars")).alias("bars"),
        "problem",
    )


def flatten_daily_prices(payloads_df: DataFrame) -> DataFrame:
    """Return one typed row per day in each valid payload."""
    return parse_price_payloads(payloads_df).select(
        "payload_id", "symbol", F.inline("bars")
    )


def get_latest_prices(parsed_df: DataFrame) -> DataFrame:
    """Return the daily rows of each symbol's latest valid payload from `parse_price_payloads`."""
    latest_bars = F.max_by("bars", F.struct("fetched_at", "payload_id"))
    return (
        parsed_df.where(F.isnull("problem"))
        .groupBy("symbol")
        .agg(F.inline(latest_bars))
    )


def _last_entry_per_key(series: Column) -> Column:
    """Deduplicate map entries by key, keeping the last one as other JSON parsers do."""
    entries = F.map_entries(series)
    keys = F.map_keys(series)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicate_keys, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )


def _parse_bar(day: Column) -> Column:
    fields = day["value"]
    return make_struct(
        date=parse_date(day["key"]),
        **{name: parse_decimal(fields[field]) for name, field in PRICE_FIELDS.items()},
        volume=parse_integer(fields[VOLUME_FIELD], "bigint"),
    )


def _is_incomplete(bar: Column) -> Column:
    return reduce(
        operator.or_, (bar[name].isNull() for name in ["date", *PRICE_FIELDS, "volume"])
    )
