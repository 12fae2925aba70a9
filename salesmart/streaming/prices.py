"""Track the latest quote for each symbol. Stale or invalid payloads never overwrite a quote."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.merge import replace_by_key
from salesmart.sources.prices import parse_price_payloads
from salesmart.sources.tables import DAILY_PRICES, REPORTS, Table
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import for_each_update

LIVE_QUOTES = Table(
    REPORTS,
    "live_quotes",
    {
        "symbol": "string",
        "payloads": "bigint",
        "unusable": "bigint",
        "payload_id": "bigint",
        "date": "timestamp_ntz",
        "close": "double",
    },
    DAILY_PRICES.partition,
    DAILY_PRICES.cluster_by,
)


def track_prices(
    warehouse: Warehouse, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update `LIVE_QUOTES` as payloads arrive. The streaming state is one small row per symbol."""
    # Structs compare field by field and `date` comes first, so `array_max` returns the latest bar.
    quote = F.struct("fetched_at", "payload_id", F.array_max("bars").alias("bar"))
    latest_quotes_df = (
        parse_price_payloads(payloads)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("payloads"),
            F.count("problem").alias("unusable"),
            F.max(F.when(F.isnull("problem"), quote)).alias("quote"),
        )
        .select("symbol", "payloads", "unusable", "quote.payload_id", "quote.bar.*")
        .select(*LIVE_QUOTES.columns)
    )

    def upsert_quotes(updates_df: DataFrame, _batch_id: int) -> None:
        merge_updates = partial(replace_by_key, incoming=updates_df, key="symbol")
        warehouse.rewrite(LIVE_QUOTES, updates_df, merge_updates)

    return for_each_update(
        warehouse, "track_prices", latest_quotes_df, upsert_quotes, every
    )
