"""Registry of the library's queries and streaming jobs, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from salesmart.models import queries as models
from salesmart.plans import queries as plans
from salesmart.reports import queries as reports
from salesmart.sources import queries as sources
from salesmart.sources import tables
from salesmart.streaming import (
    load,
    outages,
    prices,
    quality,
    records,
    redeliveries,
    revenue,
)
from salesmart.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, sources, reports, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each streaming job name to its source landing table and start function.
STREAMS = {
    "records": (tables.TRANSACTION_RECORDS, records.ingest_records),
    "quality": (tables.RAW_TRANSACTIONS, quality.track_quality),
    "load": (tables.RAW_TRANSACTIONS, load.load_continuously),
    "redeliveries": (tables.RAW_TRANSACTIONS, redeliveries.drop_redeliveries),
    "revenue": (tables.RAW_TRANSACTIONS, revenue.track_revenue),
    "prices": (tables.PRICE_PAYLOADS, prices.track_prices),
    "outages": (tables.INGESTION_LOG, outages.track_outages),
}
