"""Streaming data mart load that processes batches as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators.scratch import cached
from salesmart.plans.load import load_batches
from salesmart.sources.warehouse import Warehouse
from salesmart.streaming.runner import for_each_batch


def load_continuously(
    warehouse: Warehouse, batches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load batches into the star schema. Batches must arrive complete and in order.

    Replayed or redelivered batches are skipped. An out-of-order batch fails the query before
    anything is written.
    """

    def load_micro_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            load_batches(warehouse, batch_df)

    return for_each_batch(
        warehouse, "load_continuously", batches, load_micro_batch, every
    )
