"""Process texts as ragged NumPy arrays: a flat array of values plus row offsets (`bounds`).

Tasks process each partition in chunks of a few megabytes, so memory usage depends on the longest
single text rather than the partition size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.llm.columns import sanitize_text

CHUNK_BYTES = 2**20
# Per-row overhead added to the text size, which also caps the number of rows in a chunk.
ROW_OVERHEAD_BYTES = 128

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches sent to Python to about `size` bytes for jobs run in this context.

    Spark's default limit is 64 MB. A task holds several copies of each batch, all off-heap.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(size))
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)


def measure_texts(
    docs: DataFrame,
    measure_fn: Callable[[pa.Array], Sequence[np.ndarray | pa.Array]],
    schema: str,
    keep: Sequence[Column | str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each document's `keep` columns, then the columns `measure_fn` computes from its text."""
    texts = docs.select(*keep, sanitize_text().alias("text"))
    output_schema = StructType([*texts.schema.fields[:-1], *StructType.fromDDL(schema)])
    column_names = output_schema.names

    def measure_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            *passthrough_cols, text = chunk.columns
            yield pa.record_batch([*passthrough_cols, *measure_fn(text)], column_names)

    return texts.mapInArrow(measure_partition, output_schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks with about `size` bytes of text in the last column."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch.columns[-1]).to_numpy() + ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(run_starts(ends // size))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_row_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each row. Sums of uint64 hashes wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def row_counts(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    bounds = lengths_to_bounds(block_counts)
    offsets = np.repeat(starts - 8 * bounds[:-1], block_counts) + np.arange(
        0, 8 * bounds[-1], 8
    )
    remaining = np.repeat(ends, block_counts) - offsets
    blocks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return row_sums(splitmix64(splitmix64(blocks) + remaining.view(np.uint64)), bounds)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window starting at each position, zero-padding past the last value."""
    window_hashes = hashes.copy()
    for step in range(1, window_size):
        window_hashes *= HASH_MULTIPLIER
        window_hashes[:-step] += hashes[step:]
    return window_hashes


class TokenizedTexts(NamedTuple):
    """A chunk of texts split into words. Each text in `data` is followed by a newline."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            len(self.starts)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize all texts on ASCII whitespace using vectorized operations."""
    empty, newline = (pa.scalar(text, texts.type) for text in ("", "\n"))
    data, text_bounds = utf8_buffers(pc.binary_join_element_wise(texts, empty, newline))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return TokenizedTexts(
        data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


def flag_duplicates(
    hashes: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of values duplicated within a row: all occurrences, and all but the first."""
    keys = hashes + row_ids.astype(np.uint64) * HASH_MULTIPLIER
    order = np.argsort(keys)
    is_run_start = run_starts(keys[order])
    repeated_indices = np.sort(
        order[~(is_run_start & np.append(is_run_start[1:], True))]
    )
    is_repeated, seen_before = np.zeros((2, len(keys)), bool)
    is_repeated[repeated_indices] = seen_before[repeated_indices] = True
    seen_before[
        repeated_indices[np.unique(keys[repeated_indices], return_index=True)[1]]
    ] = False
    return is_repeated, seen_before
