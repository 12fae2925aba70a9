"""Build the distinct shingle sets of a corpus and prune those that cannot match any other."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salesmart.llm import ragged
from salesmart.llm.columns import document_key, sanitize_text
from salesmart.operators.scratch import Scratch

# Given `ragged.ROW_OVERHEAD_BYTES`, a chunk has at most 2**15 rows, so a row index fits in an entry.
_CHUNK_BYTES = 2**22
# Bytes of text hashed at a time. The intermediate arrays need about 20 times as much memory.
_SUBCHUNK_BYTES = 2**18
_ENTRY_DTYPE = np.dtype([("shingle", "<u4"), ("row", "<u2")])
_MULTI_ROW_SENTINEL = 2**16 - 1
# Bytes of input text per shingle bucket. A task holds a whole bucket in memory.
_BUCKET_TEXT_BYTES = 2**23

_SCAN_SCHEMA = pa.schema(
    {
        "row": pa.int64(),
        "doc_id": pa.int64(),
        "key": pa.struct({"id": pa.int64(), "text_hash": pa.int64()}),
        "digest": pa.struct({"high": pa.int64(), "low": pa.int64()}),
        "n_shingles": pa.int64(),
        "n_shared": pa.int64(),
        "bucket": pa.int64(),
        "entries": pa.binary(),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle `width` in words, and the minimum Jaccard similarity for a match, as a `percent`."""

    width: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def holds(self, overlap, total_size):
        """Check the Jaccard threshold using integer arithmetic. Accepts Spark columns or arrays."""
        return 100 * overlap >= self.percent * (total_size - overlap)


class ShingleSets(NamedTuple):
    """A corpus's distinct shingle sets, identified by a 128-bit `digest` and a compact `set_id`.

    `documents` has `doc_id`, `key`, `n_shingles` and `digest` for each input row. `distinct` has
    `digest` and `set_id` for each non-empty set, with the `doc_id` and `key` of its first document.
    `linkable` has `set_id`, `n_shingles` and `shingles` for the sets that may have a match, plus
    `n_shared`, an upper bound on their overlap with any other set.
    """

    documents: DataFrame
    distinct: DataFrame
    linkable: DataFrame


def build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> ShingleSets:
    """Build deduplicated shingle sets and prune documents that provably have no match.

    A set can only match if at least `percent` of its shingles occur in other documents, which rules
    out most of a typical corpus. This filter costs six bytes per shingle, a fraction of the cost of
    signatures. A hash collision only lets an extra candidate through.
    """
    scanned = scratch.table(_scan(docs, similarity.width))
    documents = scratch.table(_with_shared_counts(scanned))
    scratch.release(scanned)

    first_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))
    distinct_sets = scratch.table(
        documents.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("row").alias("set_id"),
            first_doc["doc_id"].alias("doc_id"),
            first_doc["key"].alias("key"),
            F.min("n_shared").alias("n_shared"),
            F.every(
                F.expr(f"100 * n_shared >= {similarity.percent} * n_shingles")
            ).alias("open"),
        )
    )

    def compute_shingles(texts: pa.Array) -> list[np.ndarray | pa.Array]:
        shingles, bounds = _hash_shingles(texts, similarity.width)
        return [np.diff(bounds), ragged.to_list_array(shingles.view(np.int64), bounds)]

    texts = (
        docs.select(document_key().alias("key"), "text")
        .join(distinct_sets.where("open").select("key", "set_id", "n_shared"), "key")
        .dropDuplicates(["key"])
    )
    schema = "n_shingles long, shingles array<long>"
    candidates = scratch.table(
        ragged.measure_texts(texts, compute_shingles, schema, ["set_id", "n_shared"])
    )
    return ShingleSets(documents.drop("row", "n_shared"), distinct_sets, candidates)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with row bounds."""
    subchunks = ragged.split_batches(
        [pa.record_batch([texts], ["text"])], _SUBCHUNK_BYTES
    )
    shingles, sizes = zip(
        *(_shingle_subchunk(subchunk["text"], width) for subchunk in subchunks)
    )
    return np.concatenate(shingles), ragged.lengths_to_bounds(np.concatenate(sizes))


def _shingle_subchunk(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = ragged.split_words(pc.ascii_lower(texts))
    rows = ragged.bounds_to_row_ids(words.bounds)
    # Zero-pad between texts so that a text with fewer than `width` words still yields one shingle.
    padded_indices = np.arange(len(rows)) + rows * width
    padded = np.zeros(len(rows) + len(texts) * width, np.uint64)
    padded[padded_indices] = words.hashes()
    is_shingle_start = (words.remaining() >= width) | ragged.run_starts(rows)
    shingles = ragged.splitmix64(
        ragged.hash_windows(padded, width)[padded_indices[is_shingle_start]]
    )

    bounds = ragged.lengths_to_bounds(ragged.row_counts(is_shingle_start, words.bounds))
    for row_shingles in np.split(shingles, bounds[1:-1]):
        row_shingles.sort()
    is_new = ragged.run_starts(shingles) | ragged.run_starts(rows[is_shingle_start])
    return shingles[is_new], ragged.row_counts(is_new, bounds)


def _scan(docs: DataFrame, width: int) -> DataFrame:
    """Emit one row per document and one `entries` row per chunk and `bucket`, in a single pass."""
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (text_bytes,) = docs.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()
    n_buckets = max(n_partitions, text_bytes // _BUCKET_TEXT_BYTES)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_offset = TaskContext.get().partitionId() << 33
        for chunk in ragged.split_batches(batches, _CHUNK_BYTES):
            for columns in _scan_chunk(chunk, row_offset, width, n_buckets):
                n_rows = len(columns["row"])
                arrays = [
                    columns.get(field.name, pa.nulls(n_rows, field.type))
                    for field in _SCAN_SCHEMA
                ]
                yield pa.record_batch(arrays, schema=_SCAN_SCHEMA)
            row_offset += len(chunk)

    texts = docs.select(
        "doc_id", document_key().alias("key"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(scan_partition, from_arrow_schema(_SCAN_SCHEMA))


def _scan_chunk(
    chunk: pa.RecordBatch, row_offset: int, width: int, n_buckets: int
) -> list[dict]:
    """Return a chunk's document columns and its shingle entries, grouped by bucket.

    Each shingle gets one entry per chunk no matter how many rows contain it, which avoids hot keys.
    """
    shingles, bounds = _hash_shingles(chunk["text"], width)
    digest_parts = [
        ragged.row_sums(h, bounds).view(np.int64)
        for h in (shingles, ragged.splitmix64(shingles))
    ]

    row_bits = np.uint64(16)
    packed = np.sort(
        shingles >> row_bits << row_bits
        | ragged.bounds_to_row_ids(bounds).view(np.uint64)
    )
    hashes = packed >> row_bits
    rows = packed.astype(np.uint16)
    is_run_start = ragged.run_starts(hashes)
    is_singleton = is_run_start & np.append(is_run_start[1:], True)

    entries = np.empty(np.count_nonzero(is_run_start), _ENTRY_DTYPE)
    entries["shingle"] = hashes[is_run_start]
    entries["row"] = np.where(is_singleton, rows, _MULTI_ROW_SENTINEL)[is_run_start]
    bucket_ids = (hashes[is_run_start] >> row_bits).view(np.int64) * n_buckets >> 32
    starts = np.flatnonzero(ragged.run_starts(bucket_ids))
    documents = {
        "row": row_offset + np.arange(len(chunk)),
        "doc_id": chunk["doc_id"],
        "key": chunk["key"],
        "digest": pa.StructArray.from_arrays(digest_parts, ["high", "low"]),
        "n_shingles": np.diff(bounds),
        "n_shared": np.bincount(rows[~is_singleton], minlength=len(chunk)),
    }
    blocks = {
        "row": np.full(len(starts), row_offset),
        "bucket": bucket_ids[starts],
        "entries": [block.tobytes() for block in np.split(entries, starts)[1:]],
    }
    return [documents, blocks]


def _with_shared_counts(scanned: DataFrame) -> DataFrame:
    """Return the document rows, adding the count of shingles shared across chunks to `n_shared`."""
    blocks = scanned.where("bucket IS NOT NULL").select("bucket", "row", "entries")
    shared = _reduce_by_key(
        blocks, "bucket", _find_shared_entries, "row long, entries binary"
    )
    cross_chunk_counts = _reduce_by_key(
        shared, "row", _count_entries, "row long, elsewhere long"
    )
    return (
        scanned.where("bucket IS NULL")
        .join(cross_chunk_counts, "row", "left")
        .withColumn("n_shared", F.col("n_shared") + F.zeroifnull("elsewhere"))
        .drop("bucket", "entries", "elsewhere")
    )


def _reduce_by_key(
    blocks: DataFrame,
    key: str,
    reducer: Callable[[list[dict]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `reducer` to the blocks of each bucket or chunk, both of which are bounded in size."""

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_blocks = (block for batch in batches for block in batch.to_pylist())
        return (
            reducer(list(group)) for _, group in groupby(sorted_blocks, itemgetter(key))
        )

    return (
        blocks.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(reduce_partition, schema)
    )


def _find_shared_entries(bucket: list[dict]) -> pa.RecordBatch:
    """For each block, return the row indices of entries whose shingle is also in another block."""
    entries = np.frombuffer(
        b"".join(block["entries"] for block in bucket), _ENTRY_DTYPE
    )
    packed = np.sort(
        entries["shingle"].astype(np.int64) << 31 | np.arange(len(entries))
    )
    is_run_start = ragged.run_starts(packed >> 31)
    shared_idx = np.sort(
        packed[~(is_run_start & np.append(is_run_start[1:], True))] & (2**31 - 1)
    )
    shared_idx = shared_idx[entries["row"][shared_idx] != _MULTI_ROW_SENTINEL]
    block_ends = np.cumsum(
        [len(block["entries"]) // _ENTRY_DTYPE.itemsize for block in bucket]
    )
    rows = np.split(
        entries["row"][shared_idx], np.searchsorted(shared_idx, block_ends[:-1])
    )
    row_offsets = [block["row"] for block in bucket]
    return pa.record_batch(
        [row_offsets, [arr.tobytes() for arr in rows]], ["row", "entries"]
    )


def _count_entries(chunk: list[dict]) -> pa.RecordBatch:
    packed = b"".join(block["entries"] for block in chunk)
    counts = np.bincount(np.frombuffer(packed, _ENTRY_DTYPE["row"]))
    rows = np.flatnonzero(counts)
    return pa.record_batch([chunk[0]["row"] + rows, counts[rows]], ["row", "elsewhere"])
