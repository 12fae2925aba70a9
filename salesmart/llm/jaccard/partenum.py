"""PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006), which have no false negatives.

Set sizes are split into power-of-two bands, and each pair is searched for in the band of its larger
set. Within a band, similar sets differ in at most k shingles. Each band partitions the shingle
domain into groups, and each group into `PARTS` parts. For every group and every subset that omits
one part, a set's signature is a hash of its shingles in those parts. Two sets that differ in at
most one shingle of a group share a signature there, which is guaranteed with over k / 2 groups.

More groups are used than required, so similar sets share at least some number t of signatures. This
allows prefix filtering: each set can drop its t - 1 most frequent signatures, and both sets still
keep the rarest one they share. This stops empty parts and boilerplate from producing candidate
pairs of unrelated documents.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm import ragged
from salesmart.llm.jaccard.sets import SimilarityConfig
from salesmart.operators.lookup import join_lookups
from salesmart.operators.scratch import Scratch

PARTS = 3
SUBSETS = np.array(list(combinations(range(PARTS), PARTS - 1)))

# Extra groups for the small bands, whose sets would otherwise be concentrated in a few parts.
_EXTRA_GROUPS = 4
_BATCH_SIGNATURES = 2**16


def generate_signatures(
    shingles: np.ndarray, percent: int
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield (band, signatures, number of signatures that can be dropped) for each band in which
    the set may have a match.

    Empty signatures, which cover no shingles, count as the most frequent and are dropped up front.
    A set with too many of them gets a single placeholder, shared by all such sets in the band.
    """
    size = len(shingles)
    max_match_size = size * 100 // percent
    for band in range((size - 1).bit_length(), (max_match_size - 1).bit_length() + 1):
        n_groups = (
            3 * _max_symmetric_difference(2 << band, percent) // 4 + _EXTRA_GROUPS
        )
        part_sums = np.zeros(n_groups * PARTS, np.uint64)
        np.add.at(
            part_sums, (shingles % np.uint64(len(part_sums))).view(np.int64), shingles
        )
        subset_sums = part_sums.reshape(n_groups, PARTS)[:, SUBSETS].sum(axis=2).ravel()
        nonempty = np.flatnonzero(subset_sums)
        signatures = ragged.splitmix64(
            subset_sums[nonempty]
            + (nonempty * 64 + band).view(np.uint64) * ragged.HASH_MULTIPLIER
        )

        # The first difference in a group changes all but one signature; the second changes the last.
        max_diff = _max_symmetric_difference(
            size + min(max_match_size, 1 << band), percent
        )
        max_changed = max_diff + (PARTS - 2) * min(max_diff, n_groups)
        if len(signatures) <= max_changed:
            signatures = np.append(signatures, np.uint64(band))
        yield band, signatures.view(np.int64), max(len(signatures) - max_changed - 1, 0)


def build_candidate_buckets(
    sets: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return `signature`, `set_id` and `leader` rows in which similar sets share a signature.

    Buckets with identical members are deduplicated. `leader` is a struct of `typicality` and
    `set_id` identifying the member whose signatures are most widely shared. Among near-duplicates,
    this is the one closest to the original.
    """
    signatures = _compute_signatures(sets, similarity.percent)
    frequencies = scratch.table(
        signatures.groupBy("signature").count().where("count > 1")
    )
    set_window = Window.partitionBy("set_id")
    frequency_window = Window.partitionBy("set_id", "band").orderBy(
        F.desc("count"), "signature"
    )
    postings = scratch.table(
        join_lookups(signatures, {"signature": frequencies}, "inner")
        .repartition("set_id")
        .withColumn("position", F.row_number().over(frequency_window))
        .where("position > spare")
        .select(
            "signature", "set_id", F.sum("count").over(set_window).alias("typicality")
        )
    )

    membership_hashes = [
        F.bit_xor(F.xxhash64("set_id", F.lit(seed))) for seed in range(2)
    ]
    buckets = scratch.table(
        postings.groupBy("signature")
        .agg(F.count("*").alias("size"), F.struct(*membership_hashes).alias("holders"))
        .where("size > 1")
        .groupBy("holders")
        .agg(F.min("signature").alias("signature"))
    )
    members = join_lookups(postings, {"signature": buckets}, "semi")
    members = scratch.table(members.join(sets.drop("shingles"), "set_id"))
    scratch.release(frequencies, postings, buckets)
    return scratch.table(_with_leaders(members, similarity))


def _with_leaders(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each bucket's leader and prune members with too few shared shingles to match within it.

    In a similar pair, the smaller set must share enough shingles to match a set of its own size,
    and the larger enough to match the smallest such member. This prunes large buckets of documents
    that consist mostly of one common passage.
    """
    n_shared = F.col("n_shared")
    size = F.col("n_shingles")
    leaders = (
        members.where(similarity.holds(n_shared, 2 * size))
        .groupBy("signature")
        .agg(
            F.max(F.struct("typicality", "set_id")).alias("leader"),
            F.min(size).alias("smallest"),
        )
    )
    return (
        join_lookups(members, {"signature": leaders}, "inner")
        .where(similarity.holds(n_shared, size + F.col("smallest")))
        .select("signature", "set_id", "leader")
    )


def _max_symmetric_difference(total_size: int, percent: int) -> int:
    """Return the maximum symmetric difference of two similar sets, given their combined size."""
    return total_size * (100 - percent) // (100 + percent)


def _compute_signatures(sets: DataFrame, percent: int) -> DataFrame:
    def to_record_batch(records: list[tuple]) -> pa.RecordBatch:
        set_ids, bands, signatures, droppable_counts = zip(*records)
        counts = [len(arr) for arr in signatures]
        repeated_cols = [
            np.repeat(column, counts) for column in (set_ids, bands, droppable_counts)
        ]
        names = ["set_id", "band", "spare", "signature"]
        return pa.record_batch([*repeated_cols, np.concatenate(signatures)], names)

    def compute_partition_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_signatures = [], 0
        for batch in batches:
            for set_id, shingles in zip(batch["set_id"].to_pylist(), batch["shingles"]):
                hashes = shingles.values.to_numpy().view(np.uint64)
                for band, signatures, n_droppable in generate_signatures(
                    hashes, percent
                ):
                    buffer.append((set_id, band, signatures, n_droppable))
                    n_signatures += len(signatures)
                if n_signatures >= _BATCH_SIGNATURES:
                    yield to_record_batch(buffer)
                    buffer, n_signatures = [], 0
        if buffer:
            yield to_record_batch(buffer)

    schema = "set_id long, band long, spare long, signature long"
    return sets.select("set_id", "shingles").mapInArrow(
        compute_partition_signatures, schema
    )
