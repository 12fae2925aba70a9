"""Find pairs of similar documents and cluster them into connected components.

Each document is represented by the distinct shingles of its full text, after ASCII lowercasing. A
text shorter than the shingle width produces one shingle. A null or blank text produces the empty
set, which matches nothing. Shingles are compared by 64-bit hashes. Columns other than `doc_id` and
`text` are ignored, and empty input returns empty results.

Candidate pairs are never enumerated. Sets with the same leader are grouped into bounded-size blocks
(the `pack` column), and blocks that share a signature are compared exactly in one matrix product.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm import ragged
from salesmart.llm.columns import document_key, unique_column_name
from salesmart.llm.jaccard.partenum import build_candidate_buckets
from salesmart.llm.jaccard.sets import SimilarityConfig, build_shingle_sets
from salesmart.operators.components import connected_components
from salesmart.operators.lookup import join_lookups
from salesmart.operators.scratch import Scratch, materialize

DEFAULT_SIMILARITY = SimilarityConfig(width=5, percent=75)

PACK_SHINGLES = 2**15
# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_SET_WEIGHT = 128
# Size of each Arrow batch of texts, sets or blocks that a task sends to Python.
_BATCH_BYTES = 3 * 2**20

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


class SimilarityJoinResult(NamedTuple):
    """`pairs` has `left_id`, `right_id` and `jaccard` for each similar pair of distinct sets, with
    each set represented by its first document. `members` maps every input row's `doc_id` to that
    `representative_id`.
    """

    pairs: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> SimilarityJoinResult:
    """Return all pairs that meet the similarity threshold.

    Exact duplicates are not expanded, but n distinct near-duplicates can produce n * n / 2 pairs.
    """
    with Scratch(docs.sparkSession) as scratch, ragged.batches_of(
        docs.sparkSession, _BATCH_BYTES
    ):
        sets = build_shingle_sets(docs, similarity, scratch)
        buckets = build_candidate_buckets(sets.linkable, similarity, scratch)
        assignments = scratch.table(
            _assign_leaders(buckets).withColumn("tied", F.lit(False))
        )
        edges = _compare_blocks(
            sets.linkable, buckets, assignments, similarity, _all_edges, scratch
        )
        doc_ids = sets.distinct.select("set_id", "doc_id")
        doc_edges = join_lookups(
            edges,
            {side: doc_ids.toDF(side, f"{side}_doc") for side in ("a", "b")},
            "inner",
        )
        pairs = doc_edges.select(
            F.least("a_doc", "b_doc").alias("left_id"),
            F.greatest("a_doc", "b_doc").alias("right_id"),
            "jaccard",
        )
        representatives = sets.distinct.select(
            "digest", F.col("doc_id").alias("first_id")
        )
        members = join_lookups(sets.documents, {"digest": representatives}).select(
            "doc_id", F.coalesce("first_id", "doc_id").alias("representative_id")
        )
        return SimilarityJoinResult(materialize(pairs), materialize(members))


def cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row. `component_id` is the
    smallest id in the document's connected component, including its own.

    Rows that share an id are treated as separate documents. Rows with a null id are clustered but
    never supply the `component_id`, which is null only if every id in the cluster is null.
    """
    return _assign_clusters(docs, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def deduplicate_by_similarity(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns regardless of name.

    Ties between rows with the same id and text are broken deterministically.
    """
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "position")
    representatives = (
        _assign_clusters(docs, similarity)
        .where("is_first")
        .select(F.col("key").alias(key_col))
    )
    tiebreak_window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.to_json(F.struct(docs["*"])))
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(representatives, key_col, "semi")
        .withColumn(rank_col, F.row_number().over(tiebreak_window))
        .where(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each document to a cluster.

    Sets that match their leader are already connected and need not be compared with each other, so
    a large group of near-duplicates costs one comparison per member. Only sets that share the
    group's signatures without matching its leader are compared against the whole group.
    """
    with Scratch(docs.sparkSession) as scratch, ragged.batches_of(
        docs.sparkSession, _BATCH_BYTES
    ):
        sets = build_shingle_sets(docs, similarity, scratch)
        buckets = build_candidate_buckets(sets.linkable, similarity, scratch)
        assignments = scratch.table(_assign_leaders(buckets))
        assignments = scratch.table(
            _verify_leader_matches(assignments, sets.linkable, similarity)
        )
        edges = _compare_blocks(
            sets.linkable, buckets, assignments, similarity, _star_edges, scratch
        )
        leader_edges = assignments.where("tied").select("set_id", "leader")
        roots = connected_components(leader_edges.union(edges.select("a", "b"))).toDF(
            "set_id", "root"
        )

        labeled_sets = scratch.table(
            sets.distinct.join(roots, "set_id", "left").select(
                "digest", "doc_id", "key", F.coalesce("root", "set_id").alias("root")
            )
        )
        first_doc = F.min(
            F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key")
        )
        representatives = labeled_sets.groupBy("root").agg(first_doc.alias("first"))
        clusters = join_lookups(
            labeled_sets.select("digest", "root"), {"root": representatives}, "inner"
        ).drop("root")
        return materialize(
            join_lookups(sets.documents, {"digest": clusters}).select(
                "doc_id",
                "key",
                "n_shingles",
                F.coalesce("first.doc_id", "doc_id").alias("component_id"),
                (F.coalesce("first.key", "key") == F.col("key")).alias("is_first"),
            )
        )


def _assign_leaders(buckets: DataFrame) -> DataFrame:
    """Assign each `set_id` the top-ranked `leader` of its buckets, which may be the set itself."""
    return buckets.groupBy("set_id").agg(F.max("leader")["set_id"].alias("leader"))


def _verify_leader_matches(
    assignments: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add a `tied` column indicating whether the set is similar to its leader."""
    sets = sets.select("set_id", "n_shingles", "shingles")
    leaders = sets.toDF("leader", "leader_size", "leader_shingles")
    joined = join_lookups(
        assignments.join(sets, "set_id"), {"leader": leaders}, "inner"
    )
    overlap = F.size(F.array_intersect("shingles", "leader_shingles")).cast("long")
    is_match = similarity.holds(overlap, F.col("n_shingles") + F.col("leader_size"))
    return joined.select("set_id", "leader", is_match.alias("tied"))


def _compare_blocks(
    sets: DataFrame,
    buckets: DataFrame,
    assignments: DataFrame,
    similarity: SimilarityConfig,
    build_edges: Callable[[np.ndarray, np.ndarray, np.ndarray], Edges],
    scratch: Scratch,
) -> DataFrame:
    """Compare pairs of blocks that share a signature and return the edges from `build_edges`."""
    weight = F.greatest("n_shingles", F.lit(_MIN_SET_WEIGHT)).alias("weight")
    weighted = assignments.join(sets.select("set_id", weight), "set_id")
    block_counts = weighted.groupBy("leader", "tied").agg(
        F.ceil(F.sum("weight") / PACK_SHINGLES).alias("packs")
    )
    block_key = F.struct(
        "leader", "tied", F.pmod(F.xxhash64("set_id"), "packs").alias("part")
    )
    set_blocks = scratch.table(
        join_lookups(weighted, {("leader", "tied"): block_counts}, "inner").select(
            "set_id", block_key.alias("pack")
        )
    )

    block_signatures = (
        buckets.join(set_blocks, "set_id").select("signature", "pack").distinct()
    )
    block_pairs = scratch.table(
        block_signatures.toDF("signature", "a")
        .join(block_signatures.toDF("signature", "b").where("NOT b.tied"), "signature")
        .where("a.tied OR a <= b")
        .select("a", "b")
        .union(_cross_leader_block_pairs(block_signatures.where("pack.tied")))
        .distinct()
    )
    candidate_blocks = block_pairs.select(
        F.explode(F.array("a", "b")).alias("pack")
    ).distinct()
    block_contents = scratch.table(
        sets.join(set_blocks.join(candidate_blocks, "pack", "semi"), "set_id")
        .groupBy("pack")
        .agg(F.collect_list(F.struct("set_id", "shingles")).alias("sets"))
    )

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = zip(batch["a_sets"], batch["b_sets"])
            edges = [
                build_edges(*_jaccard_matrix(a.values, b.values, similarity))
                for a, b in tiles
            ]
            yield pa.record_batch(
                [*map(np.concatenate, zip(*edges))], ["a", "b", "jaccard"]
            )

    tiles = join_lookups(
        block_pairs,
        {side: block_contents.toDF(side, f"{side}_sets") for side in "ab"},
        "inner",
    )
    schema = "a long, b long, jaccard double"
    return scratch.table(
        tiles.select("a_sets", "b_sets").mapInArrow(compare_partition, schema)
    )


def _cross_leader_block_pairs(block_signatures: DataFrame) -> DataFrame:
    """Pair blocks that share a signature but have different leaders. Leaders are paired first so
    that the many same-leader block pairs are never generated, even as intermediate rows.
    """
    right_blocks = block_signatures.select(
        "signature", F.col("pack.leader").alias("other"), F.col("pack").alias("b")
    )
    return (
        block_signatures.toDF("signature", "a")
        .join(right_blocks.select("signature", "other").distinct(), "signature")
        .where("a.leader < other")
        .join(right_blocks, ["signature", "other"])
        .select("a", "b")
    )


def _jaccard_matrix(
    left: pa.StructArray, right: pa.StructArray, similarity: SimilarityConfig
) -> Edges:
    """Return both blocks' set ids and their Jaccard matrix, zeroing scores below the threshold."""
    shingle_lists = [block.field("shingles") for block in (left, right)]
    sizes = [arr.value_lengths().to_numpy().astype(np.int64) for arr in shingle_lists]
    shingles = [arr.flatten().to_numpy() for arr in shingle_lists]
    vocabulary, codes = np.unique(np.concatenate(shingles), return_inverse=True)
    codes = np.split(codes, [len(shingles[0])])
    in_both = np.logical_and(
        *(np.bincount(arr, minlength=len(vocabulary)) for arr in codes)
    )
    column_indices = np.cumsum(in_both) - 1

    def build_indicator_matrix(
        block_codes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        exact_dtype = np.float32 if len(vocabulary) < 2**24 else np.float64
        matrix = np.zeros((len(lengths), column_indices[-1] + 1), exact_dtype)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        is_shared = in_both[block_codes]
        matrix[rows[is_shared], column_indices[block_codes[is_shared]]] = 1
        return matrix

    overlap = (
        build_indicator_matrix(codes[0], sizes[0])
        @ build_indicator_matrix(codes[1], sizes[1]).T
    ).astype(np.int64)
    total_size = sizes[0][:, None] + sizes[1]
    jaccard = np.where(
        similarity.holds(overlap, total_size), overlap / (total_size - overlap), 0
    )
    return left.field("set_id").to_numpy(), right.field("set_id").to_numpy(), jaccard


def _all_edges(left: np.ndarray, right: np.ndarray, jaccard: np.ndarray) -> Edges:
    """Return each similar pair once, even when a block is compared with itself."""
    rows, columns = np.nonzero(np.triu(jaccard, 1) if left[0] == right[0] else jaccard)
    return left[rows], right[columns], jaccard[rows, columns]


def _star_edges(left: np.ndarray, right: np.ndarray, jaccard: np.ndarray) -> Edges:
    """Reduce the similar pairs to at most one edge per set, preserving connectivity."""
    adjacency = jaccard > 0
    sentinel = np.iinfo(np.int64).max
    left_roots = left
    right_roots = right
    converged = False
    while not converged:
        neighbor_min = np.where(adjacency, left_roots[:, None], sentinel).min(axis=0)
        right_roots = np.minimum(right_roots, neighbor_min)
        neighbor_min = np.where(adjacency, right_roots, sentinel).min(axis=1)
        converged = (left_roots <= neighbor_min).all()
        left_roots = np.minimum(left_roots, neighbor_min)
    nodes = np.append(left, right)
    roots = np.append(left_roots, right_roots)
    non_root = nodes != roots
    return nodes[non_root], roots[non_root], np.full(np.count_nonzero(non_root), np.nan)
