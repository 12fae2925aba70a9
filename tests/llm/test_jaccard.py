"""Test the Jaccard join against a brute-force reference and verify its signature guarantee."""

import random
import tracemalloc
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from salesmart import plain_sql
from salesmart.llm import queries
from salesmart.llm.jaccard import join
from salesmart.llm.jaccard.partenum import build_candidate_buckets, generate_signatures
from salesmart.llm.jaccard.sets import (
    SimilarityConfig,
    _hash_shingles,
    build_shingle_sets,
)
from salesmart.operators.scratch import Scratch
from tests.llm.support import EDGE_CASE_TEXTS, replace_words, prose, split_words
from tests.support import assert_same_rows, collect_sorted_rows


def shingles(text, width=5):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def links(shingle_sets, percent=75):
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (
            union_size := len(left) + len(right) - overlap
        ):
            yield a, b, overlap / union_size


def make_adversarial_corpus():
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "a b", "b a", "A\tB", "É", "é"]
    # Prefix pairs on both sides of the similarity threshold, spanning size band boundaries.
    for size in (4, 8, 16, 20, 64, 68, 132, 40_000):
        texts += [prose(size, 4 + n) for n in (size, size * 3 // 4)]
        texts += [prose(-size - 0.5, 4 + n) for n in (size, size * 3 // 4 - 1)]
    # A large near-duplicate cluster, a chain of overlapping texts, and boilerplate-heavy texts.
    original = prose("crowd", 90)
    chain_words = prose("chain", 300).split()
    for _ in range(150):
        edit_positions = rng.sample(range(90), rng.randint(0, 4))
        texts.append(
            replace_words(original, *edit_positions, word=rng.choice(["x", "y"]))
        )
    texts += [" ".join(chain_words[n : n + 80]) for n in range(0, 220, 9)]
    texts += [f"{prose('passage', 60)} {prose(n + 1000, n % 25)}" for n in range(50)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [30, 50, 75, 90, 100])
def test_similar_sets_share_more_signatures_than_either_can_drop(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 140), 257, 1000, 5000]:
        overlap = -(-union_size * percent // 100)
        for left_only in {0, (union_size - overlap) // 2, (union_size - overlap) // 3}:
            # Multiples of a highly composite number skew the hashes into a few partitions.
            for factor in (1, 720_720):
                hashes = rng.integers(
                    1, 2**63 // factor, union_size, np.uint64
                ) * np.uint64(factor)
                left, right = (
                    {
                        band: (set(signatures), max_dropped)
                        for band, signatures, max_dropped in generate_signatures(
                            subset, percent
                        )
                    }
                    for subset in (hashes[: left_only + overlap], hashes[left_only:])
                )
                assert any(
                    len(left[band][0] & right[band][0])
                    > max(left[band][1], right[band][1])
                    for band in left.keys() & right.keys()
                )


@pytest.mark.usefixtures("as_if_large")
def test_clusters_match_brute_force(documents, monkeypatch):
    monkeypatch.setattr(join, "PACK_SHINGLES", 2000)
    texts = make_adversarial_corpus()
    shingle_sets = dict(enumerate(map(shingles, texts)))
    cluster_ids = list(shingle_sets)
    for a, b, _ in links(shingle_sets):
        low, high = sorted([cluster_ids[a], cluster_ids[b]])
        cluster_ids = [
            low if cluster_id == high else cluster_id for cluster_id in cluster_ids
        ]
    clusters_df = join.cluster_documents(documents(texts).repartition(3, "doc_id"))
    assert_same_rows(
        collect_sorted_rows(clusters_df),
        [(n, len(shingle_sets[n]), cluster_ids[n]) for n in shingle_sets],
    )


def test_each_similar_pair_of_distinct_sets_is_listed_once(documents, monkeypatch):
    monkeypatch.setattr(join, "PACK_SHINGLES", 2000)
    texts = make_adversarial_corpus()
    shingle_sets = [shingles(text, 3) for text in texts]
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(shingle_sets)
    ]
    result = join.find_similar_pairs(
        documents(texts), SimilarityConfig(width=3, percent=60)
    )
    assert_same_rows(
        collect_sorted_rows(result.members), list(enumerate(canonical_ids))
    )
    assert_same_rows(
        collect_sorted_rows(result.pairs),
        list(links({n: shingle_sets[n] for n in sorted(canonical_ids)}, 60)),
    )


def test_shared_boilerplate_yields_no_candidates(spark, documents):
    docs = documents([f"{prose('passage', 84)} {prose(n, 20)}" for n in range(3000)])
    with Scratch(spark) as scratch:
        linkable_df = build_shingle_sets(docs, SimilarityConfig(), scratch).linkable
        assert linkable_df.count() == 3000
        assert build_candidate_buckets(
            linkable_df, SimilarityConfig(), scratch
        ).isEmpty()


def test_shingle_hashing_has_bounded_memory_overhead():
    texts = pa.array([prose(n, 600) for n in range(1000)])
    tracemalloc.start()
    try:
        hashes, offsets = _hash_shingles(texts, 5)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.diff(offsets).tolist() == [
        len(shingles(text)) for text in texts.to_pylist()
    ]
    assert peak_bytes < 4 * hashes.nbytes


def test_arrow_batch_size_is_capped_for_long_texts(spark, documents):
    docs = documents([f"{n} {'x' * 100_000}" for n in range(120)]).select(
        "doc_id", "text"
    )
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(conf_key)
    oversized_batches = spark.sparkContext.accumulator(0)

    def count_oversized_batches(batches):
        for batch in batches:
            oversized_batches.add(int(batch.nbytes > 2**22))
            yield batch

    clusters_df = join.cluster_documents(
        docs.mapInArrow(count_oversized_batches, docs.schema)
    )
    assert_same_rows(collect_sorted_rows(clusters_df), [(n, 1, n) for n in range(120)])
    assert oversized_batches.value == 0
    assert spark.conf.get(conf_key) == original_value


def test_sample_corpus_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    expected = connection.execute(
        plain_sql.statement("near_duplicate_groups")
    ).fetchall()
    assert_same_rows(
        collect_sorted_rows(queries.near_duplicate_groups(spark, sample)), expected
    )


def test_deduplication_keeps_one_row_per_cluster_with_duplicate_or_null_ids(documents):
    a, b, c = (prose(seed, 80) for seed in "abc")
    rows = [
        (5, a),
        (5, a),
        (7, replace_words(a, 9)),
        (None, a),
        (5, b),
        (None, c),
        (8, None),
        (9, ""),
    ]
    docs = documents([{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    deduplicated_df = join.deduplicate_by_similarity(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_same_rows(
        [row[:2] for row in collect_sorted_rows(deduplicated_df)], [rows[0], *rows[4:]]
    )
