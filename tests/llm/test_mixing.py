"""Test the data mix against a sequential reference for budget redistribution and apportionment."""

import random
from collections import Counter, defaultdict

import pytest

from salesmart.llm.mixing import MixConfig, cyclic_weights, plan_mix
from tests.llm.support import EDGE_CASE_TEXTS, split_words
from tests.support import collect_sorted_rows

RECIPE = MixConfig(block_words=16, shard_blocks=25)


def redistribute_budget(sizes, weights, budget):
    capped = {}
    while uncapped_weight := sum(
        weight for source, weight in weights.items() if source not in capped
    ):
        words_per_weight = (budget - sum(capped.values())) / uncapped_weight
        targets = {
            source: words_per_weight * weight for source, weight in weights.items()
        } | capped
        newly_capped = {
            source: 3 * size
            for source, size in sizes.items()
            if targets[source] > 3 * size
        }
        if not newly_capped:
            return targets
        capped |= newly_capped
    return capped


def make_corpus():
    rng = random.Random(0)
    counts = {
        "hot": 120,
        "b": 30,
        "B": 3,
        "é": 20,
        "😀": 9,
        "\uffff": 9,
        "": 1,
        None: 12,
    }
    texts = [
        (s, "w " * rng.randint(1, 60))
        for s, count in counts.items()
        for _ in range(count)
    ]
    texts += [
        *(("b", text) for text in EDGE_CASE_TEXTS),
        ("blank", None),
        ("hot", "w " * 2000),
    ]
    rows = [
        {"doc_id": n, "source": source, "text": text}
        for n, (source, text) in enumerate(texts)
    ]
    return [*rows, rows[0], rows[1] | {"doc_id": None}]


@pytest.mark.usefixtures("as_if_large")
def test_plan_matches_sainte_lague_apportionment_regardless_of_partitioning(documents):
    rows, sizes = make_corpus(), Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_budget(
        sizes, {source: n % 3 + 1 for n, source in enumerate(sources)}, sizes.total()
    )
    block_counts, quotas = Counter(), Counter()
    for block in range(round(sizes.total() / 16)):
        eligible_sources = [
            source
            for source in sources
            if block_counts[source] * 16 < 3 * sizes[source]
        ]
        selected_source = max(
            eligible_sources,
            key=lambda source: round(
                targets[source] / (2 * block_counts[source] + 1), 7
            ),
        )
        block_counts[selected_source] += 1
        quotas[block // 25, selected_source] += 1

    docs = documents(rows)
    weights = cyclic_weights(docs)
    mix = plan_mix(docs, weights, RECIPE)
    planned_rows = mix.documents.collect()
    sampled_words = Counter()
    assert Counter(row[:2] for row in planned_rows) == Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in rows
    )
    for row in planned_rows:
        sampled_words[row.source] += row.taken
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
    assert sampled_words == Counter(
        {
            source: min(16 * block_counts[source], 3 * sizes[source])
            for source in sources
        }
    )
    assert {row[:2]: row[2] for row in collect_sorted_rows(mix.quotas)} == quotas

    position_counts = Counter()
    word_usage = defaultdict(Counter)
    for piece in mix.pieces.collect():
        position_counts.update(
            (piece.shard, piece.position + n) for n in range(piece.n_words)
        )
        word_usage[piece.doc_id].update(
            range(piece.first_word, piece.first_word + piece.n_words)
        )
    assert (
        set(position_counts.values()) == {1}
        and position_counts.total() == sampled_words.total()
    )
    for row in (row for row in planned_rows if row.doc_id and row.size):
        epochs = sampled_words[row.source] // row.source_size
        assert {word_usage[row.doc_id][word] for word in range(row.size)} <= {
            epochs,
            epochs + 1,
        }

    assert collect_sorted_rows(
        plan_mix(docs.repartition(5), weights, RECIPE).pieces
    ) == collect_sorted_rows(mix.pieces)


def test_unweighted_sources_are_not_sampled_and_weighted_sources_are_capped(
    spark, documents
):
    rows = [
        {"doc_id": n, "source": s, "text": "w " * 10**n} for n, s in enumerate("abc")
    ]
    docs = documents(rows)
    weights = spark.sql("VALUES ('a', 1.0), ('b', 0.5), ('absent', 9.0)").toDF(
        "source", "weight"
    )
    planned_df = plan_mix(docs, weights, MixConfig(block_words=1)).documents
    expected = [(0, 3, 3), (1, 30, 30), (2, 0, 0)]
    assert (
        collect_sorted_rows(planned_df.select("doc_id", "target", "taken")) == expected
    )
