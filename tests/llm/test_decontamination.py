"""Tests for benchmark decontamination, checked against a brute-force sliding-window comparison."""

import random
import re

import pytest

from salesmart.llm.decontamination import (
    SeedConfig,
    flag_contamination,
    drop_contaminated,
    find_overlaps,
)
from salesmart.operators.scratch import materialize
from tests.llm.support import BENCHMARK, EDGE_CASE_TEXTS, replace_words, prose
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def find_contaminated_spans(doc_text, item_text):
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (doc_text, item_text)
    )
    window_size, max_mismatches = (
        (13, 2) if len(item_tokens) >= 13 else (len(item_tokens), 0)
    )
    match_mask = [" "] * len(doc_tokens)
    for doc_start in range(
        len(doc_tokens) - window_size + 1 if window_size >= 8 else 0
    ):
        for item_start in range(len(item_tokens) - window_size + 1):
            if (
                sum(
                    a != b
                    for a, b in zip(
                        doc_tokens[doc_start : doc_start + window_size],
                        item_tokens[item_start:],
                    )
                )
                <= max_mismatches
            ):
                match_mask[doc_start : doc_start + window_size] = "x" * window_size
    return [
        (match.start(), len(match[0]))
        for match in re.finditer("x+", "".join(match_mask))
    ]


@pytest.mark.parametrize("block_tokens", [10_000, 60])
def test_overlaps_match_brute_force(documents, frame, block_tokens):
    rng = random.Random(0)
    items = [*map(prose, range(5), [40, 13, 12, 8, 7]), "la " * 15, None, ""]
    items.append(" ".join(rng.choices("ab", k=20)))
    texts = [*EDGE_CASE_TEXTS, *items, "la " * 40, items[0].upper().replace(" ", ",\n")]
    texts += [replace_words(items[1], i, j) for i in range(13) for j in range(i)]
    texts += [" ".join(rng.choices("ab", k=40)) for _ in range(20)]
    for n in range(120):
        perturbed_item = replace_words(
            rng.choice(items[:5]), *rng.sample(range(40), rng.randint(0, 9))
        )
        texts.append(
            f"{prose(n + 10, n % 4)} {perturbed_item} {prose(-n - 0.5, n % 3)}"
        )

    benchmark_df = frame(BENCHMARK, [*enumerate(items), (0, items[0])])
    overlaps_df = find_overlaps(
        documents(texts), benchmark_df, block_tokens=block_tokens
    ).drop("key")
    expected = [
        (doc_id, item_id, *span)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for span in find_contaminated_spans(text, item)
    ]
    assert_same_rows(collect_sorted_rows(overlaps_df), expected)


def test_each_job_broadcasts_at_most_one_benchmark_block(documents, frame, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr("salesmart.llm.decontamination.materialize", materialize_spy)
    item = prose(0, 100)
    overlaps_df = find_overlaps(
        documents([item]), frame(BENCHMARK, [(0, item)]), block_tokens=40
    )
    broadcast_counts = [
        get_executed_plan(df).count("BroadcastExchange")
        for df in [*materialized_dfs, overlaps_df]
    ]
    assert (max(broadcast_counts), sum(broadcast_counts)) == (1, 3)
    assert collect_sorted_rows(overlaps_df.drop("key")) == [(0, 0, 0, 100)]


def test_decontamination_handles_long_texts_duplicates_and_null_ids(documents, frame):
    item = prose(0, 30)
    benchmark_df = frame(BENCHMARK, [(4, item), (3, item), (None, prose(1, 20))])
    rows = [
        (1, f"{prose(2, 100_000)} {item}"),
        (2, item),
        (2, item),
        (2, "clean"),
        (3, None),
    ]
    rows.append((None, prose(1, 20)))
    docs_df = documents([{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    contaminated = (True, 2, 30, 3)
    clean = (False, 0, 0, None)
    assert_same_rows(
        collect_sorted_rows(flag_contamination(docs_df, benchmark_df)),
        [
            (1, *contaminated),
            (2, *contaminated),
            (2, *contaminated),
            (2, *clean),
            (3, *clean),
        ]
        + [(None, True, 1, 20, None)],
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert [row[:2] for row in collect_sorted_rows(clean_df)] == rows[3:5]


def test_handles_empty_tables(documents, frame):
    assert (
        drop_contaminated(documents([prose(0, 30)]), frame(BENCHMARK, [])).count() == 1
    )
    assert (
        flag_contamination(
            documents([]), frame(BENCHMARK, [(0, prose(0, 30))])
        ).collect()
        == []
    )


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedConfig(substitutions=3)
