"""Test quality metrics against a pure-Python reference, and filter policies at their thresholds."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salesmart.llm import quality_rules, queries
from salesmart.llm.quality_rules import (
    RULE_BITS,
    POLICIES,
    STANDARD_POLICY,
    compute_rule_ablations,
    compute_quality_metrics,
)
from tests.llm.support import EDGE_CASE_TEXTS, prose, split_words
from tests.support import collect_sorted_rows


def measured(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_edge_case_and_long_texts(documents):
    passage = prose(1, 8)
    texts = [*EDGE_CASE_TEXTS, "x " * 8, "x " * 9, passage, passage, "y" * 3_000_000]
    texts.append(f"{passage} {prose(2, 300_000)} {passage}")
    metrics_df = compute_quality_metrics(documents(texts)).select(
        "doc_id", *quality_rules.MEASUREMENTS[:5]
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(metrics_df)} == dict(
        enumerate(map(measured, texts))
    )


def test_sample_corpus_matches_reference_metrics_and_labels(spark, sample):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample).collect()
    }
    for doc in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        row = verdicts[doc["doc_id"]]
        assert row[1:6] == measured(doc["text"])
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
    for label in pq.read_table(f"{sample}/labels.parquet").to_pylist():
        row = verdicts[label["doc_id"]]
        assert row.kept == (label["quality"] == 1 and not row.base_failed)


def test_each_rule_sets_its_failure_bit_past_its_threshold(documents):
    # The low-quality texts are synthetic.
    repeated_passage = f"{prose(1, 15)} and {prose(1, 15)}"
    cases = {
        prose(0, 20): [],
        prose(0, 19): ["too_short"],
        f"{repeated_passage} {prose(2, 69)}": [],
        f"{repeated_passage} {prose(2, 68)}": ["repeated_passages"],
        prose(0, 20) + "####": [],
        prose(0, 20) + "#####": ["symbol_heavy"],
        "".join(f"{prose(n, 4)}\nread this next\n" for n in range(9)): [
            "repeated_lines"
        ],
        prose(0, 20).replace(" ", " --- "): ["few_real_words"],
        " ".join(f"{word} {word}" for word in prose(0, 20).split()): ["stuttering"],
        prose(0, 20).upper(): ["shouting"],
        prose(0, 20).replace(" ", "123 "): ["digit_heavy"],
        prose(0, 20).replace(" ", "lengthy "): ["odd_word_length"],
        prose(0, 20).replace(" ", "\n"): ["list_like"],
    }
    failures = dict(
        compute_quality_metrics(documents(cases)).select("doc_id", "failures").collect()
    )
    assert failures == dict(enumerate(map(quality_rules.mask_of, cases.values())))


def test_policies_and_ablations_are_evaluated_from_failure_bitmask(spark):
    soft_bit = RULE_BITS["list_like"]
    other_soft_bit = RULE_BITS["digit_heavy"]
    hard_bit = RULE_BITS["shouting"]
    bitmasks = [
        0,
        soft_bit,
        soft_bit | other_soft_bit,
        hard_bit,
        hard_bit,
        hard_bit | RULE_BITS["too_short"],
    ]
    failures = F.explode(F.lit(bitmasks)).alias("failures")
    metrics_df = spark.range(1).select(failures, F.lit(10).alias("n_words"))
    pass_counts_df = metrics_df.agg(
        *(F.count_if(policy.keeps(F.col("failures"))) for policy in POLICIES)
    )
    assert collect_sorted_rows(pass_counts_df) == [(5, 2, 1)]
    report = {
        row.rule: row[2:]
        for row in compute_rule_ablations(metrics_df, [STANDARD_POLICY]).collect()
    }
    assert report["shouting"] == (2, 3, 2, 20)
    assert report["list_like"] == (2, 2, 1, 10)
    assert report["too_short"] == (2, 1, 0, 0)


def test_filtering_preserves_schema_and_duplicate_rows(documents):
    valid_doc = {"doc_id": None, "text": prose(0, 30)}
    docs = documents([valid_doc, valid_doc, *EDGE_CASE_TEXTS])
    filtered_df = quality_rules.filter_by_policy(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.where("doc_id IS NULL")
    )


def test_empty_corpus_produces_no_ablations(documents):
    assert (
        compute_rule_ablations(compute_quality_metrics(documents([]))).collect() == []
    )
