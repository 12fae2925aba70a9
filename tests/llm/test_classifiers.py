"""Tests for classifier accuracy on held-out data and solver convergence to a known optimum."""

import zlib
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from salesmart.llm import queries
from salesmart.llm.classify.model import score, train
from salesmart.llm.classify.quality import QUALITY_CONFIG
from salesmart.llm.classify.solvers import fit_hinge
from salesmart.llm.classify.toxicity import TOXICITY_CONFIG
from tests.llm.support import DOCUMENTS, LABELS, EDGE_CASE_TEXTS, prose
from tests.support import collect_sorted_rows, write_table


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("query", "label", "threshold", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.3, 0.97),
        (queries.toxicity_scores, "toxic", 0.5, 0.9),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, large_sample, query, label, threshold, least_recall
):
    scores = query(spark, large_sample).toPandas()
    assert len(scores) == len(pd.read_parquet(f"{large_sample}/documents.parquet"))
    assert scores.held_out.equals(scores.doc_id.map(is_held_out))
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= threshold)).all()
    held_out = scores[scores.held_out].merge(
        pd.read_parquet(f"{large_sample}/labels.parquet")
    )
    recall_by_class = (
        (held_out.predicted == held_out[label]).groupby(held_out[label]).mean()
    )
    assert recall_by_class.min() >= least_recall


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    # "grumblewit" is a synthetic stand-in for a toxic word.
    rows = [
        {"doc_id": n, "text": prose(n, 20) + " grumblewit" * (n % 2)} for n in range(80)
    ]
    write_table(tmp_path, DOCUMENTS, rows)

    def compute_scores(flip_held_out):
        labels = [
            (n, None, n % 2 ^ (flip_held_out and is_held_out(n))) for n in range(80)
        ]
        write_table(tmp_path, LABELS, labels)
        return collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path)))

    baseline_scores = compute_scores(flip_held_out=False)
    assert baseline_scores == compute_scores(flip_held_out=True)
    assert all(predicted == doc_id % 2 for doc_id, _, _, predicted in baseline_scores)


@pytest.mark.parametrize(
    "learner", [QUALITY_CONFIG, TOXICITY_CONFIG], ids=["words", "characters"]
)
def test_training_and_scoring_handle_edge_case_rows(documents, frame, learner):
    texts = [prose(n, 20) + " grumblewit" * (n % 2) for n in range(100)]
    docs_df = documents(
        [
            *texts,
            *EDGE_CASE_TEXTS,
            {"doc_id": 1, "text": texts[1]},
            {"text": "nameless"},
        ]
    )
    labels = [(n, n % 2 * (n < 100)) for n in range(110)] + [
        (0, 1),
        (1, 1),
        (2, None),
        (None, 1),
    ]
    labels = frame(LABELS, labels).withColumnRenamed("quality", "label")
    classifier = train(docs_df, labels, replace(learner, max_documents=90))

    long_text = prose("long", 200_000)
    test_df = documents([*EDGE_CASE_TEXTS, long_text, f"{long_text} grumblewit", ""])
    scores = dict(score(test_df, classifier).collect())
    assert scores[0] == scores[1] == scores[8]
    assert scores[6] < 0.5 < scores[7]
    assert (
        score(docs_df, classifier).where("score BETWEEN 0 AND 1").count()
        == docs_df.count()
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(
    documents, frame, labels, expected
):
    docs_df = documents(["a", "b c"])
    classifier = train(
        docs_df,
        frame(LABELS, labels).withColumnRenamed("quality", "label"),
        QUALITY_CONFIG,
    )
    assert [row.score for row in score(docs_df, classifier).collect()] == pytest.approx(
        [expected] * 2
    )
    assert score(documents([]), classifier).collect() == []


def test_coordinate_descent_converges_to_max_margin_or_raises():
    rows = [np.array(row) for row in ([0], [0, 1], [1], [2], [2], [2])]
    solver_args = rows, np.array([1, 1, -1, 1, -1, -1]), np.array([2.0, -1.0, 1.0])
    assert fit_hinge(*solver_args, cost=50, tolerance=1e-9) == pytest.approx(
        [1, 1, -1], abs=1e-3
    )
    with pytest.raises(RuntimeError, match="converge"):
        fit_hinge(*solver_args, cost=50, max_passes=1)
