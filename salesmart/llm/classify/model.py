"""Naive Bayes support vector machines (Wang and Manning, ACL 2012) over hashed n-grams.

Spark computes each n-gram's document frequency per class. The log ratio of those counts scales the
n-gram's binary feature, a linear hinge-loss model is fitted to the scaled features, and its
margin is calibrated into a probability. Scoring is one pass over the texts with no shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm import ragged
from salesmart.llm.classify.solvers import fit_hinge, fit_sigmoid, sigmoid
from salesmart.llm.columns import sanitize_text
from salesmart.operators.scratch import Scratch

HASH_BITS = 22
NUM_HASH_BUCKETS = 1 << HASH_BITS
CALIBRATION_FOLDS = 3

# Yields (64-bit hashes, source row ids) for each n-gram type in turn.
NgramExtractor = Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class TrainingConfig:
    """Feature extractor and hyperparameters for training a classifier.

    Training uses the full text of up to `max_documents` labelled documents, sampled by id hash.
    Feature selection keeps the top `max_features` n-grams whose likelihood-ratio statistic (G-test)
    against the label is at least `min_evidence`. The two limits bound the size of the training
    matrix, at two bytes per entry. `cost` is the SVM's C, weighing hinge loss against the L2 penalty.
    """

    ngrams: NgramExtractor
    cost: float
    min_evidence: float = 15.0
    max_documents: int = 20_000
    max_features: int = 2048

    def __post_init__(self) -> None:
        if (
            self.cost <= 0
            or self.max_documents < 1
            or not 0 < self.max_features < 2**15
        ):
            raise ValueError(
                "cost and bounds must be positive, and max_features below 32768"
            )


class Classifier(NamedTuple):
    """A trained linear model over hash buckets (`slots`).

    The log-odds of label 1 are `intercept` plus the `weights` of the buckets present in a text.
    """

    ngrams: NgramExtractor
    slots: np.ndarray
    weights: np.ndarray
    intercept: float


def train(docs: DataFrame, labels: DataFrame, config: TrainingConfig) -> Classifier:
    """Train a classifier from `labels`, a table with `doc_id` and a `label` of 0 or 1.

    Null labels, ids with conflicting labels and ids without a document are skipped. Duplicate ids
    count once, and null text is treated as empty. Without usable features, the classifier predicts
    the smoothed prior of label 1 for every text, which is 0.5 if there are no labels.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = scratch.table(
            _sample_labelled_docs(docs, labels, config.max_documents)
        )
        buckets, ratios = _log_count_ratios(sample, config)

        def featurize(texts: pa.Array) -> list[pa.Array]:
            rows, columns = _binary_features(texts, config.ngrams, buckets)
            bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
            return [ragged.to_list_array(columns.astype(np.int16), bounds)]

        schema = "features array<short>"
        keep_cols = ["doc_id", "label"]
        matrix = (
            ragged.measure_texts(sample, featurize, schema, keep_cols)
            .toArrow()
            .sort_by("doc_id")
        )

    # Append a constant feature to every row for the bias term.
    rows = [
        np.append(row.values.to_numpy(), np.int16(len(buckets)))
        for row in matrix["features"]
    ]
    y = 2.0 * matrix["label"].to_numpy() - 1
    scales = np.append(ratios, 1 / np.sqrt(config.cost))
    coefs, (slope, intercept) = _fit_calibrated(rows, y, scales, config.cost)
    return Classifier(
        config.ngrams, buckets, slope * coefs[:-1], slope * coefs[-1] + intercept
    )


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return `doc_id` and the probability of label 1 (`score`) for each row, including duplicates.

    The score depends only on the text, which is never truncated. Null text is scored as an empty
    string, and empty input returns no rows.
    """

    def predict_proba(texts: pa.Array) -> list[np.ndarray]:
        rows, columns = _binary_features(texts, classifier.ngrams, classifier.slots)
        margins = np.bincount(rows, classifier.weights[columns], len(texts))
        return [sigmoid(margins + classifier.intercept)]

    return ragged.measure_texts(docs, predict_proba, "score double")


def _fit_calibrated(
    rows: list[np.ndarray], y: np.ndarray, scales: np.ndarray, cost: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the SVM and return its feature coefficients and sigmoid calibration parameters.

    Margins on a model's own training rows are overconfident, so the sigmoid is fitted to
    out-of-fold margins.
    """

    def fit_coefs(train_mask: np.ndarray) -> np.ndarray:
        return scales * fit_hinge(
            list(compress(rows, train_mask)), y[train_mask], scales, cost
        )

    folds = np.arange(len(rows)) % CALIBRATION_FOLDS
    margins = np.zeros(len(rows))
    # Skip cross-validation if the bias is the only feature, since it cannot distinguish rows.
    for fold in range(CALIBRATION_FOLDS if len(scales) > 1 else 0):
        coefs = fit_coefs(folds != fold)
        margins[folds == fold] = [
            coefs[row].sum() for row in compress(rows, folds == fold)
        ]
    return fit_coefs(folds >= 0), fit_sigmoid(margins, y)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample `doc_id`, `label` and `text`. Ids are limited first, so they are safe to broadcast."""
    sampled = (
        labels.select("doc_id", F.col("label").cast("int"))
        .where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _log_count_ratios(
    sample: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select features and return their hash buckets, ascending, with their log-count ratios."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * NUM_HASH_BUCKETS, np.int32)
        for chunk in ragged.split_batches(batches):
            rows, buckets = _distinct_hash_buckets(chunk["text"], config.ngrams)
            np.add.at(
                counts, 2 * buckets + chunk["label"].to_numpy()[rows], np.int32(1)
            )
        seen = np.flatnonzero(counts[::2] | counts[1::2])
        yield pa.record_batch(
            [seen, counts[2 * seen], counts[2 * seen + 1]], ["slot", "no", "yes"]
        )

    negatives, positives = sample.agg(
        *(F.count_if(F.col("label") == n) for n in (0, 1))
    ).first()
    if not (negatives and positives):
        return np.zeros(0, np.int64), np.zeros(0)
    neg_count = F.col("no")
    pos_count = F.col("yes")
    total = negatives + positives
    doc_fraction = (neg_count + pos_count) / total
    cells = [
        (neg_count, negatives * doc_fraction),
        (pos_count, positives * doc_fraction),
        (negatives - neg_count, negatives * (1 - doc_fraction)),
        (positives - pos_count, positives * (1 - doc_fraction)),
    ]
    g_stat = 2 * sum(
        F.when(n > 0, n * F.log(n / expected)).otherwise(0) for n, expected in cells
    )
    ratio = F.log(
        (pos_count / positives + 1 / total) / (neg_count / negatives + 1 / total)
    )
    selected = (
        sample.select("label", "text")
        .mapInArrow(count_partition, "slot long, no int, yes int")
        .groupBy("slot")
        .agg(F.sum("no").alias("no"), F.sum("yes").alias("yes"))
        .select("slot", ratio.alias("ratio"), g_stat.alias("evidence"))
        .where(F.col("evidence") >= config.min_evidence)
        .orderBy(F.desc("evidence"), "slot")
        .limit(config.max_features)
        .toArrow()
        .sort_by("slot")
    )
    return selected["slot"].to_numpy(), selected["ratio"].to_numpy()


def _binary_features(
    texts: pa.Array, extract_ngrams: NgramExtractor, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse (row, column) indices marking which of `buckets` occur in each text."""
    bucket_mask = np.zeros(NUM_HASH_BUCKETS, bool)
    bucket_mask[buckets] = True
    rows, matched_buckets = _distinct_hash_buckets(texts, extract_ngrams, bucket_mask)
    return rows, np.searchsorted(buckets, matched_buckets)


def _distinct_hash_buckets(
    texts: pa.Array,
    extract_ngrams: NgramExtractor,
    bucket_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row id, hash bucket) pairs for the texts' n-grams."""
    pairs = []
    for hashes, rows in extract_ngrams(texts):
        buckets = hashes * ragged.HASH_MULTIPLIER
        buckets >>= np.uint64(64 - HASH_BITS)
        buckets = buckets.view(np.int64)
        selected = (
            slice(None)
            if bucket_mask is None
            else np.flatnonzero(bucket_mask.take(buckets))
        )
        pairs.append(rows[selected] << HASH_BITS | buckets[selected])
    pairs = np.concatenate(pairs)
    pairs.sort()
    pairs = pairs[ragged.run_starts(pairs)]
    return pairs >> HASH_BITS, pairs & (NUM_HASH_BUCKETS - 1)
