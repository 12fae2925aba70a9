"""Heuristic quality rules, recorded as per-document metrics and a failure bitmask.

Texts are scanned once. Every rule is evaluated and its result stored as one bit, so switching
policies or running a rule ablation only takes bitwise operations on the small metrics table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm import ragged
from salesmart.operators.frames import explode_structs, make_struct

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_words",
    "n_letter_words",
    "n_stutters",
    "n_capitals",
    "n_digits",
)

# Failure condition for each rule. A rule's position determines its bit, and persisted bitmasks
# depend on it: append new rules, and never reorder, change or remove existing ones.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbol_heavy": "100 * n_symbols > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_words > 30 * n_words",
    "few_real_words": "100 * n_letter_words < 60 * n_words",
    "stuttering": "100 * n_stutters > 30 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "digit_heavy": "100 * n_digits > 30 * word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "list_like": "n_lines >= 10 AND n_words < 3 * n_lines",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class FilterPolicy:
    """Reject a document that fails any `hard` rule or more than `tolerance` of the `soft` rules."""

    version: str
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerance: int = 1

    def keeps(self, failures: Column) -> Column:
        """Return whether the `failures` bitmask passes this policy."""
        hard, soft = (
            failures.bitwiseAND(mask_of(rules)) for rules in (self.hard, self.soft)
        )
        return (hard == 0) & (F.bit_count(soft) <= self.tolerance)


def mask_of(rules: Sequence[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(RULE_BITS[rule] for rule in set(rules))


BASE_POLICY = FilterPolicy("1-base", hard=("too_short", "repeated_passages"))
STANDARD_POLICY = FilterPolicy(
    "2-standard",
    hard=(
        *BASE_POLICY.hard,
        "symbol_heavy",
        "repeated_lines",
        "few_real_words",
        "stuttering",
        "shouting",
    ),
    soft=("digit_heavy", "odd_word_length", "list_like"),
)
STRICT_POLICY = FilterPolicy(
    "3-strict", hard=(*STANDARD_POLICY.hard, *STANDARD_POLICY.soft)
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def compute_quality_metrics(
    docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, metrics and `failures` for each input row, including duplicates.

    - `word_chars`: code points in words. `n_symbols`: characters in `SYMBOLS`.
    - `n_lines`: non-blank lines. `n_dup_lines`: those that duplicate an earlier line.
      `dup_line_words`: words in those duplicate lines.
    - `n_repeat_words`: words covered by a repeated n-gram of `REPEAT_WINDOW` words.
    - `n_letter_words`: words containing an ASCII letter or any non-ASCII character.
    - `n_stutters`: words equal to the previous word. `n_capitals`, `n_digits`: A-Z and 0-9.

    Null or blank texts have all-zero metrics and fail `too_short`. Texts are not truncated, values
    exactly at a threshold pass, extra columns are ignored, and empty input produces no rows.
    """
    schema = ", ".join(f"{name} long" for name in MEASUREMENTS)
    bits = (
        F.expr(condition).cast("long") * RULE_BITS[rule]
        for rule, condition in RULES.items()
    )
    metrics = ragged.measure_texts(docs, _measure, schema, keep)
    return metrics.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits))


def filter_by_policy(
    docs: DataFrame, policy: FilterPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return rows that pass `policy`, preserving all columns regardless of name. No shuffle."""
    metrics = compute_quality_metrics(docs, keep=[F.struct("*").alias("document")])
    return metrics.where(policy.keeps(F.col("failures"))).select("document.*")


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[FilterPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents kept, the documents failing the rule, and the
    documents and words recovered by removing the rule. Empty input produces no rows.
    """
    failures = F.col("failures")
    counts_by_mask = metrics.groupBy("failures").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = explode_structs(
        make_struct(
            policy=F.lit(policy.version),
            rule=F.lit(rule),
            kept=policy.keeps(failures),
            fails=failures.bitwiseAND(RULE_BITS[rule]) != 0,
            kept_without=policy.keeps(failures.bitwiseAND(~RULE_BITS[rule])),
        )
        for policy in policies
        for rule in (*policy.hard, *policy.soft)
    )
    is_recovered = F.col("kept_without") & ~F.col("kept")

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.col(col_name) * condition.cast("long"))

    return (
        counts_by_mask.select("documents", "words", ablations)
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", F.col("kept")).alias("documents_kept"),
            sum_if("documents", F.col("fails")).alias("documents_failing"),
            sum_if("documents", is_recovered).alias("documents_regained"),
            sum_if("words", is_recovered).alias("words_regained"),
        )
    )


def _measure(texts: pa.Array) -> list[np.ndarray]:
    words = ragged.split_words(texts)
    metrics = (
        _measure_characters(words) | _measure_lines(words) | _measure_repetition(words)
    )
    return [metrics[name].astype(np.int64) for name in MEASUREMENTS]


def _measure_characters(words: ragged.TokenizedTexts) -> dict[str, np.ndarray]:
    data = words.data

    def in_range(first: str, last: str) -> np.ndarray:
        return (data >= ord(first)) & (data <= ord(last))

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return ragged.row_counts(mask, words.text_bounds)

    is_letter = in_range("a", "z") | in_range("A", "Z") | (data >= 0x80)
    has_letter = np.logical_or.reduceat(is_letter, words.starts)
    continuation_bytes = count_per_text(in_range("\x80", "\xbf"))
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": ragged.row_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": count_per_text(
            reduce(np.logical_or, (data == symbol for symbol in SYMBOLS))
        ),
        "n_letter_words": ragged.row_counts(has_letter, words.bounds),
        "n_capitals": count_per_text(in_range("A", "Z")),
        "n_digits": count_per_text(in_range("0", "9")),
    }


def _measure_lines(words: ragged.TokenizedTexts) -> dict[str, np.ndarray]:
    line_bounds = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    words_per_line = np.diff(np.searchsorted(words.starts, line_bounds))
    nonblank_lines = np.flatnonzero(words_per_line)
    starts = line_bounds[nonblank_lines]
    ends = line_bounds[nonblank_lines + 1]
    bounds = np.searchsorted(starts, words.text_bounds)
    hashes = ragged.hash_spans(words.data, starts, ends)
    _, is_duplicate = ragged.flag_duplicates(hashes, ragged.bounds_to_row_ids(bounds))
    return {
        "n_lines": np.diff(bounds),
        "n_dup_lines": ragged.row_counts(is_duplicate, bounds),
        "dup_line_words": ragged.row_sums(
            words_per_line[nonblank_lines] * is_duplicate, bounds
        ),
    }


def _measure_repetition(words: ragged.TokenizedTexts) -> dict[str, np.ndarray]:
    hashes = words.hashes()
    remaining = words.remaining()
    ngram_starts = np.flatnonzero(remaining >= REPEAT_WINDOW)
    ngrams = ragged.hash_windows(hashes, REPEAT_WINDOW)[ngram_starts]
    is_repeated, _ = ragged.flag_duplicates(
        ngrams, ragged.bounds_to_row_ids(words.bounds)[ngram_starts]
    )
    is_covered = np.zeros(len(hashes), bool)
    is_covered[ngram_starts[is_repeated][:, None] + np.arange(REPEAT_WINDOW)] = True
    equals_next_word = (hashes[:-1] == hashes[1:]) & (remaining[:-1] > 1)
    return {
        "n_repeat_words": ragged.row_counts(is_covered, words.bounds),
        "n_stutters": ragged.row_counts(equals_next_word, words.bounds),
    }
