"""Word and word-shape n-gram features for the quality classifier.

A shape encodes the classes of a word's first and last bytes, and whether the word completes a
bigram seen earlier in the text. Shapes generalize to out-of-vocabulary words and capture
repetition, which binary word features cannot.
"""

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from salesmart.llm import ragged
from salesmart.llm.classify.model import TrainingConfig

# A shape n-gram emits one binary feature for each threshold that its count / word count exceeds.
RATIO_THRESHOLDS = (0, 1 / 16, 1 / 8, 1 / 4, 1 / 2)

_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    ascii_uppercase.encode(),
    digits.encode(),
    b".,;:?'\"()",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(n for n, chars in enumerate(_BYTE_CLASSES, 1) if byte in chars)
        for byte in range(256)
    ]
)


def word_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed unigrams and bigrams of words and word shapes, with their row ids."""
    words = ragged.split_words(texts)
    unigrams = words.hashes()
    rows = ragged.bounds_to_row_ids(words.bounds)
    bigram_idx = np.flatnonzero(words.remaining() > 1)
    bigrams = ragged.hash_windows(unigrams, 2)[bigram_idx]
    yield unigrams, rows
    yield bigrams, rows[bigram_idx]

    is_repeat = np.zeros(len(rows), np.int64)
    is_repeat[bigram_idx + 1] = ragged.flag_duplicates(bigrams, rows[bigram_idx])[1]
    first, last = (
        _BYTE_TO_CLASS[words.data[pos]] for pos in (words.starts, words.ends - 1)
    )
    shapes = (first * _NUM_BYTE_CLASSES + last) * 2 + is_repeat
    shape_bigrams = (
        shapes[bigram_idx] * 2 * _NUM_BYTE_CLASSES**2 + shapes[bigram_idx + 1]
    )
    features = [
        (is_repeat, rows),
        (last, rows),
        (shapes, rows),
        (shape_bigrams, rows[bigram_idx]),
    ]
    for type_id, (ngrams, row_ids) in enumerate(features):
        packed_keys, counts = np.unique(row_ids << 16 | ngrams, return_counts=True)
        ratios = counts / np.diff(words.bounds)[packed_keys >> 16]
        for level, threshold in enumerate(RATIO_THRESHOLDS):
            keys = packed_keys[ratios > threshold]
            yield ragged.splitmix64(
                (keys & 0xFFFF) << 16 | type_id << 8 | level
            ), keys >> 16


QUALITY_CONFIG = TrainingConfig(word_ngrams, cost=0.01)
