"""Character n-gram features for the toxicity classifier, robust to spelling variations."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salesmart.llm import ragged
from salesmart.llm.classify.model import TrainingConfig

NGRAM_SIZES = (3, 4, 5, 6, 7)

# Map non-alphanumeric ASCII to a space, so a word has the same n-grams whatever delimiter follows.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
)


def character_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashed code point n-grams of lowercased, space-padded text for each of `NGRAM_SIZES`."""
    # Pad both sides with enough spaces that no n-gram spans two texts.
    separator, padding = (
        pa.scalar(text, texts.type) for text in ("", " " * (max(NGRAM_SIZES) - 1))
    )
    padded = pc.binary_join_element_wise(
        padding, pc.utf8_lower(texts), padding, separator
    )
    normalized = (
        _BYTE_NORMALIZATION_TABLE.take(ragged.utf8_buffers(padded)[0])
        .tobytes()
        .decode()
        + padding.as_py()
    )
    code_points = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    rows = ragged.bounds_to_row_ids(
        ragged.lengths_to_bounds(pc.utf8_length(padded).to_numpy())
    )

    hashes = np.zeros(len(rows), np.uint64)
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = hashes * ragged.HASH_MULTIPLIER
        hashes += code_points[size - 1 : size - 1 + len(rows)]
        if size in NGRAM_SIZES:
            yield hashes, rows


# Each toxic term yields dozens of n-grams, so allow enough features that the dominant language
# does not displace the others.
TOXICITY_CONFIG = TrainingConfig(
    character_ngrams, cost=0.01, min_evidence=10.0, max_features=8192
)
