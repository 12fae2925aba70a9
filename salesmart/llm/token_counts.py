"""Count byte-level BPE tokens using vectorized merges over ragged arrays.

Each task splits a chunk of texts into pre-tokens and stores the distinct ones in a ragged array of
symbols. In each round, every pre-token merges all occurrences of its own lowest-ranked pair at
once. A pre-token with no mergeable pair leaves the active set, and its length is its token count.
"""

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from salesmart.llm import ragged

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Suffixes that stay attached to an apostrophe at the start of a pre-token.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Larger chunks deduplicate better: each distinct pre-token is merged only once per chunk.
_CHUNK_BYTES = 2**22
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """Array representation of a byte-level BPE tokenizer, a few megabytes in total."""

    byte_symbols: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_symbols: np.ndarray
    joinable_bytes: np.ndarray
    character_classes: np.ndarray
    special_tokens: tuple[str, ...]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a `tokenizers` JSON file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    Executors do not need the file. Raises `ValueError` for anything but plain byte-level BPE.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_plain_byte_bpe(spec):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    token_ids = spec["model"]["vocab"]
    raw_merges = spec["model"]["merges"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges]
    pairs = np.array(
        [token_ids[left] << 32 | token_ids[right] for left, right in merges], np.int64
    )
    order = np.argsort(pairs)
    char_to_byte = {character: byte for byte, character in enumerate(_byte_alphabet())}
    byte_pairs = [
        char_to_byte[left[-1]] << 8 | char_to_byte[right[0]] for left, right in merges
    ]
    return Vocabulary(
        byte_symbols=np.array(
            [token_ids[character] for character in char_to_byte], np.int32
        ),
        pairs=np.append(pairs[order], np.iinfo(np.int64).max),
        pair_ranks=np.append(order, _NO_MERGE).astype(np.int32),
        merged_symbols=np.array(
            [token_ids[left + right] for left, right in merges], np.int32
        ),
        joinable_bytes=np.isin(np.arange(2**16), byte_pairs),
        character_classes=_character_classes(),
        special_tokens=tuple(token["content"] for token in spec["added_tokens"]),
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row, including duplicates.

    No tokens are added, and texts are never padded or truncated. A special token that appears in a
    text counts as one token. Null or empty texts have zero bytes and zero tokens. Other columns are
    ignored, and empty input returns no rows.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def measure_chunk(texts: pa.Array) -> list[np.ndarray | pa.Array]:
        return [
            pc.binary_length(texts).cast(pa.int64()),
            _count_text_tokens(texts, Vocabulary(*broadcast_vocab.value)),
        ]

    schema = "n_bytes long, n_tokens long"
    return ragged.measure_texts(docs, measure_chunk, schema, chunk_bytes=_CHUNK_BYTES)


def _count_text_tokens(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    if vocabulary.special_tokens:
        longest, *remaining = sorted(vocabulary.special_tokens, key=len, reverse=True)
        parts = pc.split_pattern(texts, longest)
        counts = _count_text_tokens(
            parts.flatten(), vocabulary._replace(special_tokens=tuple(remaining))
        )
        return ragged.row_sums(counts + 1, parts.offsets.to_numpy()) - 1

    data, text_bounds = ragged.utf8_buffers(texts)
    starts = _pre_token_starts(data, text_bounds, vocabulary.character_classes)
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    pre_tokens = pa.Array.from_buffers(
        pa.large_string(), len(starts), buffers
    ).dictionary_encode()
    counts = _count_bpe_tokens(*ragged.utf8_buffers(pre_tokens.dictionary), vocabulary)
    return ragged.row_sums(
        counts[pre_tokens.indices.to_numpy()], np.searchsorted(starts, text_bounds)
    )


def _pre_token_starts(
    data: np.ndarray, text_bounds: np.ndarray, class_lookup: np.ndarray
) -> np.ndarray:
    """Return the byte offsets at which the byte-level split pattern starts a pre-token.

    A pre-token is a contraction or a run of characters of one class. The last whitespace character
    before other text is split from its run, and is prepended to that text if it is a plain space.
    """
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    padding = "\0" * 4
    code_points = np.frombuffer(
        (data.tobytes().decode() + padding).encode("utf-32-le"), "<u4"
    )
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[np.searchsorted(char_offsets, text_bounds)] = True

    char_classes = class_lookup[code_points]
    is_start = ragged.run_starts(char_classes)
    is_last_space = (char_classes[:-1] == _SPACE) & is_start[1:] & ~is_text_start[1:]
    is_start[:-1] |= is_last_space
    is_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    is_start |= is_text_start

    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(contraction, 1):
            matches = matches[
                (code_points[matches + i] == ord(letter)) & ~is_text_start[matches + i]
            ]
        is_start[matches + 1] = False
        is_start[matches + len(contraction) + 1] = True
    return char_offsets[is_start[: len(char_offsets)]]


def _count_bpe_tokens(
    data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the token count of each pre-token.

    Pre-tokens are split into independent sequences between any two bytes that no merge can join.
    These merge in parallel, so a very long pre-token does not need one round per distinct rank.
    """
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable_bytes[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[bounds] = True
    split_points = np.flatnonzero(is_boundary)
    counts = _lengths_after_merges(
        vocabulary.byte_symbols[data], np.diff(split_points), vocabulary
    )
    return ragged.row_sums(counts, np.searchsorted(split_points, bounds))


def _lengths_after_merges(
    symbols: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the length of each sequence after applying all possible merges."""

    def lookup_ranks(positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions].astype(np.int64) << 32 | symbols[positions + 1]
        slots = np.searchsorted(vocabulary.pairs, pairs)
        return np.where(
            vocabulary.pairs[slots] == pairs, vocabulary.pair_ranks[slots], _NO_MERGE
        )

    counts = lengths.copy()
    active = np.arange(len(lengths))
    ranks = np.empty(len(symbols), np.int32)
    is_stale = np.ones(len(symbols), bool)
    while len(active):
        bounds = ragged.lengths_to_bounds(lengths)
        last_idx = bounds[1:] - 1
        is_stale[last_idx], ranks[last_idx] = False, _NO_MERGE
        ranks[is_stale] = lookup_ranks(np.flatnonzero(is_stale))

        min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
        can_merge = min_ranks != _NO_MERGE
        merge_idx = np.flatnonzero(
            ranks == np.repeat(np.where(can_merge, min_ranks, -1), lengths)
        )
        merge_idx = _drop_overlapping_merges(merge_idx)
        symbols[merge_idx] = vocabulary.merged_symbols[ranks[merge_idx]]

        keep_mask = np.repeat(can_merge, lengths)
        keep_mask[merge_idx + 1] = False
        is_stale[:] = False
        is_stale[merge_idx] = is_stale[merge_idx - 1] = True
        symbols, ranks, is_stale = (
            symbols[keep_mask],
            ranks[keep_mask],
            is_stale[keep_mask],
        )
        lengths = (lengths - np.diff(np.searchsorted(merge_idx, bounds)))[can_merge]
        active = active[can_merge]
        counts[active] = lengths
    return counts


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run (a repeated symbol), leftmost first."""
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(index * ragged.run_starts(positions - index))
    return positions[(index - run_start) & 1 == 0]


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        )
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    ]


def _character_classes() -> np.ndarray:
    """Classify every code point, using the same Unicode version as `tokenizers`."""
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    all_characters = code_points.tobytes().decode("utf-32-le")
    classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, stop) in matcher.pre_tokenize_str(all_characters):
            classes[code_points[start:stop]] = char_class
    return classes
