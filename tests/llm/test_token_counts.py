"""Test token counts against the Hugging Face `tokenizers` library."""

import os
import random
from pathlib import Path
from string import ascii_letters

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from salesmart.llm import queries
from salesmart.llm.token_counts import DEFAULT_TOKENIZER, count_tokens, load_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def sizes(tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_TOKENIZER))
    return lambda text: (
        len(text.encode()),
        len(tokenizer.encode(text, add_special_tokens=False)),
    )


def test_counts_match_reference_for_edge_case_long_and_random_texts(
    documents, vocabulary, sizes
):
    rng = random.Random(0)
    fragments = [
        *"  ''\n\tstdmlrvea1²é日😀.-\xa0\x85\x1c\u2028",
        "'ll",
        "'re",
        "<|endoftext|>",
        "<|",
    ]
    code_points = [*range(1, 0xD800), *range(0xE000, 0x33500)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        " " * 999,
        "=" * 777,
        prose(0, 3000).replace(" ", ""),
    ]
    texts += [prose(1, 60_000), "it'", "s", "<|endoftext|>"]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(4000)
    ]
    texts += ["'s ".join(map(chr, rng.choices(code_points, k=20))) for _ in range(500)]
    texts.append("".join(rng.choices(ascii_letters, k=300_000)))
    counts = count_tokens(documents(texts), vocabulary).collect()
    assert {row[0]: row[1:] for row in counts} == {
        n: sizes(t or "") for n, t in enumerate(texts)
    }


def test_counts_match_reference_for_sample_corpus(spark, sample, sizes):
    docs = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    expected = [
        (doc["doc_id"], *(counts := sizes(doc["text"])), counts[1] > 512)
        for doc in docs
    ]
    assert_same_rows(
        collect_sorted_rows(queries.token_lengths(spark, sample)), expected
    )


def test_handles_duplicate_null_rows_and_empty_input(documents, vocabulary):
    assert (
        collect_sorted_rows(count_tokens(documents([{}, {}]), vocabulary))
        == [(None, 0, 0)] * 2
    )
    assert count_tokens(documents([]), vocabulary).collect() == []


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(str(tokenizer_dir / "word_bpe_49k.json"))
