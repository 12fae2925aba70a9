"""Schemas and helpers for small test corpora. All text is synthetic."""

import random
import re

from salesmart.sources.tables import Table

DOCUMENTS = Table(
    "",
    "documents",
    dict(
        doc_id="bigint", text="string", lang="string", source="string", n_chars="bigint"
    ),
)
PAGES = Table("", "pages", {"page_id": "bigint", "url": "string", "html": "string"})
BENCHMARK = Table("", "benchmark", {"item_id": "bigint", "text": "string"})
LABELS = Table("", "labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key Key_ score size row count document failures n_words tokens host payload".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "İstanbul ÉCOLE Straße 😀 日本語\xa0no\u2003break\x00nul\x85\x1c",
    "a\n\na\n a\na\r\na\r\n#*$%&|<>",
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, count):
    """Generate `count` pronounceable pseudowords that are unlikely to overlap across seeds."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(count))


def replace_words(text, *positions, word="changed"):
    """Replace the words at the given positions with `word`."""
    return " ".join(
        word if n in positions else original for n, original in enumerate(text.split())
    )
