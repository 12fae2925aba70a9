"""Test secret scanning and redaction. All credentials are fake and randomly generated."""

import random
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from salesmart.llm.secrets.examples import generate_training_findings
from salesmart.llm.secrets.forest import train_forest
from salesmart.llm.secrets.scan import REDACTION, redact_secrets, scan_secrets
from tests.llm.support import EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def make_random_string(length, alphabet=ascii_letters + digits):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX_TOKEN = make_random_string(40, "0123456789abcdef")
PRIVATE_KEY_BLOCK = "\n".join(
    [
        "-----BEGIN RSA PRIVATE KEY-----",
        make_random_string(64),
        make_random_string(63),
        "-----END RSA PRIVATE KEY-----",
    ]
)
SECRETS = [
    ('é😀 some words token = "{}" and more', HEX_TOKEN),
    ('LOUD!! TOKEN = "{}"!! WORDS', HEX_TOKEN.upper()),
    ("export SERVICE_SECRET={}\n", make_random_string(32)),
    (
        "somebody pasted {} into the chat",
        "AKIA" + make_random_string(16, ascii_uppercase + digits),
    ),
    ("{}", "ghp_" + make_random_string(36)),
    ("mysql://app:{}@db.example.org/shop", make_random_string(14)),
    (
        "curl -H 'Authorization: Bearer {}'",
        f"eyJ{make_random_string(20)}.{make_random_string(30)}.{make_random_string(22)}",
    ),
    ("the file reads\n{}\nand that is all", PRIVATE_KEY_BLOCK),
]
NON_SECRETS = [
    f"fixed in commit {HEX_TOKEN} last week",
    f'sha256: "{make_random_string(64, "0123456789abcdef")}"',
    'api_key = "your_api_key_here"',
    'token = "xxxxxxxxxxxxxxxxxxxxxxxx"',
    'password = "${DATABASE_PASSWORD}"',
    "extends DefaultConnectionFactoryBuilder2 now",
    "the parcel 4845168114407329 has arrived",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(generate_training_findings(spark))


def test_scan_locates_secrets_and_rejects_false_positives(documents, forest):
    texts = [template.format(value) for template, value in SECRETS] + NON_SECRETS
    docs = documents(
        [*texts, *EDGE_CASE_TEXTS, prose(0, 500), {"doc_id": 0, "text": texts[0]}]
    )
    findings = scan_secrets(docs, forest, path="source").collect()
    assert sorted(row[:3] for row in findings if row.is_secret) == [
        (n, template.index("{}"), value) for n, (template, value) in enumerate(SECRETS)
    ]
    assert sorted(row.doc_id for row in findings) == list(range(len(texts)))


def test_redaction_replaces_only_secrets(documents, forest):
    def build_text(format_secret):
        lines = [
            prose(0, 50_000),
            *NON_SECRETS,
            *(format_secret(*secret) for secret in SECRETS),
        ]
        return "\n".join(lines)

    clean_texts = [*EDGE_CASE_TEXTS, "a" * 200_000, '="' * 20_000, "a-" * 50_000]
    rows = [
        {"text": text}
        for text in [build_text(str.format), build_text(str.format), *clean_texts]
    ]
    docs = documents(rows)
    redacted_df = redact_secrets(docs, forest)
    assert redacted_df.dtypes == docs.dtypes
    expected = [
        build_text(lambda template, _: template.format(REDACTION))
    ] * 2 + clean_texts
    assert_same_rows(
        collect_sorted_rows(redacted_df.select("text")), [(text,) for text in expected]
    )
    assert all(
        node not in get_executed_plan(redacted_df) for node in ("Exchange", "Python")
    )

    text = rows[0]["text"]
    findings = scan_secrets(documents([text]), forest).collect()
    assert len(findings) == len(SECRETS) + len(NON_SECRETS)
    assert all(text.startswith(row.value, row.start) for row in findings)


def test_scan_finds_exactly_the_injected_secrets_in_sample_corpus(
    spark, sample, forest
):
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    tokens = F.regexp_extract_all(
        "text", F.lit(r'(?i)token = "(\w+)"|\b(AKIA\w{16})'), 0
    )
    injected_secrets = docs.select("doc_id", F.explode(tokens)).collect()
    findings_df = (
        scan_secrets(docs, forest, path="source")
        .where("is_secret")
        .select("doc_id", "value")
    )
    assert injected_secrets
    assert_same_rows(
        collect_sorted_rows(findings_df),
        [(n, text.strip('"').split('"')[-1]) for n, text in injected_secrets],
    )


def test_forest_learns_from_labeled_findings(spark, documents):
    is_secret = F.xxhash64("value") % 2 == 0
    labeled_df = generate_training_findings(spark, 300).withColumns(
        {
            "path": F.when(is_secret, "app.py").otherwise("tests/app.py"),
            "is_secret": is_secret,
        }
    )
    text = f'token = "{HEX_TOKEN}"'
    docs = documents(
        [{"text": text, "source": path} for path in ("lib.py", "test/lib.py")]
    )
    findings_df = scan_secrets(
        docs, train_forest(labeled_df, trees=7, depth=5), path="source"
    )
    assert collect_sorted_rows(findings_df.select("path", "is_secret")) == [
        ("lib.py", True),
        ("test/lib.py", False),
    ]
    with pytest.raises(ValueError, match="both"):
        train_forest(labeled_df.where("is_secret"))


def test_empty_corpus_produces_no_findings(documents, forest):
    assert scan_secrets(documents([]), forest).collect() == []
