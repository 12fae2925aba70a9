"""Test the pipeline on a corpus with one synthetic case per stage, and on an empty corpus."""

import hashlib

import corpus_pipeline
from salesmart.llm.__main__ import main
from tests.llm.support import (
    BENCHMARK,
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    replace_words,
    prose,
)
from tests.support import write_table


def test_each_stage_removes_only_its_target_content(spark, documents, tmp_path):
    # This is a fake credential.
    text_with_secret = (
        f'{prose("leaky", 40)} token = "{hashlib.sha1(b"made up").hexdigest()}"'
    )
    texts = [prose(n, 300) for n in range(12)]
    texts += [
        text_with_secret,
        f"{prose('host', 40)} {replace_words(prose('item', 30), 15)}",
    ]
    texts += [
        texts[0],
        replace_words(texts[1], 7),
        prose("loud", 50).upper(),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        {
            "doc_id": n,
            "text": text,
            "source": ["a", "b", None][n % 3],
            "n_chars": len(text or ""),
        }
        for n, text in enumerate(texts)
    ]
    write_table(tmp_path, BENCHMARK, [(0, prose("item", 30))])
    docs = documents([*rows, rows[2]])
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(sorted(docs.collect(), key=lambda row: row.doc_id))

    ids_by_stage = [[row.doc_id for row in stage_rows] for stage_rows in stage_outputs]
    assert ids_by_stage[:4] == [
        sorted([*range(16), 2]),
        [*range(14)],
        [*range(13)],
        [*range(13)],
    ]
    *clean_rows, redacted_row = stage_outputs[3]
    assert clean_rows == stage_outputs[2][:12]
    assert redacted_row.text == f'{prose("leaky", 40)} token = "[REDACTED]"'
    assert redacted_row.n_chars == len(redacted_row.text)
    sampled_words = [
        sum(row.taken for row in stage_outputs[4] if row.source == name)
        for name in ("a", "b", None)
    ]
    assert sampled_words == [5 * 128, 9 * 128, 14 * 128]


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    for table in (DOCUMENTS, BENCHMARK):
        write_table(tmp_path, table, [])
    mix_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        mix_df.columns == [*DOCUMENTS.columns, "size", "taken"]
        and mix_df.collect() == []
    )


def test_query_runs_from_cli(spark, tmp_path):
    write_table(tmp_path, DOCUMENTS, [{"doc_id": 1, "text": prose(0, 30)}])
    main(["quality_verdicts", str(tmp_path), str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).first().kept
