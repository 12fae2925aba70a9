"""Detect and redact secrets in documents. Each text is scanned whole, without being shuffled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.columns import document_key, sanitize_text
from salesmart.llm.secrets.candidates import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARS,
    extract_features,
)
from salesmart.llm.secrets.forest import Forest
from salesmart.operators.frames import evaluate_once, make_struct

THRESHOLD = 0.5
REDACTION = "[REDACTED]"


def scan_secrets(
    docs: DataFrame,
    forest: Forest,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return one row per candidate secret: `doc_id`, `start` (zero-based, in code points), `value`,
    the `before` and `after` context, `path`, the forest's `score`, and `is_secret`.

    `path` names the column holding each document's source path; null paths are treated as empty.
    Null or empty texts have no candidates. Duplicate rows are reported once, `threshold` is
    inclusive, other columns are ignored, and empty input returns no rows.
    """
    scored = _score_candidates(
        docs, [F.col("doc_id"), document_key().alias("key")], forest, path
    )
    exploded = F.posexplode(F.arrays_zip("candidates", "scores")).alias(
        "number", "found"
    )
    candidates = scored.select("doc_id", "key", "path", exploded).select(
        "doc_id",
        "key",
        "path",
        "number",
        "found.candidates.*",
        F.expr("found.scores AS score"),
    )
    running_window = Window.partitionBy("key", "path").orderBy("number")
    end_offset = F.sum(F.col("gap") + F.length("value")).over(running_window)
    return candidates.distinct().select(
        "doc_id",
        (end_offset - F.length("value")).alias("start"),
        "value",
        "before",
        "after",
        "path",
        "score",
        (F.col("score") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame,
    forest: Forest,
    path: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace each secret with `REDACTION`, preserving all rows and columns regardless of name.

    Null texts and texts without secrets are unchanged. No shuffle is required.
    """

    def redact_segment(gap: Column, index: Column) -> Column:
        value = F.get("candidates", index)["value"]
        replacement = F.when(F.get("scores", index) >= threshold, REDACTION).otherwise(
            value
        )
        return F.concat_ws("", gap, replacement)

    redacted = F.array_join(F.transform("gaps", redact_segment), "")
    text = F.when(F.array_max("scores") >= threshold, redacted).otherwise(
        F.col("document.text")
    )
    scored = _score_candidates(docs, [F.struct("*").alias("document")], forest, path)
    return scored.select(F.inline(F.array(F.col("document").withField("text", text))))


def _score_candidates(
    docs: DataFrame, keep_cols: list[Column], forest: Forest, path: str | None
) -> DataFrame:
    """Add the array columns `candidates`, `scores` and `gaps` (the text around the candidates)."""

    def build_candidate(value: Column, index: Column) -> Column:
        before = F.get("gaps", index)
        after = F.get("gaps", index + 1)
        size = F.lit(CONTEXT_CHARS)
        return make_struct(
            value=value,
            before=F.right(before, size),
            after=F.left(after, size),
            gap=F.length(before),
        )

    def build_features(match: Column) -> Column:
        return make_struct(
            **extract_features(
                match["value"], match["before"], match["after"], F.col("path")
            )
        )

    path_col = sanitize_text(path) if path else F.lit("")
    df = docs.select(*keep_cols, sanitize_text().alias("text"), path_col.alias("path"))
    df = evaluate_once(
        df, values=F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)
    )
    df = evaluate_once(
        df, gaps=F.when(F.size("values") > 0, F.split("text", CANDIDATE_PATTERN))
    )
    df = evaluate_once(df, candidates=F.transform("values", build_candidate))
    df = df.withColumn("described", F.transform("candidates", build_features))
    return evaluate_once(df, scores=forest.scores("described"))
