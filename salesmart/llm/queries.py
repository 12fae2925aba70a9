"""Queries that run the corpus operators, each taking a session and a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, mixing, quality_rules, token_counts
from salesmart.llm.classify.model import TrainingConfig, score, train
from salesmart.llm.classify.quality import QUALITY_CONFIG
from salesmart.llm.classify.toxicity import TOXICITY_CONFIG
from salesmart.llm.extraction.templates import extract_text, learn_templates
from salesmart.llm.jaccard.join import cluster_documents
from salesmart.llm.secrets.examples import generate_training_findings
from salesmart.llm.secrets.forest import train_forest
from salesmart.llm.secrets.scan import scan_secrets
from salesmart.llm.warc.pages import resolve_archived_pages, write_warc
from salesmart.llm.warc.reader import read_warc
from salesmart.operators.files import HadoopFiles
from salesmart.operators.scratch import materialize, new_scratch_path

CONTEXT_TOKENS = 512
FOLDS = 5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `pages`, `labels` or `benchmark` table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC files in the shared scratch directory and list the archived pages."""
    archive_path = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), archive_path)
    HadoopFiles(spark, archive_path).remove_at_exit(archive_path)
    return resolve_archived_pages(read_warc(spark, archive_path))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every candidate secret, returning a fingerprint instead of the raw value."""
    forest = train_forest(generate_training_findings(spark))
    return scan_secrets(
        read_table(spark, folder, "documents"), forest, path="source"
    ).select(
        "doc_id",
        "start",
        F.length("value").cast("long").alias("n_chars"),
        F.sha2("value", 256).alias("fingerprint"),
        "score",
        "is_secret",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 5-word shingle count and cluster at a Jaccard threshold of 0.75."""
    return cluster_documents(read_table(spark, folder, "documents"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents longer than `CONTEXT_TOKENS`."""
    docs = read_table(spark, folder, "documents")
    counts = token_counts.count_tokens(docs, token_counts.load_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality metrics, filter decisions and rule failure bitmask."""
    failures = F.col("failures")
    return quality_rules.compute_quality_metrics(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps(failures)).alias("base_failed"),
        quality_rules.STANDARD_POLICY.keeps(failures).alias("kept"),
        failures,
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality; scores of 0.3 or more are positive."""
    return _classify(spark, folder, "quality", QUALITY_CONFIG, threshold=0.3)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that overlap a benchmark item and report the amount of overlap."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contamination(docs, benchmark)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled per document, weighting sources 1, 2, 3, 1, ... in name order."""
    docs = read_table(spark, folder, "documents")
    return mixing.plan_mix(
        docs, materialize(mixing.cyclic_weights(docs))
    ).documents.drop("key")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic; scores of 0.5 or more are positive."""
    return _classify(spark, folder, "toxic", TOXICITY_CONFIG, threshold=0.5)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text, stripped of site boilerplate, and its length in code points."""
    pages = read_table(spark, folder, "pages")
    texts = extract_text(pages, learn_templates(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _classify(
    spark: SparkSession,
    folder: str,
    label_col: str,
    config: TrainingConfig,
    threshold: float,
) -> DataFrame:
    """Train a classifier with one fold of document ids held out, then score all documents."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )
    return score(docs, train(docs, labels.where(fold != 0), config)).select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


QUERIES = (
    archive_pages,
    main_texts,
    quality_verdicts,
    quality_scores,
    toxicity_scores,
    near_duplicate_groups,
    benchmark_contamination,
    secret_findings,
    token_lengths,
    source_mix,
)
