"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the session, the previous stage's output, and the input table directory. The first
stage drops documents with null or blank text, and the second removes duplicate rows. Nulls in other
columns and extra columns pass through, and empty input produces an empty mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, mixing, quality_rules
from salesmart.llm.jaccard.join import deduplicate_by_similarity
from salesmart.llm.queries import read_table
from salesmart.llm.secrets.examples import generate_training_findings
from salesmart.llm.secrets.forest import train_forest
from salesmart.llm.secrets.scan import REDACTION, redact_secrets
from salesmart.operators.scratch import Scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy."""
    return quality_rules.filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return deduplicate_by_similarity(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` for the redacted documents."""
    redacted = redact_secrets(
        docs, train_forest(generate_training_findings(spark)), path="source"
    )
    length = F.when(F.col("text").contains(REDACTION), F.length("text"))
    return redacted.withColumn("n_chars", F.coalesce(length, "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mixed documents with their word count (`size`) and words used (`taken`)."""
    return mixing.mix_documents(docs, materialize(mixing.cyclic_weights(docs)))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        stage_output = scratch.table(stage(spark, docs, sf_dir))
        scratch.release(docs)
        docs = stage_output
    return docs
