"""A random forest classifier for candidate secrets, trained with MLlib and applied as plain SQL."""

from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from salesmart.llm.columns import sanitize_text
from salesmart.llm.secrets.candidates import extract_features
from salesmart.operators.files import HadoopFiles
from salesmart.operators.scratch import materialize, new_scratch_path

_FINDING_COLUMNS = ("value", "before", "after", "path")


class Forest(NamedTuple):
    """A trained forest, with each tree stored as a SQL expression over a feature struct `x`."""

    trees: tuple[str, ...]

    def scores(self, features_col: str) -> Column:
        """Return the probability of a secret for each feature struct in array `features_col`."""
        mean_sql = f"({' + '.join(self.trees)}) / {len(self.trees)}"
        return F.expr(f"transform({features_col}, x -> {mean_sql})")


def train_forest(
    findings: DataFrame, trees: int = 15, depth: int = 8, max_findings: int = 100_000
) -> Forest:
    """Train on findings with `value`, `before`, `after`, `path` and a boolean `is_secret` label.

    `scan_secrets` returns these columns, so its corrected output can be used for retraining.
    Unlabelled and duplicate findings are dropped, and null strings are treated as empty. Inputs
    larger than `max_findings` are sampled by hash. Both classes must be present.
    """
    spark = findings.sparkSession
    features = extract_features(*map(F.col, _FINDING_COLUMNS))
    label = F.col("is_secret").cast("boolean").cast("double").alias("label")
    labelled = findings.select(
        *(sanitize_text(name).alias(name) for name in _FINDING_COLUMNS), label
    ).dropna()
    sample = (
        labelled.distinct().orderBy(F.xxhash64(*labelled.columns)).limit(max_findings)
    )
    training_data = materialize(sample.withColumns(features).drop(*_FINDING_COLUMNS))
    if training_data.agg(F.min("label"), F.max("label")).first() != (0, 1):
        raise ValueError("the findings must include both secrets and false alarms")

    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    model_path = new_scratch_path(spark, "forest")
    classifier.fit(assembler.transform(training_data)).save(model_path)
    HadoopFiles(spark, model_path).remove_at_exit(model_path)
    nodes = {
        (tree_id, node.id): node
        for tree_id, node in spark.read.parquet(f"{model_path}/data").collect()
    }
    return Forest(
        tuple(
            _tree_to_sql(nodes, tree_id, 0, list(features)) for tree_id in range(trees)
        )
    )


def _tree_to_sql(
    nodes: dict[tuple[int, int], Row],
    tree_id: int,
    number: int,
    feature_names: list[str],
) -> str:
    node = nodes[tree_id, number]
    if node.leftChild < 0:
        return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
    left = _tree_to_sql(nodes, tree_id, node.leftChild, feature_names)
    right = _tree_to_sql(nodes, tree_id, node.rightChild, feature_names)
    (threshold,) = node.split.leftCategoriesOrThreshold
    return f"IF(x.{feature_names[node.split.featureIndex]} <= {threshold!r}D, {left}, {right})"
