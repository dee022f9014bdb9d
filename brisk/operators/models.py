"""Model fitting helpers around Spark ML estimators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = "node int, feature string, threshold double, categories array<string>, prediction int"


def assemble(df: DataFrame, cols: Sequence[str], label: str | None = None, out: str = "features") -> DataFrame:
    """Pack ``cols`` into one feature vector (attribute metadata such as
    nominal categories is carried into the vector) with an optional double
    ``label`` column."""
    vec = VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)
    return vec.withColumn("label", F.col(label).cast("double")) if label else vec


def decision_tree(max_depth: int, max_bins: int, seed: int = 1) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="features", labelCol="label", impurity="gini",
        maxDepth=max_depth, maxBins=max_bins, seed=seed,
    )


def tree_nodes(model: DecisionTreeClassificationModel, features: Sequence[str], values: dict[str, list[str]]) -> list[tuple]:
    """The nodes of a fitted tree as rows of :data:`RULES`, numbered from the
    root (1) with 2n and 2n + 1 below n. ``values`` lists the values behind the
    codes of each categorical feature."""
    rows, waiting = [], [(1, model._call_java("rootNode"))]
    while waiting:
        number, node = waiting.pop()
        if not node.subtreeDepth():
            rows.append((number, None, None, None, int(node.prediction())))
            continue
        split = node.split()
        feature = features[split.featureIndex()]
        if feature in values:
            left = sorted(int(code) for code in split.leftCategories())
            rows.append((number, feature, None, [values[feature][code] for code in left], None))
        else:
            rows.append((number, feature, float(split.threshold()), None, None))
        waiting += [(2 * number, node.leftChild()), (2 * number + 1, node.rightChild())]
    return sorted(rows, key=lambda row: row[0])


def random_forest(trees: int, max_depth: int, max_bins: int, seed: int = 1) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", impurity="gini", numTrees=trees,
        maxDepth=max_depth, maxBins=max_bins, featureSubsetStrategy="auto", seed=seed,
    )


def linear_svm(max_iter: int = 200, reg: float = 0.01) -> LinearSVC:
    return LinearSVC(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
