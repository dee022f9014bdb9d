"""Scoring of predictions: joins of actual and predicted values, error
measures and per-class counts. All are single aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_predictions(actual: DataFrame, predicted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join of actual rows with predictions on ``keys``."""
    return actual.join(predicted, list(keys), "inner")


def mean_squared_error(joined: DataFrame, label: str, prediction: str) -> DataFrame:
    """``pairs`` and ``mse``, the mean of (label - prediction)^2."""
    return joined.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg((F.col(label) - F.col(prediction)) ** 2).alias("mse"),
    )


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (label, prediction)."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def class_hit_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (label, whether the prediction equals it)."""
    return df.groupBy(
        F.col(label).alias("label"), (F.col(label) == F.col(prediction)).alias("correct")
    ).agg(F.count(F.lit(1)).alias("rows"))


def error_summary(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Misclassified rows, all rows and accuracy."""
    return df.agg(
        F.count_if(F.col(label) != F.col(prediction)).alias("errors"),
        F.count(F.lit(1)).alias("total"),
    ).select(
        "errors", "total", (F.lit(1.0) - F.col("errors") / F.col("total")).alias("accuracy")
    )
