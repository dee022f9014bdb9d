"""Reports on a corpus of text documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brisk.operators.passages import repeated_passages
from brisk.sources.tables import load


def repeated_passages_report(spark: SparkSession, data_dir: str, min_words: int = 50, top: int = 100) -> DataFrame:
    """The long passages that most documents share, such as notices, templates
    and quotations, with the documents that hold them."""
    return repeated_passages(load(spark, data_dir, "documents"), min_words, top)
