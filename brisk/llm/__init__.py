"""Operators that turn raw documents, pages and vectors into training data.

Every operator takes a DataFrame and returns a DataFrame; nothing here gathers
documents, links or fingerprints on Spark's driver. Operators of several steps
keep their intermediate tables under the shared folder in
``spark.checkpoint.dir`` (see :mod:`brisk.llm.workspace`).
"""
