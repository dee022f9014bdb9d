"""From raw documents to packed training sequences, stage by stage.

Toxic documents go first, then all but one document of each near-duplicate
group, then long passages that several documents share; what is left is packed.
Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.llm import packing, repeats, simhash, toxicity
from brisk.llm.workspace import Workspace
from brisk.session import table_path


#: Bytes of a repeated passage, at least: fifty short words.
PASSAGE = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, by a lexicon learned from labels."""
    return toxicity.keep_clean(docs, toxicity.learn_from_tables(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most two bits."""
    return simhash.keep_one(simhash.near_duplicates(docs, shingle=3, distance=2))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur elsewhere. Untouched texts,
    null ones included, stay as they are; a column ``n_chars``, if there is one,
    follows the text."""
    kept = repeats.remove_repeats(docs, PASSAGE, whole_characters=True).withColumn("text", F.col("kept").cast("string"))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        size = F.when(F.size("spans") > 0, F.char_length("text")).otherwise(F.col("row.n_chars"))
        new["n_chars"] = size.cast(docs.schema["n_chars"].dataType)
    return kept.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    work = Workspace(spark, "pipeline")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir), name)
    return docs
