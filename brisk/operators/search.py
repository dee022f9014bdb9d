"""Full-text search over a stored inverted index, ranked by BM25.

The index is three Parquet tables. ``documents`` has every document's length in
terms, ``terms`` the number of documents with each term, and ``postings`` one
row for each term and block of documents, with the weight of the term in each
of them and the greatest of these weights. Postings are sorted by term, so a
search reads only the files and row groups of its terms.

The greatest weights bound what any document of a block can score. The most
promising blocks are scored first. Their kth best score then rules out every
block that can't beat it, and only what is left is unpacked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisk.operators.text import term_frequency
from brisk.session import cut_lineage

#: Documents in a block, on average.
BLOCK = 512
#: Blocks that are scored first.
FIRST = 4
#: Search terms that are looked up by a pushed filter, at most.
LISTED = 1000
DIGITS = 6
_SATURATION, _LENGTH = 1.2, 0.75  # BM25's k1 and b


def write_index(
    docs: DataFrame, path: str, block: int = BLOCK, count: Callable[[DataFrame, str, str], DataFrame] = term_frequency
) -> None:
    """Index ``docs`` (doc, tokens), one row per document, under ``path``,
    replacing an earlier index. Documents without tokens count as documents
    but are never found. ``count`` counts the terms of each document."""
    spark = docs.sparkSession
    # one pass over the texts; a document without tokens has one row with a NULL term
    counts = cut_lineage(count(docs.withColumn("tokens", F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit(None)))), "doc", "tokens"))
    lengths = counts.groupBy("doc").agg(F.sum(F.when(F.col("term").isNotNull(), F.col("tf")).otherwise(0)).alias("length"))
    lengths.write.mode("overwrite").parquet(f"{path}/documents")
    lengths = spark.read.parquet(f"{path}/documents")
    size = lengths.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    blocks = max(1, -(-size["n"] // block))

    terms = counts.where("term IS NOT NULL")
    terms.groupBy("term").agg(F.count(F.lit(1)).alias("documents")).write.mode("overwrite").parquet(f"{path}/terms")
    relative = F.col("length") / F.lit(size["mean"] or 1.0)
    weight = F.col("tf") * (_SATURATION + 1) / (F.col("tf") + _SATURATION * (1 - _LENGTH) + _SATURATION * _LENGTH * relative)
    weighed = terms.join(lengths, "doc").select("term", F.pmod(F.xxhash64("doc"), F.lit(blocks)).cast("int").alias("block"), "doc", weight.alias("weight"))
    postings = weighed.groupBy("term", "block").agg(F.max("weight").alias("most"), F.collect_list(F.struct("doc", "weight")).alias("entries"))
    ordered = postings.repartitionByRange("term", "block").sortWithinPartitions("term", "block")
    ordered.write.mode("overwrite").option("parquet.bloom.filter.enabled#term", "true").parquet(f"{path}/postings")


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """Rows (query, rank, doc, score): the ``k`` best documents of the index at
    ``path`` for each of the ``queries`` (query, tokens), among those with any
    of its terms. Scores are rounded to six digits, and the smaller document id
    wins between equal ones. Case and order of the words don't matter."""
    documents = spark.read.parquet(f"{path}/documents").count()
    wanted = queries.select("query", F.explode(F.array_distinct("tokens")).alias("term")).distinct()
    n = F.col("documents")
    rarity = F.log(1 + (F.lit(documents) - n + 0.5) / (n + 0.5)).alias("rarity")
    wanted = cut_lineage(wanted.join(spark.read.parquet(f"{path}/terms"), "term").select("query", "term", rarity))
    postings = spark.read.parquet(f"{path}/postings")
    listed = [r["term"] for r in wanted.select("term").distinct().limit(LISTED + 1).collect()]
    if len(listed) <= LISTED:
        postings = postings.where(F.col("term").isin(listed))

    bounds = wanted.join(postings.select("term", "block", "most"), "term")
    bounds = cut_lineage(bounds.groupBy("query", "block").agg(F.sum(F.col("rarity") * F.col("most")).alias("bound")))
    promising = Window.partitionBy("query").orderBy(F.desc("bound"), "block")
    first = bounds.withColumn("nth", F.row_number().over(promising)).where(F.col("nth") <= FIRST)

    def best(blocks: DataFrame) -> DataFrame:
        found = blocks.select("query", "block").join(wanted, "query").join(postings, ["term", "block"])
        scores = found.select("query", "rarity", F.explode("entries").alias("e")).groupBy("query", F.col("e.doc").alias("doc"))
        scores = scores.agg(F.round(F.sum(F.col("rarity") * F.col("e.weight")), DIGITS).alias("score"))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    beaten = best(first).where(F.col("rank") == k).select("query", F.col("score").alias("kth"))
    left = bounds.join(beaten, "query", "left").where(F.col("kth").isNull() | (F.col("bound") >= F.col("kth") - 10.0**-DIGITS))
    return best(left).select("query", "rank", "doc", "score")
