"""News articles: word counts, tokens, term frequencies, TF-IDF and k-means
clustering of the articles."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.functions.text import punctuation_tokens, whitespace_words
from brisk.operators.sampling import sample_by_key
from brisk.operators.search import search, write_index
from brisk.operators.text import document_terms, hashed_tf_idf, kmeans, tf_idf, word_counts
from brisk.session import cut_lineage
from brisk.sources.tables import load

log = logging.getLogger(__name__)

CLUSTER_SPLIT_SEED = 90
HASH_SLOTS = 1 << 18
# Articles whose vectors one task reads, some tens of MB.
ARTICLES_PER_TASK = 4000


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every whitespace-separated word over all article text."""
    news = load(spark, data_dir, "news")
    return word_counts(news.select(whitespace_words("content").alias("words")), "words")


def news_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article row's lower-case tokens split at punctuation and spaces."""
    news = load(spark, data_dir, "news").where(F.col("content").isNotNull())
    return news.select("_c0", punctuation_tokens("content").alias("tokens"))


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article (``_c0``) with content; copies collapse."""
    news = load(spark, data_dir, "news").where(F.col("content").isNotNull())
    return news.dropDuplicates(["_c0"]).select("_c0", punctuation_tokens("content").alias("tokens"))


def news_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each term in each article."""
    return document_terms(articles(spark, data_dir), "_c0", "tokens")


def news_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article term's count times ``ln((N + 1) / (df + 1))``."""
    docs = articles(spark, data_dir)
    # N from the ids alone: counting the de-duplicated articles again would
    # shuffle their whole text a second time
    news = load(spark, data_dir, "news").where(F.col("content").isNotNull())
    n = news.select("_c0").distinct().count()
    # written once, since both the counts and the document frequencies read it
    return tf_idf(cut_lineage(document_terms(docs, "_c0", "tokens")), "_c0", n)


def write_search_index(spark: SparkSession, data_dir: str, path: str) -> None:
    """Index the text of all articles under ``path`` for :func:`find_articles`."""
    write_index(articles(spark, data_dir).withColumnRenamed("_c0", "doc"), path, count=document_terms)
    titles = load(spark, data_dir, "news").select("_c0", "title").dropDuplicates(["_c0"])
    titles.write.mode("overwrite").parquet(f"{path}/titles")


def find_articles(spark: SparkSession, path: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best articles of a written index for each free text in
    ``queries`` (query), with their titles. The articles' text isn't read."""
    asked = queries.select("query").distinct().withColumn("tokens", punctuation_tokens("query"))
    found = search(spark, path, asked, k).withColumnRenamed("doc", "_c0")
    return found.join(spark.read.parquet(f"{path}/titles"), "_c0").select("query", "rank", "_c0", "title", "score")


def clustered_news(
    spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1, normalize: bool = False
) -> tuple[list[int], float]:
    """Fit k-means on a seeded 90% of articles' hashed TF-IDF vectors. Returns
    the articles in each cluster and the within-cluster sum of squares, both
    read while the vectors are cached."""
    news = load(spark, data_dir, "news").where(F.col("content").isNotNull())
    docs = news.select("_c0", punctuation_tokens("content").alias("tokens"))
    features = hashed_tf_idf(docs, "tokens", HASH_SLOTS, normalize=normalize)
    train = sample_by_key(features, 0.9, CLUSTER_SPLIT_SEED, ["_c0"]).select("_c0", "features")
    # text is stored far smaller than its vectors are, so a part of a file can become too much for a task
    parts = math.ceil(load(spark, data_dir, "news").count() / ARTICLES_PER_TASK)
    if parts > train.rdd.getNumPartitions():
        train = train.repartition(parts, "_c0")
    # the vectors alone: cached with their texts they would take several times as much
    train = train.select("features").persist()
    model = kmeans(train, k, seed)
    sizes = [int(n) for n in model.summary.clusterSizes] if model else []
    cost = max(0.0, float(model.summary.trainingCost)) if model else 0.0
    train.unpersist()
    return sizes, cost


def news_clustering(spark: SparkSession, data_dir: str, k: int = 20, normalize: bool = False) -> DataFrame:
    """Training articles per k-means cluster of their TF-IDF vectors (scaled to
    unit length when ``normalize``)."""
    sizes, _ = clustered_news(spark, data_dir, k, normalize=normalize)
    return spark.createDataFrame([(i, n) for i, n in enumerate(sizes) if n], "cluster int, articles long")


def news_cluster_cost(spark: SparkSession, data_dir: str, k: int = 20, normalize: bool = False) -> DataFrame:
    """Within-cluster sum of squared distances of the news clustering."""
    sizes, cost = clustered_news(spark, data_dir, k, normalize=normalize)
    return spark.createDataFrame([(int(k), sum(sizes), cost)], "k int, documents long, cost double")


# DuckDB statement over a view named ``news``.
WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(content, '[ \t\n\r\f]+')) AS word FROM news
) WHERE word <> '' GROUP BY word
"""
