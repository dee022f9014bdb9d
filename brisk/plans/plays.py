"""Listening data: dense ids, repeatable samples, artist popularity, artists
heard together and an implicit-feedback recommender."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisk.functions.keys import unit_hash_sql
from brisk.operators.encode import dense_index
from brisk.operators.evaluate import mean_squared_error
from brisk.operators.itemsets import association_rules, frequent_sets
from brisk.operators.recommend import als, top_items
from brisk.operators.sampling import sample_by_key
from brisk.session import ensure_checkpoint_dir
from brisk.sources.tables import load


SAMPLE_SEED = 10
PAIR = ["user_sha1", "artist_id"]


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "plays")


def encode_play_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0..n-1 indexes for listeners (kind 'user') and artists ('artist')."""
    plays = _plays(spark, data_dir)
    users = dense_index(plays, "user_sha1").select(
        F.lit("user").alias("kind"), F.col("user_sha1").alias("value"), "index"
    )
    artists = dense_index(plays, "artist_id").select(
        F.lit("artist").alias("kind"), F.col("artist_id").alias("value"), "index"
    )
    return users.unionByName(artists)


def sample_plays(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Rows whose (listener, artist) pair is selected with probability ``fraction``."""
    return sample_by_key(_plays(spark, data_dir), fraction, seed, PAIR)


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist: a stored name, distinct listeners and total plays."""
    plays = _plays(spark, data_dir).where(F.col("artist_id").isNotNull())
    return plays.groupBy("artist_id").agg(
        F.max("artist_name").alias("name"),
        F.count_distinct("user_sha1").alias("listeners"),
        F.sum("plays").alias("total_plays"),
    )


def implicit_model(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = SAMPLE_SEED,
    rank: int = 10,
    max_iter: int = 10,
    reg: float = 0.01,
    alpha: float = 0.01,
):
    """Fit implicit ALS on a seeded ``fraction`` of listening pairs, with play
    counts as confidence. Returns (model, user ids, artist ids, training pairs)."""
    plays = _plays(spark, data_dir).where(F.col("artist_id").isNotNull())
    users = dense_index(_plays(spark, data_dir), "user_sha1", "user")
    artists = dense_index(plays, "artist_id", "item")
    train = (
        sample_by_key(plays, fraction, seed, PAIR)
        .groupBy(*PAIR)
        .agg(F.sum("plays").alias("plays"))
        .join(users, "user_sha1")
        .join(artists, "artist_id")
    ).persist()
    ensure_checkpoint_dir(spark)
    model = als("user", "item", "plays", rank, max_iter, reg, implicit=True, alpha=alpha).fit(train)
    train.unpersist()
    return model, users, artists, train


def artist_recommendations(
    spark: SparkSession, data_dir: str, users: Sequence[str] | None = None, k: int = 20
) -> DataFrame:
    """The ``k`` artists with the highest predicted preference for each listed
    listener in training (default: the smallest listener id)."""
    model, user_ids, artist_ids, train = implicit_model(spark, data_dir)
    if users is None:
        wanted = _plays(spark, data_dir).agg(F.min("user_sha1").alias("user_sha1"))
    else:
        wanted = spark.createDataFrame([(u,) for u in users], "user_sha1 string")
    requested = wanted.join(user_ids, "user_sha1")
    recs = top_items(model, requested, k)
    out = recs.join(user_ids, "user").join(artist_ids, "item")
    return out.select("user_sha1", "rank", "artist_id", "score")


def scored_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (listener, artist) pair of plays whose both ends are in training,
    with actual total plays and the model's predicted preference."""
    model, user_ids, artist_ids, _ = implicit_model(spark, data_dir)
    actual = (
        _plays(spark, data_dir)
        .where(F.col("artist_id").isNotNull())
        .groupBy(*PAIR)
        .agg(F.sum("plays").alias("plays"))
        .join(user_ids, "user_sha1")
        .join(artist_ids, "artist_id")
    )
    return model.transform(actual)


def artist_scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual total plays beside the predicted preference, for every pair of
    plays whose listener and artist are both in training."""
    return scored_plays(spark, data_dir).select(*PAIR, "plays", F.col("prediction").cast("double"))


def play_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error between actual play totals and predicted preference
    over the pairs the model can score."""
    return mean_squared_error(scored_plays(spark, data_dir), "plays", "prediction")


def similar_artists(spark: SparkSession, data_dir: str, k: int = 10, min_shared: int = 2) -> DataFrame:
    """For every artist the ``k`` whose listeners overlap most with its own:
    listeners in common over listeners of either, for artists with at least
    ``min_shared`` in common. Pairs are formed within one listener's artists,
    which are few, and counted before the shuffle, so a popular artist's
    listeners never meet in one task."""
    heard = _plays(spark, data_dir).where("artist_id IS NOT NULL AND user_sha1 IS NOT NULL").select(*PAIR).distinct()
    sizes = heard.groupBy("artist_id").agg(F.count(F.lit(1)).alias("listeners"))
    other = heard.select("user_sha1", F.col("artist_id").alias("similar_id"))
    pairs = heard.join(other, "user_sha1").where("artist_id <> similar_id")
    shared = pairs.groupBy("artist_id", "similar_id").agg(F.count(F.lit(1)).alias("shared")).where(F.col("shared") >= min_shared)
    both = shared.join(sizes, "artist_id").join(
        sizes.select(F.col("artist_id").alias("similar_id"), F.col("listeners").alias("others")), "similar_id"
    )
    scored = both.withColumn("similarity", F.col("shared") / (F.col("listeners") + F.col("others") - F.col("shared")))
    order = Window.partitionBy("artist_id").orderBy(F.desc("similarity"), F.desc("shared"), "similar_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("artist_id", "rank", "similar_id", "shared", "similarity")


def artists_heard_together(
    spark: SparkSession, data_dir: str, share: float = 0.02, least: int = 10, confidence: float = 0.3
) -> DataFrame:
    """Who hears one or two artists (``given``) often hears ``artist_id`` too:
    the listeners of all of them, the share of the listeners of ``given``
    (at least ``confidence``), and how many times that of all listeners it is.
    Artists count as heard together from ``share`` of all listeners, and never
    from fewer than ``least``."""
    plays = _plays(spark, data_dir).where("artist_id IS NOT NULL")
    listeners = plays.agg(F.count_distinct("user_sha1")).first()[0]
    sets = frequent_sets(plays, "user_sha1", "artist_id", max(least, math.ceil(share * listeners)))
    rules = association_rules(sets, listeners).where(F.col("confidence") >= confidence)
    return rules.select("given", F.col("item").alias("artist_id"), F.col("count").alias("listeners"), "confidence", "lift")


SIMILAR_ARTISTS_SQL = """
WITH h AS (SELECT DISTINCT user_sha1, artist_id FROM plays WHERE artist_id IS NOT NULL AND user_sha1 IS NOT NULL),
     n AS (SELECT artist_id, count(*) AS n FROM h GROUP BY 1),
     s AS (SELECT a.artist_id, b.artist_id AS similar_id, count(*) AS shared
           FROM h a JOIN h b USING (user_sha1) WHERE a.artist_id <> b.artist_id GROUP BY 1, 2 HAVING count(*) >= 2),
     r AS (SELECT s.*, shared / (x.n + y.n - shared) AS similarity
           FROM s JOIN n x ON x.artist_id = s.artist_id JOIN n y ON y.artist_id = s.similar_id)
SELECT artist_id, CAST(row_number() OVER w AS INTEGER) AS rank, similar_id, shared, similarity FROM r
WINDOW w AS (PARTITION BY artist_id ORDER BY similarity DESC, shared DESC, similar_id)
QUALIFY row_number() OVER w <= 10
"""
# DuckDB statements over a view named ``plays``.
SAMPLE_PLAYS_SQL = f"""
SELECT * FROM plays WHERE {unit_hash_sql(SAMPLE_SEED, 'user_sha1', 'artist_id')} < 0.1
"""
ARTIST_POPULARITY_SQL = """
SELECT artist_id, max(artist_name) AS name, count(DISTINCT user_sha1) AS listeners,
       sum(plays) AS total_plays
FROM plays WHERE artist_id IS NOT NULL GROUP BY artist_id
"""
