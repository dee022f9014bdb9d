"""Movie-rating queries: current ratings, popularity, per-user histories,
catalogue lookups, summaries and the error of stand-in predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.operators.aggregate import latest_per_key, lookup, top_k
from brisk.operators.evaluate import join_predictions, mean_squared_error
from brisk.sources.tables import load

# Relative standard deviation of the distinct-count sketches (5% allowed error
# is five standard deviations).
APPROX_RSD = 0.01


def _rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "ratings").where(F.col("rating").isNotNull())


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "movies").select("movie_id", "title")


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's current rating of each movie: greatest ts, then greatest
    rating; NULL ratings ignored."""
    latest = latest_per_key(_rated(spark, data_dir), ["user_id", "movie_id"], ["ts", "rating"])
    return latest.select("user_id", "movie_id", "rating", "ts")


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies with most non-NULL ratings (ties to the smaller id), with titles."""
    counts = _rated(spark, data_dir).groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    head = top_k(counts, k, [F.desc("ratings"), F.asc("movie_id")])
    return lookup(head, _titles(spark, data_dir), "movie_id", ["title"]).select(
        "rank", "movie_id", "title", "ratings"
    )


def user_rating_history(spark: SparkSession, data_dir: str, sep: str = "\n") -> DataFrame:
    """Per user: the number of distinct movies rated and their titles sorted in
    byte order (then by id) and joined by ``sep``."""
    pairs = load(spark, data_dir, "ratings").select("user_id", "movie_id").distinct()
    titled = pairs.join(_titles(spark, data_dir), "movie_id", "left")
    ordered = F.sort_array(F.collect_list(F.struct("title", "movie_id")))
    return titled.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("movies"),
        F.array_join(F.transform(ordered, lambda s: s["title"]), sep).alias("history"),
    )


def movie_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating row with its catalogue title (NULL when absent)."""
    ratings = load(spark, data_dir, "ratings")
    return lookup(ratings, _titles(spark, data_dir), "movie_id", ["title"]).select(
        "user_id", "movie_id", "rating", "ts", "title"
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalogue movie: count and mean of its non-NULL ratings."""
    stats = _rated(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")
    )
    return _titles(spark, data_dir).join(stats, "movie_id", "left").select(
        "movie_id", "title", F.coalesce("ratings", F.lit(0)).alias("ratings"), "mean_rating"
    )


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre: movies in the catalogue, their non-NULL ratings, and the mean
    rating. Ratings are first reduced to one row per movie, so only the small
    per-movie totals meet the genre lists."""
    per_movie = _rated(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    genres = load(spark, data_dir, "movies").select(
        "movie_id", F.explode(F.split("genres", r"\|")).alias("genre")
    ).where(F.col("genre") != "(none)").distinct()
    joined = genres.join(per_movie, "movie_id", "left")
    return joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("ratings"),
        F.try_divide(F.sum("total"), F.sum("n")).alias("mean_rating"),
    )


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and distinct movies, exactly."""
    return load(spark, data_dir, "ratings").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
    )


def rating_summary_approx(spark: SparkSession, data_dir: str, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact row count with HyperLogLog estimates of distinct users and movies;
    one pass, fixed memory per task, no shuffle of distinct values."""
    agg = load(spark, data_dir, "ratings").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.approx_count_distinct("movie_id", rsd).alias("movies"),
    )

    def clamp(c: str):
        return F.when(F.col("ratings") > 0, F.greatest(F.lit(1), F.least(F.col(c), F.col("ratings")))).otherwise(0)

    return agg.select("ratings", clamp("users").alias("users"), clamp("movies").alias("movies"))


def rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of stand-in predictions (each movie's mean rating)
    joined to the actual ratings by (user, movie)."""
    rated = _rated(spark, data_dir)
    means = rated.groupBy("movie_id").agg(F.avg("rating").alias("prediction"))
    predicted = rated.select("user_id", "movie_id").distinct().join(means, "movie_id")
    joined = join_predictions(rated, predicted, ["user_id", "movie_id"])
    return mean_squared_error(joined, "rating", "prediction")


# DuckDB statements over views named ``ratings`` and ``movies``.
LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) rn
  FROM ratings WHERE rating IS NOT NULL) WHERE rn = 1
"""
MOST_RATED_MOVIES_SQL = """
WITH c AS (SELECT movie_id, count(*) AS ratings FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
     t AS (SELECT *, CAST(row_number() OVER (ORDER BY ratings DESC, movie_id) AS INTEGER) AS rank FROM c)
SELECT rank, t.movie_id, m.title, ratings FROM t LEFT JOIN movies m USING (movie_id) WHERE rank <= 10
"""
USER_RATING_HISTORY_SQL = """
WITH p AS (SELECT DISTINCT user_id, movie_id FROM ratings)
SELECT user_id, count(*) AS movies,
       coalesce(string_agg(m.title, chr(10) ORDER BY m.title, p.movie_id), '') AS history
FROM p LEFT JOIN movies m USING (movie_id) GROUP BY user_id
"""
MOVIE_TITLE_LOOKUP_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title FROM ratings r LEFT JOIN movies m USING (movie_id)
"""
MOVIE_RATING_STATS_SQL = """
SELECT m.movie_id, m.title, count(r.rating) AS ratings, avg(r.rating) AS mean_rating
FROM movies m LEFT JOIN ratings r ON r.movie_id = m.movie_id AND r.rating IS NOT NULL
GROUP BY m.movie_id, m.title
"""
RATING_SUMMARY_SQL = """
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies FROM ratings
"""
RATING_ERROR_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
     m AS (SELECT movie_id, avg(rating) AS prediction FROM r GROUP BY movie_id)
SELECT count(*) AS pairs, avg((r.rating - m.prediction) ^ 2) AS mse FROM r JOIN m USING (movie_id)
"""
GENRE_RATING_STATS_SQL = """
WITH g AS (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies),
     m AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT genre, count(*) AS movies, coalesce(sum(n), 0) AS ratings, sum(total) / sum(n) AS mean_rating
FROM g LEFT JOIN m USING (movie_id) WHERE genre <> '(none)' GROUP BY genre
"""
