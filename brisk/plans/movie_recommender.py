"""Explicit-feedback movie recommender: a seeded 80/10/10 split of ratings,
alternating least squares, per-user top-k with titles, and a tuning grid."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.functions.keys import unit_hash_sql
from brisk.operators.encode import dense_index
from brisk.operators.recommend import als, top_items, top_items_all
from brisk.operators.sampling import split_part
from brisk.session import cut_lineage, ensure_checkpoint_dir
from brisk.sources.tables import load


SPLIT_SEED = 80
PARTS = ["train", "validation", "test"]
WEIGHTS = [0.8, 0.1, 0.1]
ROW = ["user_id", "movie_id", "ts", "rating"]


def rating_parts(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Non-NULL ratings tagged 'train', 'validation' or 'test' by a seeded hash
    of the whole row (repeated rows stay together)."""
    rated = load(spark, data_dir, "ratings").where(F.col("rating").isNotNull())
    return rated.withColumn("part", split_part(WEIGHTS, PARTS, seed, ROW))


def part_sizes(parts: DataFrame) -> DataFrame:
    """Ratings, users and movies, and the size of each part, in one pass."""
    return parts.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        *[F.count_if(F.col("part") == p).alias(p) for p in PARTS],
    )


def rating_part_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct users and movies, and the sizes of the training,
    validation and test parts of the recommender's split."""
    return part_sizes(rating_parts(spark, data_dir))


def indexed_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The tagged ratings with dense ``user`` and ``movie`` numbers, since the
    factorisation takes only ids that fit an int, and both mappings."""
    parts = rating_parts(spark, data_dir)
    # written once: training, lookup and the decoding of results all read them
    users, movies = (cut_lineage(dense_index(parts, c, name)) for c, name in (("user_id", "user"), ("movie_id", "movie")))
    return parts.join(users, "user_id").join(movies, "movie_id"), users, movies


def explicit_model(spark: SparkSession, data_dir: str, rank: int = 8, max_iter: int = 15, reg: float = 0.2):
    """ALS on the training part. Returns (model, parts, users, movies)."""
    parts, users, movies = indexed_parts(spark, data_dir)
    train = parts.where(F.col("part") == "train").persist()
    ensure_checkpoint_dir(spark)
    model = als("user", "movie", "rating", rank, max_iter, reg).fit(train)
    train.unpersist()
    return model, parts, users, movies


def movie_recommendations(
    spark: SparkSession,
    data_dir: str,
    users: Sequence[int] | None = None,
    k: int = 10,
    exclude_rated: bool = False,
) -> DataFrame:
    """Each listed user's ``k`` best movies by predicted rating, with titles
    (default user: the smallest user id). Movies the user already rated are
    included unless ``exclude_rated``."""
    model, parts, user_index, movie_index = explicit_model(spark, data_dir)
    if users is None:
        wanted = load(spark, data_dir, "ratings").agg(F.min("user_id").alias("user_id"))
    else:
        wanted = spark.createDataFrame([(int(u),) for u in users], "user_id bigint")
    rated = parts.select("user", "movie") if exclude_rated else None
    recs = top_items(model, wanted.join(user_index, "user_id"), k, exclude=rated)
    titles = load(spark, data_dir, "movies").select("movie_id", "title")
    named = recs.join(user_index, "user").join(movie_index, "movie").join(titles, "movie_id", "left")
    return named.select("user_id", "rank", "movie_id", "title", "score")


def recommend_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single best movie for every training user."""
    model, _, users, movies = explicit_model(spark, data_dir)
    return top_items_all(model, 1).join(users, "user").join(movies, "movie").select("user_id", "movie_id", "score")


def _rmse(model, rows: DataFrame) -> tuple[int, float | None]:
    """Rows whose user and movie the model knows, and the root mean squared
    error over them (None without any)."""
    square = F.pow(F.col("rating") - F.col("prediction"), 2)
    return tuple(model.transform(rows).agg(F.count(F.lit(1)), F.sqrt(F.avg(square))).first())


def tuned_als(
    spark: SparkSession,
    data_dir: str,
    ranks: Sequence[int] = (8, 12),
    regs: Sequence[float] = (0.1, 10.0),
    iterations: Sequence[int] = (10, 20),
) -> tuple[DataFrame, DataFrame]:
    """Validation RMSE of every grid combination, where ``best`` marks the
    smallest (ties to smaller rank, reg, iterations), and the test RMSE of the
    best one."""
    parts = indexed_parts(spark, data_dir)[0].persist()
    train, validation, test = (parts.where(F.col("part") == p) for p in PARTS)
    results, models = [], {}
    ensure_checkpoint_dir(spark)
    for rank, reg, iters in itertools.product(ranks, regs, iterations):
        model = als("user", "movie", "rating", rank, iters, reg).fit(train)
        results.append((int(rank), float(reg), int(iters), _rmse(model, validation)[1]))
        models[results[-1][:3]] = model
    finite = [r for r in results if r[3] is not None and math.isfinite(r[3])]
    best = min(finite, key=lambda r: (r[3], r[0], r[1], r[2]))[:3] if finite else None
    tested = [(*best, *_rmse(models[best], test))] if best else []
    parts.unpersist()
    grid = "rank int, reg double, iterations int, "
    return (
        spark.createDataFrame([(*r, r[:3] == best) for r in results], grid + "validation_rmse double, best boolean"),
        spark.createDataFrame(tested, grid + "test_rows bigint, test_rmse double"),
    )


def tune_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of every combination of the tuning grid."""
    return tuned_als(spark, data_dir)[0]


def tune_als_test_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of the combination that tuning finds best."""
    return tuned_als(spark, data_dir)[1]


_PART_HASH = unit_hash_sql(SPLIT_SEED, "user_id", "movie_id", "ts", "rating")
# DuckDB statement over a view named ``ratings``.
RATING_PART_SIZES_SQL = f"""
WITH r AS (SELECT *, {_PART_HASH} AS u FROM ratings WHERE rating IS NOT NULL)
SELECT count(*) AS ratings, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       count(*) FILTER (WHERE u < 0.8) AS train,
       count(*) FILTER (WHERE u >= 0.8 AND u < 0.9) AS validation,
       count(*) FILTER (WHERE u >= 0.9) AS test
FROM r
"""
