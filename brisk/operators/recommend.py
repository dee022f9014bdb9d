"""Alternating-least-squares factorisation helpers."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def als(
    user: str,
    item: str,
    rating: str,
    rank: int,
    max_iter: int,
    reg: float,
    implicit: bool = False,
    alpha: float = 1.0,
    seed: int = 1,
) -> ALS:
    """An ALS estimator that drops unseen users and items at scoring time
    (instead of returning NaN for them)."""
    return ALS(
        userCol=user, itemCol=item, ratingCol=rating, rank=rank, maxIter=max_iter,
        regParam=reg, implicitPrefs=implicit, alpha=alpha, seed=seed,
        coldStartStrategy="drop",
    )


def top_items(model: ALSModel, users: DataFrame, k: int, exclude: DataFrame | None = None) -> DataFrame:
    """Top ``k`` items per requested user, one row per (user, rank).

    ``users`` holds the model's user column; users unknown to the model give
    no rows. Scoring is Spark's blocked user-by-item product with a bounded
    top-k per user, so no user's candidate list is ever materialised whole.

    ``exclude`` (user and item columns) removes pairs such as items already
    rated. The result stays exact: each user is asked for ``k`` plus the
    largest number of excluded items of any requested user, the excluded
    pairs are removed, and ranks are renumbered.
    """
    user_col, item_col = model.getUserCol(), model.getItemCol()
    wanted = users.select(user_col).distinct()
    if exclude is None:
        return _explode(model.recommendForUserSubset(wanted, k), user_col, item_col)
    skip = exclude.select(user_col, item_col).distinct().join(wanted, user_col, "left_semi")
    extra = skip.groupBy(user_col).count().agg(F.max("count")).collect()[0][0] or 0
    ranked = _explode(model.recommendForUserSubset(wanted, k + int(extra)), user_col, item_col)
    kept = ranked.join(skip, [user_col, item_col], "left_anti")
    order = Window.partitionBy(user_col).orderBy(F.col("rank"))
    return (
        kept.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select(user_col, "rank", item_col, "score")
    )


def top_items_all(model: ALSModel, k: int) -> DataFrame:
    """Top ``k`` items for every user of the model."""
    return _explode(model.recommendForAllUsers(k), model.getUserCol(), model.getItemCol())


def _explode(recs: DataFrame, user_col: str, item_col: str) -> DataFrame:
    return recs.select(user_col, F.posexplode("recommendations").alias("pos", "rec")).select(
        user_col,
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col(f"rec.{item_col}").alias(item_col),
        F.col("rec.rating").cast("double").alias("score"),
    )
