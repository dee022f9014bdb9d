"""The explicit recommender takes ids that do not fit an int."""

import os

from pyspark.sql import functions as F

from brisk.plans import movie_recommender, plays
from tests.conftest import assert_matches_sql, data_dir

WIDE = 9_500_000_000


def test_ids_beyond_an_int(spark, tmp_dir):
    source = data_dir("sf0.001")
    ratings = spark.read.parquet(f"{source}/ratings.parquet")
    ids = [(F.col(c) + WIDE).alias(c) if c in ("user_id", "movie_id") else F.col(c) for c in ratings.columns]
    ratings.select(*ids).write.parquet(os.path.join(tmp_dir, "ratings.parquet"))
    spark.read.parquet(f"{source}/movies.parquet").withColumn("movie_id", F.col("movie_id") + WIDE).write.parquet(
        os.path.join(tmp_dir, "movies.parquet")
    )
    best = movie_recommender.recommend_all_users(spark, tmp_dir).collect()
    assert best and all(r.user_id >= WIDE and r.movie_id >= WIDE for r in best)
    user = best[0].user_id
    listed = movie_recommender.movie_recommendations(spark, tmp_dir, users=[user]).collect()
    assert len(listed) == 10 and {r.user_id for r in listed} == {user} and all(r.title for r in listed)
    grid, tested = movie_recommender.tuned_als(spark, tmp_dir, ranks=(2,), regs=(0.1,), iterations=(2, 3))
    (error,) = tested.collect()
    assert error.test_rows > 0 and error.test_rmse > 0
    assert [(r["rank"], r.iterations) for r in grid.where("best").collect()] == [(error["rank"], error.iterations)]


def test_prediction_error_is_the_mean_over_scored_pairs(spark):
    pairs = plays.artist_scored_pairs(spark, data_dir("sf0.001")).collect()
    error = plays.play_prediction_error(spark, data_dir("sf0.001")).first()
    mean = sum((r.plays - r.prediction) ** 2 for r in pairs) / len(pairs)
    assert any(abs(v - mean) < 1e-3 * mean for v in error)


def test_similar_artists_match_sql(spark):
    for scale in ("sf0.01", "odd"):
        d = data_dir(scale)
        assert_matches_sql(plays.similar_artists(spark, d), d, plays.SIMILAR_ARTISTS_SQL, ["plays"])
