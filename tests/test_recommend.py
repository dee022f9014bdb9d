import math

import pytest
from pyspark.sql import functions as F

from brisk.plans import movie_recommender as movies
from brisk.plans import plays as plan
from tests.conftest import assert_matches_sql, data_dir, duck

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "query,sql",
    [(plan.sample_plays, plan.SAMPLE_PLAYS_SQL), (plan.artist_popularity, plan.ARTIST_POPULARITY_SQL)],
)
def test_play_queries_match_sql(spark, scale, query, sql):
    d = data_dir(scale)
    assert_matches_sql(query(spark, d), d, sql, ["plays"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_encode_play_ids_dense(spark, scale):
    d = data_dir(scale)
    out = plan.encode_play_ids(spark, d)
    for kind, sql in [
        ("user", "SELECT count(DISTINCT user_sha1) FROM plays"),
        ("artist", "SELECT count(DISTINCT artist_id) FROM plays"),
    ]:
        idx = sorted(r["index"] for r in out.where(F.col("kind") == kind).collect())
        n = duck(d, sql, ["plays"])[0][0]
        assert idx == list(range(n))
    # the mapping does not depend on partitioning
    other = plan.encode_play_ids(spark, d)
    assert sorted(map(tuple, other.collect())) == sorted(map(tuple, out.collect()))


def test_sample_share(spark):
    d = data_dir("sf0.01")
    m = duck(d, "SELECT count(*) FROM (SELECT DISTINCT user_sha1, artist_id FROM plays)", ["plays"])[0][0]
    kept = plan.sample_plays(spark, d).select("user_sha1", "artist_id").distinct().count()
    assert abs(kept / m - 0.1) <= 3 * math.sqrt(0.09 / m)


def _check_ranked(rows, key, k_max):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[key], []).append(r)
    for recs in by_key.values():
        recs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in recs] == list(range(1, len(recs) + 1))
        assert len(recs) <= k_max
        scores = [r["score"] for r in recs]
        assert all(math.isfinite(s) for s in scores)
        assert all(a >= b for a, b in zip(scores, scores[1:]))
    return by_key


def test_artist_recommendations(spark):
    d = data_dir("sf0.01")
    rows = [r.asDict() for r in plan.artist_recommendations(spark, d).collect()]
    by_user = _check_ranked(rows, "user_sha1", 20)
    smallest = duck(d, "SELECT min(user_sha1) FROM plays", ["plays"])[0][0]
    assert set(by_user) <= {smallest}
    artists = {r[0] for r in duck(d, "SELECT DISTINCT artist_id FROM plays", ["plays"])}
    assert all(r["artist_id"] in artists for r in rows)
    assert plan.artist_recommendations(spark, d, users=["not-a-listener"]).count() == 0


def test_movie_recommendations(spark):
    d = data_dir("sf0.01")
    rows = [r.asDict() for r in movies.movie_recommendations(spark, d).collect()]
    by_user = _check_ranked(rows, "user_id", 10)
    assert len(by_user) == 1
    assert [len(v) for v in by_user.values()] == [10]
    assert movies.movie_recommendations(spark, d, users=[-12345]).count() == 0


def test_recommend_all_users(spark):
    d = data_dir("sf0.01")
    out = movies.recommend_all_users(spark, d).collect()
    parts = movies.rating_parts(spark, d).where("part = 'train'")
    users = {r.user_id for r in parts.select("user_id").distinct().collect()}
    assert sorted(r.user_id for r in out) == sorted(users)
    assert all(math.isfinite(r.score) for r in out)


def test_tune_als_grid(spark):
    d = data_dir("sf0.001")
    rows = movies.tune_als(spark, d).collect()
    assert len(rows) == 8 and sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.validation_rmse == min(r.validation_rmse for r in rows)
    assert all(math.isfinite(r.validation_rmse) and r.validation_rmse >= 0 for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_rating_part_sizes_match_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(movies.rating_part_sizes(spark, d), d, movies.RATING_PART_SIZES_SQL, ["ratings"])
