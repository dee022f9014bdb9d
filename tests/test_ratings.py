import pytest

from brisk.plans import ratings as plan
from tests.conftest import assert_matches_sql, data_dir, duck

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "query,sql",
    [
        (plan.latest_ratings, plan.LATEST_RATINGS_SQL),
        (plan.most_rated_movies, plan.MOST_RATED_MOVIES_SQL),
        (plan.user_rating_history, plan.USER_RATING_HISTORY_SQL),
        (plan.movie_title_lookup, plan.MOVIE_TITLE_LOOKUP_SQL),
        (plan.movie_rating_stats, plan.MOVIE_RATING_STATS_SQL),
        (plan.rating_summary, plan.RATING_SUMMARY_SQL),
        (plan.rating_error, plan.RATING_ERROR_SQL),
    ],
)
def test_rating_queries_match_sql(spark, scale, query, sql):
    d = data_dir(scale)
    assert_matches_sql(query(spark, d), d, sql, ["ratings", "movies"])


@pytest.mark.parametrize("scale", SCALES)
def test_latest_is_idempotent(spark, scale, tmp_dir):
    from brisk.operators.aggregate import latest_per_key

    once = plan.latest_ratings(spark, data_dir(scale))
    twice = latest_per_key(once, ["user_id", "movie_id"], ["ts", "rating"]).select(
        "user_id", "movie_id", "rating", "ts"
    )
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


@pytest.mark.parametrize("scale", SCALES)
def test_approx_summary_within_five_percent(spark, scale):
    d = data_dir(scale)
    exact = duck(d, plan.RATING_SUMMARY_SQL, ["ratings"])[0]
    got = plan.rating_summary_approx(spark, d).collect()[0]
    assert got.ratings == exact[0]
    assert abs(got.users - exact[1]) <= 0.05 * exact[1]
    assert abs(got.movies - exact[2]) <= 0.05 * exact[2]
    assert 1 <= got.users <= got.ratings and 1 <= got.movies <= got.ratings


@pytest.mark.parametrize("scale", SCALES)
def test_genre_stats_match_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(plan.genre_rating_stats(spark, d), d, plan.GENRE_RATING_STATS_SQL, ["ratings", "movies"])
