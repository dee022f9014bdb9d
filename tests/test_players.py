import numpy as np
import pytest

from brisk.plans import players as plan
from tests.conftest import assert_matches_sql, assert_rows_equal, data_dir, duck

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "query,sql",
    [
        (plan.count_dedicated_players, plan.COUNT_DEDICATED_PLAYERS_SQL),
        (plan.top_skilled_dedicated_players, plan.TOP_SKILLED_DEDICATED_PLAYERS_SQL),
        (plan.dedicated_players_by_matches, plan.DEDICATED_PLAYERS_BY_MATCHES_SQL),
        (plan.match_count_histogram, plan.MATCH_COUNT_HISTOGRAM_SQL),
        (plan.max_skill, plan.MAX_SKILL_SQL),
    ],
)
def test_player_queries_match_sql(spark, scale, query, sql):
    d = data_dir(scale)
    assert_matches_sql(query(spark, d), d, sql, ["players"])


@pytest.mark.parametrize("scale", SCALES)
def test_sorted_outputs_keep_order(spark, scale):
    d = data_dir(scale)
    mus = [r.trueskill_mu for r in plan.top_skilled_dedicated_players(spark, d).collect()]
    assert mus == sorted(mus, reverse=True)
    counts = [r.total_matches for r in plan.dedicated_players_by_matches(spark, d).collect()]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("scale", SCALES)
def test_sample_is_five_distinct_dedicated_rows(spark, scale):
    d = data_dir(scale)
    rows = plan.sample_dedicated_players(spark, d).collect()
    q = duck(d, "SELECT count(*) FROM players WHERE total_matches > 100", ["players"])[0][0]
    assert len(rows) == min(5, q)
    assert len({r.account_id for r in rows}) == len(rows)
    assert all(r.total_matches > 100 for r in rows)


def test_register_table_is_idempotent(spark):
    d = data_dir("sf0.001")
    first = plan.register_player_table(spark, d, name="players_check")
    again = plan.register_player_table(spark, d, name="players_check")
    assert first.count() == again.count() == duck(d, "SELECT count(*) FROM players", ["players"])[0][0]
    assert spark.catalog.getTable("players_check").description
    # other files under the same name are read, and the table stays as it is
    described = lambda: spark.sql("DESCRIBE TABLE EXTENDED players_check").where("col_name = 'Location'").first()[1]
    location = described()
    moved = plan.register_player_table(spark, data_dir("sf0.01"), name="players_check")
    assert moved.count() == duck(data_dir("sf0.01"), "SELECT count(*) FROM players", ["players"])[0][0]
    assert described() == location
    assert spark.table("players_check").count() == first.count()


def test_rounding_halves_away_from_zero(spark):
    from brisk.operators.aggregate import rounded_histogram

    df = spark.createDataFrame([(4,), (5,), (25,), (-25,)], "total_matches int")
    rows = rounded_histogram(df, "total_matches", -1, "b", "n").collect()
    assert_rows_equal([tuple(r) for r in rows], [(0, 1), (10, 1), (30, 1), (-30, 1)])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_skill_regression_refits_exactly(spark, scale):
    d = data_dir(scale)
    out = plan.skill_regression(spark, d).toPandas()
    complete = duck(
        d, "SELECT account_id, total_matches, total_wins, trueskill_mu FROM players "
        "WHERE trueskill_mu IS NOT NULL", ["players"]
    )
    held = set(out.account_id)
    train = np.array([r for r in complete if r[0] not in held], dtype=float)
    x = np.column_stack([np.ones(len(train)), train[:, 1], train[:, 2]])
    coef, *_ = np.linalg.lstsq(x, train[:, 3], rcond=None)
    lookup = {r[0]: r for r in complete}
    for row in out.itertuples():
        _, m, w, mu = lookup[row.account_id]
        assert row.label == mu
        assert row.prediction == pytest.approx(coef[0] + coef[1] * m + coef[2] * w, rel=1e-6)
    n = len(complete)
    assert abs(len(out) / n - 0.1) <= 3 * np.sqrt(0.09 / n)


def test_coefficients_match_least_squares(spark):
    d = data_dir("sf0.01")
    coef = {r.term: r.estimate for r in plan.skill_model_coefficients(spark, d).collect()}
    held = {r.account_id for r in plan.skill_regression(spark, d).collect()}
    rows = duck(d, "SELECT account_id, total_matches, total_wins, trueskill_mu FROM players "
                   "WHERE trueskill_mu IS NOT NULL", ["players"])
    train = np.array([r[1:] for r in rows if r[0] not in held], dtype=float)
    x = np.column_stack([np.ones(len(train)), train[:, 0], train[:, 1]])
    want, *_ = np.linalg.lstsq(x, train[:, 2], rcond=None)
    assert [coef["intercept"], coef["total_matches"], coef["total_wins"]] == pytest.approx(list(want), rel=1e-6)
