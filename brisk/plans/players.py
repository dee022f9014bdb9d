"""Player-rating queries: catalog registration, filters, sorts, counts,
histogram, maximum and a least-squares model of skill."""

from __future__ import annotations

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.functions.keys import unit_hash
from brisk.operators.aggregate import rounded_histogram
from brisk.sources.catalog import register_table
from brisk.sources.tables import SCHEMAS, load
from brisk.session import table_path

log = logging.getLogger(__name__)

DEDICATED = 100  # more matches than this makes a dedicated player
SKILLED = 35.0  # skill above this makes a skilled player


def register_player_table(
    spark: SparkSession, data_dir: str, name: str = "player_ratings"
) -> DataFrame:
    """Register the player file as catalog table ``name`` (only when absent,
    with a comment) after checking its columns against the declared schema,
    and read it back in full."""
    return register_table(
        spark,
        name,
        SCHEMAS["players"],
        table_path(data_dir, "players"),
        comment="Player ratings: matches, wins and TrueSkill mean and deviation per account",
    )


def _players_sql(spark: SparkSession, data_dir: str, query: str, **args) -> DataFrame:
    return spark.sql(query, args=args, players=load(spark, data_dir, "players"))


def sample_dedicated_players(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` players with more than 100 matches."""
    return _players_sql(
        spark, data_dir, "SELECT * FROM {players} WHERE total_matches > :m LIMIT :n", m=DEDICATED, n=n
    )


def count_dedicated_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of players with more than 100 matches."""
    return _players_sql(
        spark, data_dir, "SELECT count(*) AS dedicated FROM {players} WHERE total_matches > :m", m=DEDICATED
    )


def top_skilled_dedicated_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedicated players with skill above 35, best skill first."""
    return _players_sql(
        spark,
        data_dir,
        "SELECT * FROM {players} WHERE total_matches > :m AND trueskill_mu > :mu "
        "ORDER BY trueskill_mu DESC",
        m=DEDICATED,
        mu=SKILLED,
    )


def dedicated_players_by_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and match counts of dedicated players, most matches first."""
    return _players_sql(
        spark,
        data_dir,
        "SELECT account_id, total_matches FROM {players} WHERE total_matches > :m "
        "ORDER BY total_matches DESC",
        m=DEDICATED,
    )


def match_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per match count rounded to the nearest ten (halves away from zero)."""
    players = load(spark, data_dir, "players")
    return rounded_histogram(players, "total_matches", -1, "match_bucket", "players")


def max_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest skill rating over all players."""
    return load(spark, data_dir, "players").agg(F.max("trueskill_mu").alias("label"))


def skill_model(
    spark: SparkSession, data_dir: str, seed: int = 11, validation: float = 0.1
):
    """Fit skill = intercept + a * matches + b * wins by ordinary least squares
    on a seeded ~90% of complete players (chosen by account id).

    Returns ``(model, validation_rows)``.
    """
    players = load(spark, data_dir, "players").where(F.col("trueskill_mu").isNotNull())
    tagged = players.withColumn("_u", unit_hash(seed, "account_id"))
    features = VectorAssembler(inputCols=["total_matches", "total_wins"], outputCol="features")
    train = features.transform(tagged.where(F.col("_u") >= validation))
    held = features.transform(tagged.where(F.col("_u") < validation))
    lr = LinearRegression(
        featuresCol="features", labelCol="trueskill_mu", regParam=0.0, solver="normal"
    )
    model = lr.fit(train)
    log.info(
        "skill model: intercept=%s coefficients=%s", model.intercept, list(model.coefficients)
    )
    return model, held


def skill_regression(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Predicted skill of the held-out tenth of players from the least-squares
    fit on the rest."""
    model, held = skill_model(spark, data_dir, seed)
    return model.transform(held).select(
        "account_id", F.col("trueskill_mu").alias("label"), "prediction"
    )


def skill_model_coefficients(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """The fitted intercept and the coefficients of matches and wins."""
    model, _ = skill_model(spark, data_dir, seed)
    coef = [float(x) for x in model.coefficients]
    rows = [("intercept", float(model.intercept)), ("total_matches", coef[0]), ("total_wins", coef[1])]
    return spark.createDataFrame(rows, "term string, estimate double")


# DuckDB statements over a view named ``players``.
COUNT_DEDICATED_PLAYERS_SQL = "SELECT count(*) AS dedicated FROM players WHERE total_matches > 100"
TOP_SKILLED_DEDICATED_PLAYERS_SQL = (
    "SELECT * FROM players WHERE total_matches > 100 AND trueskill_mu > 35 ORDER BY trueskill_mu DESC"
)
DEDICATED_PLAYERS_BY_MATCHES_SQL = (
    "SELECT account_id, total_matches FROM players WHERE total_matches > 100 "
    "ORDER BY total_matches DESC"
)
MATCH_COUNT_HISTOGRAM_SQL = """
SELECT CAST(CASE WHEN total_matches >= 0 THEN floor((total_matches + 5) / 10) * 10
                 ELSE -floor((-total_matches + 5) / 10) * 10 END AS INTEGER) AS match_bucket,
       count(*) AS players
FROM players GROUP BY 1
"""
MAX_SKILL_SQL = "SELECT max(trueskill_mu) AS label FROM players"
REGISTER_PLAYER_TABLE_SQL = "SELECT * FROM players"
