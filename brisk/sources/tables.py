"""Declared schemas of the input tables and a loader that binds by name.

Every table is read with its declared schema, so columns are matched by name
(never by position) and a file whose column types disagree fails at read time
instead of being silently reinterpreted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brisk.session import table_path

# Column names and types of each input table, in file order.
SCHEMAS: dict[str, str] = {
    "flights": (
        "year int, month int, day_of_month int, day_of_week int, dep_time int, "
        "crs_dep_time int, arr_time int, crs_arr_time int, carrier string, flight_num int, "
        "tail_num string, actual_elapsed int, crs_elapsed int, air_time int, arr_delay int, "
        "dep_delay int, origin string, dest string, distance int, taxi_in int, taxi_out int, "
        "cancelled int, cancellation_code string, diverted int, carrier_delay int, "
        "weather_delay int, nas_delay int, security_delay int, late_aircraft_delay int"
    ),
    "transfers": (
        "index string, id_from string, id_to string, username_from string, username_to string, "
        "gender_from string, gender_to string, date string, amount string"
    ),
    "players": (
        "account_id bigint, total_matches int, total_wins int, trueskill_mu double, "
        "trueskill_sigma double"
    ),
    "player_cells": (
        "row_key string, family string, qualifier string, ts bigint, seq bigint, value string"
    ),
    "staff": (
        "id bigint, satisfaction double, last_evaluation double, projects int, monthly_hours int, "
        "tenure int, accident int, left_company int, promoted int, department string, salary string"
    ),
    "movies": "movie_id bigint, title string, genres string, budget bigint, revenue bigint",
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "plays": "user_sha1 string, artist_id string, artist_name string, plays double",
    "news": (
        "_c0 string, id string, title string, publication string, author string, date string, "
        "year string, month string, url string, content string"
    ),
    "wiki_pages": (
        "page_id bigint, title string, ns int, revisions array<struct<rev_id: bigint, "
        "parent_id: bigint, ts: timestamp, contributor: string, text: string>>"
    ),
    "credits": (
        "movie_id bigint, person_id bigint, role string, person_name string, gender string, "
        "billing int"
    ),
    "follows": "source_id string, target_id string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
