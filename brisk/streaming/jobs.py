"""Incremental versions of the delay profile, transfer flow, cell upsert,
hourly rating counts and news word counts, and rating sessions.

Each ``*_updates`` function builds the streaming aggregation from a stream;
each query function runs it over a table's files until all present input is
processed, then returns the current result table. Passing the same
``work_dir`` again resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisk.functions.money import amount_after_prefix, rounded_mean_cents
from brisk.functions.text import whitespace_words
from brisk.operators.aggregate import delay_counts, with_delay_percentages
from brisk.operators.cells import CELL, current_cells
from brisk.session import table_path
from brisk.sources.files import drop_header_rows
from brisk.sources.tables import SCHEMAS
from brisk.streaming.common import current, file_stream, run_to_end, work_folders, written


def _source(spark: SparkSession, data_dir: str, table: str, max_files: int | None) -> DataFrame:
    return file_stream(spark, table_path(data_dir, table), SCHEMAS[table], max_files)


# -- weekday delay profile -------------------------------------------------

_DELAY_COUNTS = ["total", "arr_late", "dep_late", "arr_early", "dep_early", "cancelled"]


def weekday_delay_updates(flights: DataFrame) -> DataFrame:
    """Running delay counts per weekday; no watermark, so a row arriving after
    rows of later dates still counts for its own weekday."""
    return delay_counts(flights, "day_of_week")


def stream_weekday_delay_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    output, checkpoint = work_folders(spark, "weekday-delay", work_dir)
    run_to_end(weekday_delay_updates(_source(spark, data_dir, "flights", max_files)), output, checkpoint)
    schema = "day_of_week int, " + ", ".join(f"{c} bigint" for c in _DELAY_COUNTS)
    counts = current(spark, output, ["day_of_week"], _DELAY_COUNTS, schema)
    return with_delay_percentages(counts, "day_of_week")


# -- gender pair transfer flow ---------------------------------------------

def transfer_flow_updates(transfers: DataFrame) -> DataFrame:
    """Running count, exact amount sum and amount count per gender pair."""
    rows = drop_header_rows(transfers, ["index"]).where(
        F.col("gender_from").isNotNull() & F.col("gender_to").isNotNull()
    )
    pairs = rows.select(
        F.concat("gender_from", F.lit("->"), "gender_to").alias("pair"),
        amount_after_prefix("amount").alias("amount"),
    )
    return pairs.groupBy("pair").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"),
    )


def stream_transfer_pair_flow(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    output, checkpoint = work_folders(spark, "transfer-flow", work_dir)
    run_to_end(transfer_flow_updates(_source(spark, data_dir, "transfers", max_files)), output, checkpoint)
    table = current(
        spark, output, ["pair"], ["transfers", "amount_sum", "amount_n"],
        "pair string, transfers bigint, amount_sum decimal(38,10), amount_n bigint",
    )
    return table.select(
        "pair", "transfers", rounded_mean_cents(F.col("amount_sum"), F.col("amount_n")).alias("mean_amount")
    )


# -- cell upsert ------------------------------------------------------------

def stream_cell_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Current cells after all writes. The stream keeps no state: every batch
    leaves its newest write of each cell, and the greatest (ts, seq) of all
    batches is found on reading, so replays and late writes are harmless."""
    output, checkpoint = work_folders(spark, "cell-upsert", work_dir)
    run_to_end(_source(spark, data_dir, "player_cells", max_files), output, checkpoint, reduce=current_cells)
    return current(
        spark, output, CELL, ["ts", "seq", "value"],
        "row_key string, family string, qualifier string, ts bigint, seq bigint, value string", order=["ts", "seq"],
    ).select(*CELL, "ts", "seq", "value")


# -- hourly rating counts ---------------------------------------------------

def hourly_rating_updates(ratings: DataFrame, watermark: str | None = None) -> DataFrame:
    """Rows and rating sums per event-time hour (ts in epoch seconds, UTC).

    Without a watermark every late row still counts in its own hour; the state
    is one row per hour, so it stays small. A ``watermark`` bounds the state
    further but drops rows later than it.
    """
    events = ratings.withColumn("event_time", F.timestamp_seconds("ts"))
    if watermark:
        events = events.withWatermark("event_time", watermark)
    return events.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
    ).select(F.col("w.start").alias("window_start"), "ratings", "rating_sum", "rating_n")


def stream_hourly_rating_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    output, checkpoint = work_folders(spark, "hourly-ratings", work_dir)
    run_to_end(hourly_rating_updates(_source(spark, data_dir, "ratings", max_files)), output, checkpoint)
    table = current(
        spark, output, ["window_start"], ["ratings", "rating_sum", "rating_n"],
        "window_start timestamp, ratings bigint, rating_sum double, rating_n bigint",
    )
    return table.select(
        "window_start", "ratings", F.try_divide(F.col("rating_sum"), F.col("rating_n")).alias("mean_rating")
    )


# -- rating sessions --------------------------------------------------------

SESSION_GAP = 24 * 3600
SESSIONS = "user_id bigint, first_ts bigint, last_ts bigint, ratings bigint, movie_ids array<bigint>"


def merge_sessions(parts: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Sessions from parts of them (as ``SESSIONS``) in any order: two parts of
    a user belong together if at most ``gap`` seconds lie between them."""
    order = Window.partitionBy("user_id").orderBy("first_ts", "last_ts")
    before = F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce((F.col("first_ts") - before > gap).cast("int"), F.lit(1))
    numbered = parts.withColumn("_new", new).withColumn("_nth", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_nth").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("ratings").alias("ratings"),
        F.array_distinct(F.flatten(F.collect_list("movie_ids"))).alias("movie_ids"),
    ).drop("_nth")


def session_parts(ratings: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """A user's ratings within one stretch of ``gap`` seconds are always in one
    session, so they are summed up before any sorting; a user with very many
    ratings leaves few rows."""
    stretch = F.floor(F.col("ts") / gap).alias("stretch") if gap else F.col("ts").alias("stretch")
    return ratings.groupBy("user_id", stretch).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("ratings"), F.collect_set("movie_id").alias("movie_ids")
    ).drop("stretch")


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None, gap: int = SESSION_GAP
) -> DataFrame:
    """Each user's ratings in sessions that pauses of more than ``gap`` seconds
    divide.

    A row may be late by any time and still close the gap between two old
    sessions, so no watermark could ever end one. The stream therefore keeps no
    state: each batch leaves the sessions of its own rows, and those of all
    batches are merged on reading."""
    output, checkpoint = work_folders(spark, "rating-sessions", work_dir)
    reduce = lambda batch: merge_sessions(session_parts(batch, gap), gap)
    run_to_end(_source(spark, data_dir, "ratings", max_files), output, checkpoint, reduce=reduce)
    return merge_sessions(written(spark, output, SESSIONS), gap).select(
        "user_id",
        F.timestamp_seconds("first_ts").alias("session_start"),
        F.timestamp_seconds("last_ts").alias("session_end"),
        "ratings",
        F.size("movie_ids").cast("bigint").alias("movies"),
    )


# -- news word counts ---------------------------------------------------------

def word_count_updates(news: DataFrame) -> DataFrame:
    return news.select(F.explode(whitespace_words("content")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )


def stream_news_word_count(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    output, checkpoint = work_folders(spark, "news-words", work_dir)
    run_to_end(word_count_updates(_source(spark, data_dir, "news", max_files)), output, checkpoint)
    return current(spark, output, ["word"], ["count"], "word string, count bigint")


# DuckDB statement of the sessions, over a view named ``ratings``.
RATING_SESSIONS_SQL = """
SELECT user_id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp(max(ts) * 1000000) AS session_end,
       count(*) AS ratings, count(DISTINCT movie_id) AS movies
FROM (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS nth FROM (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 86400 THEN 0 ELSE 1 END AS new FROM ratings
  )
) GROUP BY user_id, nth
"""

# DuckDB statement of the final hourly table, over a view named ``ratings``.
HOURLY_RATING_COUNTS_SQL = """
SELECT make_timestamp(CAST(floor(ts / 3600) * 3600 AS BIGINT) * 1000000) AS window_start,
       count(*) AS ratings, avg(rating) AS mean_rating
FROM ratings GROUP BY 1
"""
