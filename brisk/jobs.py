"""Standalone jobs: read from an input location, compute, and write to an
output location, replacing earlier output.

    python -m brisk.jobs NAME --input DATA_DIR --output OUT_DIR [options]

``DATA_DIR`` holds the input tables as ``<table>.parquet`` (a file or a
folder of part files). The flight jobs also read the raw on-time CSV files
with ``--flights-csv PATH`` (29 declared columns, no header, ``NA`` for
NULL), and every batch job reads its tables from raw CSV files when they are
named with ``--csv TABLE=PATH ...``. Every job writes with overwrite semantics; reports whose size is
bounded by their keys are written as one ordered file, row-level outputs in
parallel.
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.operators import cells as cell_ops
from brisk.operators import evaluate
from brisk.operators.aggregate import count_where, delay_profile
from brisk.plans import (
    aircraft,
    arrivals,
    cells,
    delay_percentiles,
    documents,
    flights,
    follows,
    imports,
    movie_graph,
    movie_recommender,
    news,
    plays,
    ratings,
    staff,
    transfers,
    wiki,
)
from brisk.session import get_session, scratch_path
from brisk.streaming import jobs as streams
from brisk.streaming.common import compact
from brisk.sources.files import read_delimited, tuple_line, write_lines, write_report
from brisk.sources.tables import SCHEMAS, load
from brisk.sources.wiki import read_wiki_dump

log = logging.getLogger("brisk.jobs")


def _parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _small_json(spark: SparkSession, payload: dict, path: str) -> None:
    spark.createDataFrame([(json.dumps(payload, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def _flights(spark: SparkSession, args) -> DataFrame:
    if args.flights_csv:
        return read_delimited(spark, args.flights_csv, SCHEMAS["flights"], sep=",", null_value="NA")
    return load(spark, args.input, "flights")


def weekday_delay_report(spark, args):
    profile = delay_profile(_flights(spark, args), "day_of_week")
    write_report(flights.format_delay_report(profile, "day_of_week"), args.output, ["day_of_week"])


def monthly_cancellations(spark, args):
    counts = count_where(_flights(spark, args), "month", F.col("cancelled") == 1, "cancellations")
    write_lines(counts, tuple_line("month", "cancellations"), args.output)


def gender_pair_transfer_report(spark, args):
    write_report(transfers.gender_pair_transfer_report(spark, args.input), args.output, ["pair"])


def transfer_amount_histogram(spark, args):
    write_report(transfers.transfer_amount_histogram(spark, args.input), args.output, ["bucket"])


def load_transfers(spark, args):
    parsed = transfers.parse_transfers(transfers.transfer_rows(spark, args.input)).persist()
    _parquet(transfers.typed_transfers(parsed), f"{args.output}/table")
    _parquet(transfers.quarantined_transfers(parsed), f"{args.output}/quarantine")
    parsed.unpersist()


def account_monthly_statement(spark, args):
    _parquet(transfers.account_monthly_statement(spark, args.input), args.output)


def arrival_delay_prediction(spark, args):
    _parquet(arrivals.predicted_arrivals(spark, args.input), f"{args.output}/predictions")
    predicted = spark.read.parquet(f"{args.output}/predictions")
    write_report(arrivals.monthly_errors(predicted), f"{args.output}/errors", ["year", "month"])


def aircraft_delay_chains(spark, args):
    _parquet(aircraft.delay_chains(_flights(spark, args).distinct()), args.output)


def delay_percentile_report(spark, args):
    """Percentiles of the flights in the input and, with ``--table``, of those
    that an earlier run summed up there; ``summaries`` holds them all."""
    found = delay_percentiles.delay_summaries(_flights(spark, args))
    if args.table:
        found = found.unionByName(spark.read.parquet(args.table))
    _parquet(found, f"{args.output}/summaries")
    _parquet(delay_percentiles.percentiles(spark.read.parquet(f"{args.output}/summaries")), f"{args.output}/report")


def money_cycles(spark, args):
    _parquet(transfers.money_cycles(spark, args.input), args.output)


def article_search(spark, args):
    """Search for the texts given with ``--queries``, one on a line, in the
    index at ``--table``, or in a new one that is kept beside the results."""
    if not args.queries:
        raise SystemExit("article_search needs --queries FILE")
    index = args.table or f"{args.output}/index"
    if not args.table:
        news.write_search_index(spark, args.input, index)
    _parquet(news.find_articles(spark, index, spark.read.text(args.queries).toDF("query")), f"{args.output}/results")


def load_csv_tables(spark, args):
    """Write the tables named with ``--csv`` and the number of rows and values
    of each of their columns."""
    names = list(args.csv or {})
    if not names:
        raise SystemExit("load_csv_tables needs --csv TABLE=PATH ...")
    imports.import_csv_tables(spark, args.csv, f"{args.output}/tables", not args.csv_single_line)
    write_report(imports.import_report(spark, f"{args.output}/tables", names), f"{args.output}/report", ["table_name", "column_name"])


def wiki_dump_import(spark, args):
    _parquet(imports.dump_revisions(spark, args.wiki_dump or args.input), args.output)


def load_player_cells(spark, args):
    cell_ops.write_table(cells.load_player_cells(spark, args.input), args.output)


def cell_put(spark, args):
    """Merge the logged writes into the table at ``--table`` (if given) and
    write the merged one-version table."""
    writes = load(spark, args.input, "player_cells")
    if args.table:
        merged = cell_ops.put(spark.read.parquet(args.table), writes)
    else:
        merged = cell_ops.current_cells(writes)
    cell_ops.write_table(merged, args.output)


def latest_ratings(spark, args):
    _parquet(ratings.latest_ratings(spark, args.input), args.output)


def word_count(spark, args):
    counts = news.word_count(spark, args.input)
    write_lines(counts, F.concat_ws("\t", "word", F.col("count").cast("string")), args.output)


def repeated_passages_report(spark, args):
    _parquet(documents.repeated_passages_report(spark, args.input), args.output)


def wiki_text_extraction(spark, args):
    pages = read_wiki_dump(spark, args.wiki_dump) if args.wiki_dump else load(spark, args.input, "wiki_pages")
    write_lines(wiki.extracted_revisions(pages), F.col("content"), f"{args.output}/text")
    skipped = wiki.skipped_revisions(pages).collect()[0]["skipped"]
    log.info("skipped %d revisions without text", skipped)
    _small_json(spark, {"skipped_revisions": int(skipped)}, f"{args.output}/skipped")


def wiki_revision_changes(spark, args):
    """What each revision changed, with the edits that make it from the words
    of the revision before."""
    pages = read_wiki_dump(spark, args.wiki_dump) if args.wiki_dump else load(spark, args.input, "wiki_pages")
    _parquet(wiki.revision_changes(pages), args.output)


def wiki_link_targets(spark, args):
    pages = read_wiki_dump(spark, args.wiki_dump) if args.wiki_dump else load(spark, args.input, "wiki_pages")
    _parquet(wiki.link_targets(pages), args.output)


def follow_graph_max_degree(spark, args):
    _parquet(follows.follow_graph_max_degree(spark, args.input), args.output)


def follow_clustering(spark, args):
    _parquet(follows.follow_clustering(spark, args.input), args.output)


def follow_communities(spark, args):
    """Every account's community, and the size and modularity of each."""
    _parquet(follows.follow_communities(spark, args.input), f"{args.output}/members")
    report = follows.community_report(spark, args.input, spark.read.parquet(f"{args.output}/members"))
    _parquet(report, f"{args.output}/communities")
    log.info("modularity %.4f", spark.read.parquet(f"{args.output}/communities").agg(F.sum("modularity")).first()[0] or 0.0)


def follow_influence(spark, args):
    _parquet(follows.follow_influence(spark, args.input), args.output)


def follow_suggestions(spark, args):
    _parquet(follows.follow_suggestions(spark, args.input), args.output)


def movie_graph_report(spark, args):
    report = movie_graph.movie_graph_report(spark, args.input, center=args.center or movie_graph.CENTER)
    write_report(report, args.output, ["question"])


def movie_recommendations(spark, args):
    users = [int(u) for u in args.users.split(",")] if args.users else None
    parts = movie_recommender.rating_parts(spark, args.input)
    sizes = movie_recommender.part_sizes(parts).collect()[0].asDict()
    log.info("ratings summary: %s", sizes)
    _small_json(spark, {k: int(v) for k, v in sizes.items()}, f"{args.output}/summary")
    _parquet(movie_recommender.movie_recommendations(spark, args.input, users), f"{args.output}/recommendations")


def artist_recommendations(spark, args):
    users = args.users.split(",") if args.users else None
    _parquet(plays.artist_recommendations(spark, args.input, users), f"{args.output}/recommendations")
    _parquet(plays.scored_plays(spark, args.input).select(*plays.PAIR, "plays", "prediction"), f"{args.output}/scored")


def similar_artists(spark, args):
    _parquet(plays.similar_artists(spark, args.input), args.output)


def artists_heard_together(spark, args):
    _parquet(plays.artists_heard_together(spark, args.input), args.output)


def attrition_tree(spark, args):
    employees = staff.employees(spark, args.input)
    _parquet(employees.groupBy("department").count(), f"{args.output}/departments")
    levels = (
        employees.select(F.lit("department").alias("column"), F.col("department").alias("value"))
        .unionByName(employees.select(F.lit("salary").alias("column"), F.col("salary").alias("value")))
        .distinct()
    )
    _parquet(levels, f"{args.output}/levels")
    model, scored = staff.attrition_tree_model(spark, args.input)
    _small_json(spark, {"tree": model.toDebugString}, f"{args.output}/rules")
    hits = evaluate.class_hit_counts(scored, staff.LABEL, "prediction")
    _parquet(hits, f"{args.output}/hits")


def attrition_hazards(spark, args):
    _parquet(staff.attrition_hazards(spark, args.input), args.output)


def compare_classifiers(spark, args):
    _parquet(staff.compare_classifiers(spark, args.input), args.output)


def news_clustering(spark, args):
    _parquet(news.news_clustering(spark, args.input), args.output)


def wiki_cluster_then_classify(spark, args):
    _parquet(wiki.wiki_cluster_then_classify(spark, args.input), args.output)


def tune_als(spark, args):
    grid, test_error = movie_recommender.tuned_als(spark, args.input)
    _parquet(grid, f"{args.output}/grid")
    _parquet(test_error, f"{args.output}/test_error")


def _stream_job(run, keys, values, schema, **how):
    """A stream job: process all input present in ``--input`` (resuming from
    the progress saved under ``--output``), then snapshot the current table."""

    def job(spark, args):
        max_files = int(args.max_files) if args.max_files else None
        run(spark, args.input, work_dir=args.output, max_files=max_files)
        covered = compact(spark, f"{args.output}/table", keys, values, schema, **how)
        log.info("snapshot covers batches up to %s", covered)

    return job


_DELAY = ["total", "arr_late", "dep_late", "arr_early", "dep_early", "cancelled"]

JOBS: dict[str, Callable] = {
    "stream_weekday_delay_profile": _stream_job(
        streams.stream_weekday_delay_profile, ["day_of_week"], _DELAY,
        "day_of_week int, " + ", ".join(f"{c} bigint" for c in _DELAY),
    ),
    "stream_transfer_pair_flow": _stream_job(
        streams.stream_transfer_pair_flow, ["pair"], ["transfers", "amount_sum", "amount_n"],
        "pair string, transfers bigint, amount_sum decimal(38,10), amount_n bigint",
    ),
    "stream_cell_upsert": _stream_job(
        streams.stream_cell_upsert, ["row_key", "family", "qualifier"], ["ts", "seq", "value"],
        "row_key string, family string, qualifier string, ts bigint, seq bigint, value string",
        order=["ts", "seq"],
    ),
    "stream_hourly_rating_counts": _stream_job(
        streams.stream_hourly_rating_counts, ["window_start"], ["ratings", "rating_sum", "rating_n"],
        "window_start timestamp, ratings bigint, rating_sum double, rating_n bigint",
    ),
    "stream_news_word_count": _stream_job(
        streams.stream_news_word_count, ["word"], ["count"], "word string, count bigint"
    ),
    "stream_rating_sessions": _stream_job(
        streams.stream_rating_sessions, ["user_id", "first_ts"], ["last_ts", "ratings", "movie_ids"], streams.SESSIONS,
        merge=streams.merge_sessions,
    ),
    "weekday_delay_report": weekday_delay_report,
    "aircraft_delay_chains": aircraft_delay_chains,
    "delay_percentiles": delay_percentile_report,
    "money_cycles": money_cycles,
    "article_search": article_search,
    "follow_clustering": follow_clustering,
    "follow_communities": follow_communities,
    "monthly_cancellations": monthly_cancellations,
    "gender_pair_transfer_report": gender_pair_transfer_report,
    "transfer_amount_histogram": transfer_amount_histogram,
    "load_transfers": load_transfers,
    "account_monthly_statement": account_monthly_statement,
    "arrival_delay_prediction": arrival_delay_prediction,
    "load_csv_tables": load_csv_tables,
    "wiki_dump_import": wiki_dump_import,
    "follow_influence": follow_influence,
    "follow_suggestions": follow_suggestions,
    "load_player_cells": load_player_cells,
    "cell_put": cell_put,
    "latest_ratings": latest_ratings,
    "word_count": word_count,
    "repeated_passages_report": repeated_passages_report,
    "wiki_text_extraction": wiki_text_extraction,
    "wiki_revision_changes": wiki_revision_changes,
    "wiki_link_targets": wiki_link_targets,
    "follow_graph_max_degree": follow_graph_max_degree,
    "movie_graph_report": movie_graph_report,
    "movie_recommendations": movie_recommendations,
    "artist_recommendations": artist_recommendations,
    "similar_artists": similar_artists,
    "artists_heard_together": artists_heard_together,
    "attrition_tree": attrition_tree,
    "attrition_hazards": attrition_hazards,
    "compare_classifiers": compare_classifiers,
    "news_clustering": news_clustering,
    "wiki_cluster_then_classify": wiki_cluster_then_classify,
    "tune_als": tune_als,
}


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="brisk.jobs", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", help="folder holding <table>.parquet inputs")
    parser.add_argument(
        "--csv", nargs="+", metavar="TABLE=PATH", help="read these tables, all that the job needs, from raw CSV files instead of --input"
    )
    parser.add_argument("--csv-single-line", action="store_true", help="no CSV field holds a line break, so large files are split over tasks")
    parser.add_argument("--output", required=True, help="output location, replaced if present")
    parser.add_argument("--flights-csv", help="raw on-time CSV files instead of the flights table")
    parser.add_argument("--wiki-dump", help="MediaWiki export files instead of the wiki_pages table")
    parser.add_argument("--table", help="earlier output to build on: a cell table (cell_put), summaries (delay_percentiles), an index (article_search)")
    parser.add_argument("--queries", help="text file with one search on each line (article_search)")
    parser.add_argument("--users", help="comma-separated user ids for recommendations")
    parser.add_argument("--center", help="ego-graph centre vertex (movie_graph_report)")
    parser.add_argument("--max-files", help="files per micro-batch for the stream jobs")
    parser.add_argument(
        "--shuffle-partitions", type=int,
        help="shuffle partitions; about total shuffle bytes / 200 MB, AQE coalesces small ones",
    )
    args = parser.parse_args(argv)
    if not (args.input or args.csv or args.wiki_dump or args.flights_csv or (args.table and args.queries)):
        parser.error("--input or raw files are needed")
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    session = spark or get_session(app_name=f"brisk-{args.job}", shuffle_partitions=args.shuffle_partitions)
    if args.csv:
        args.csv = dict(item.split("=", 1) for item in args.csv)
        if args.job != "load_csv_tables":
            args.input = scratch_path(session, "tables")
            imports.import_csv_tables(session, args.csv, args.input, not args.csv_single_line)
    JOBS[args.job](session, args)


if __name__ == "__main__":
    main(sys.argv[1:])
