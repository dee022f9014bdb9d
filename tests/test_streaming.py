import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from brisk.jobs import main
from brisk.plans import cells, flights, news, transfers
from brisk.sources.tables import load
from brisk.streaming import jobs
from tests.conftest import assert_matches_sql, assert_rows_equal, data_dir

SCALE = "odd"


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize(
    "stream,batch",
    [
        (jobs.stream_weekday_delay_profile, flights.weekday_delay_report),
        (jobs.stream_transfer_pair_flow, transfers.gender_pair_transfer_report),
        (jobs.stream_cell_upsert, cells.cell_put),
        (jobs.stream_news_word_count, news.word_count),
    ],
)
def test_stream_equals_batch(spark, stream, batch):
    d = data_dir(SCALE)
    assert_rows_equal(_rows(stream(spark, d)), _rows(batch(spark, d)))


def test_hourly_counts_match_sql(spark):
    d = data_dir(SCALE)
    got = jobs.stream_hourly_rating_counts(spark, d)
    assert_matches_sql(got, d, jobs.HOURLY_RATING_COUNTS_SQL, ["ratings"])


def test_sessions_match_sql(spark):
    d = data_dir(SCALE)
    assert_matches_sql(jobs.stream_rating_sessions(spark, d), d, jobs.RATING_SESSIONS_SQL, ["ratings"])


def test_sessions_with_late_rows_a_restart_and_a_snapshot(spark, tmp_dir):
    """Every third row arrives long after the others, which closes gaps."""
    ratings = load(spark, data_dir(SCALE), "ratings").withColumn("part", F.pmod(F.xxhash64("user_id", "ts", "movie_id"), F.lit(3)))
    live, work = os.path.join(tmp_dir, "live", "ratings.parquet"), os.path.join(tmp_dir, "work")
    for part in range(3):
        ratings.where(F.col("part") == part).drop("part").write.mode("append").parquet(live)
        if part < 2:
            job = ["stream_rating_sessions", "--input", os.path.dirname(live), "--output", work]
            main(job, spark=spark)  # takes a snapshot as well
    got = jobs.stream_rating_sessions(spark, os.path.dirname(live), work)
    assert_matches_sql(got, data_dir(SCALE), jobs.RATING_SESSIONS_SQL, ["ratings"])


def _split_table(spark, d, table, folder, parts=4):
    staging = os.path.join(folder, "staging")
    load(spark, d, table).repartition(parts).write.parquet(staging)
    return sorted(glob.glob(os.path.join(staging, "part-*.parquet")))


@pytest.mark.parametrize(
    "table,stream,batch",
    [
        ("flights", jobs.stream_weekday_delay_profile, flights.weekday_delay_report),
        ("player_cells", jobs.stream_cell_upsert, cells.cell_put),
        ("transfers", jobs.stream_transfer_pair_flow, transfers.gender_pair_transfer_report),
        ("news", jobs.stream_news_word_count, news.word_count),
    ],
)
def test_restart_neither_loses_nor_repeats(spark, tmp_dir, table, stream, batch):
    d = data_dir(SCALE)
    files = _split_table(spark, d, table, tmp_dir)
    live = os.path.join(tmp_dir, "live")
    target = os.path.join(live, f"{table}.parquet")
    os.makedirs(target)
    work = os.path.join(tmp_dir, "work")
    # later files arrive first: arrival order must not matter
    for f in reversed(files[2:]):
        shutil.copy(f, target)
    partial = _rows(stream(spark, live, work_dir=work, max_files=1))
    for f in files[:2]:
        shutil.copy(f, target)
    final = _rows(stream(spark, live, work_dir=work, max_files=1))
    again = _rows(stream(spark, live, work_dir=work, max_files=1))
    expected = _rows(batch(spark, d))
    assert_rows_equal(final, expected)
    assert_rows_equal(again, expected)
    assert partial != final


def test_snapshot_then_more_batches(spark, tmp_dir):
    from brisk.streaming.common import compact, current

    d = data_dir(SCALE)
    files = _split_table(spark, d, "player_cells", tmp_dir)
    live = os.path.join(tmp_dir, "live")
    target = os.path.join(live, "player_cells.parquet")
    os.makedirs(target)
    work = os.path.join(tmp_dir, "work")
    for f in files[:2]:
        shutil.copy(f, target)
    jobs.stream_cell_upsert(spark, live, work_dir=work, max_files=1)
    keys, values = ["row_key", "family", "qualifier"], ["ts", "seq", "value"]
    schema = "row_key string, family string, qualifier string, ts bigint, seq bigint, value string"
    covered = compact(spark, os.path.join(work, "table"), keys, values, schema, order=["ts", "seq"])
    assert covered is not None
    assert compact(spark, os.path.join(work, "table"), keys, values, schema, order=["ts", "seq"]) is None
    for f in files[2:]:
        shutil.copy(f, target)
    final = _rows(jobs.stream_cell_upsert(spark, live, work_dir=work, max_files=1))
    assert_rows_equal(final, _rows(cells.cell_put(spark, d)))
    snap_then_batches = current(spark, os.path.join(work, "table"), keys, values, schema, order=["ts", "seq"])
    assert_rows_equal(_rows(snap_then_batches.select(*keys, *values)), _rows(cells.cell_put(spark, d)))


def test_hourly_restart_with_late_files(spark, tmp_dir):
    from tests.conftest import duck

    d = data_dir(SCALE)
    staging = os.path.join(tmp_dir, "staging")
    # files cut by time: the later hours arrive first, the earlier ones last
    ratings = load(spark, d, "ratings")
    ratings.orderBy("ts").repartitionByRange(4, "ts").write.parquet(staging)
    files = sorted(glob.glob(os.path.join(staging, "part-*.parquet")))
    target = os.path.join(tmp_dir, "live", "ratings.parquet")
    os.makedirs(target)
    work = os.path.join(tmp_dir, "work")
    for f in files[2:]:
        shutil.copy(f, target)
    jobs.stream_hourly_rating_counts(spark, os.path.join(tmp_dir, "live"), work_dir=work, max_files=1)
    for f in files[:2]:
        shutil.copy(f, target)
    final = jobs.stream_hourly_rating_counts(spark, os.path.join(tmp_dir, "live"), work_dir=work, max_files=1)
    assert_rows_equal(_rows(final), duck(d, jobs.HOURLY_RATING_COUNTS_SQL, ["ratings"]))
