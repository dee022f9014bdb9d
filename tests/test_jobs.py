import glob
import os

import pytest

from brisk import jobs
from tests.conftest import assert_rows_equal, data_dir, duck


def _read_tsv(folder):
    files = glob.glob(os.path.join(folder, "part-*"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        return [line.rstrip("\n").split("\t") for line in fh]


def test_weekday_report_file(spark, tmp_dir):
    d = data_dir("sf0.001")
    out = os.path.join(tmp_dir, "report")
    for _ in range(2):  # a second run replaces the first
        jobs.main(["weekday_delay_report", "--input", d, "--output", out], spark=spark)
    lines = _read_tsv(out)
    assert lines[0][0] == "day_of_week"
    days = [int(x[0]) for x in lines[1:]]
    assert days == sorted(days)
    assert all(x[3].endswith("%") and "." in x[3] for x in lines[1:])


def test_weekday_report_from_csv(spark, tmp_dir):
    d = data_dir("sf0.001")
    csv_dir = os.path.join(tmp_dir, "csv")
    # write the flights table as raw on-time CSV with NA for NULL
    spark.read.parquet(f"{d}/flights.parquet").write.option("nullValue", "NA").csv(csv_dir)
    out = os.path.join(tmp_dir, "report")
    jobs.main(["weekday_delay_report", "--input", d, "--flights-csv", csv_dir, "--output", out], spark=spark)
    lines = _read_tsv(out)
    totals = {int(x[0]): int(x[1]) for x in lines[1:]}
    want = dict(duck(d, "SELECT day_of_week, count(*) FROM flights GROUP BY 1", ["flights"]))
    assert totals == want


def test_monthly_lines_and_word_lines(spark, tmp_dir):
    d = data_dir("sf0.001")
    out = os.path.join(tmp_dir, "months")
    jobs.main(["monthly_cancellations", "--input", d, "--output", out], spark=spark)
    lines = sorted(spark.read.text(out).collect())
    want = duck(d, "SELECT month, count(*) FROM flights WHERE cancelled = 1 GROUP BY 1", ["flights"])
    assert sorted(r.value for r in lines) == sorted(f"({m},{c})" for m, c in want)
    words = os.path.join(tmp_dir, "words")
    jobs.main(["word_count", "--input", d, "--output", words], spark=spark)
    assert spark.read.text(words).count() > 0


def test_load_transfers_writes_table_and_quarantine(spark, tmp_dir):
    d = data_dir("odd")
    out = os.path.join(tmp_dir, "transfers")
    jobs.main(["load_transfers", "--input", d, "--output", out], spark=spark)
    table = spark.read.parquet(f"{out}/table")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert table.count() > 0 and quarantine.count() > 0
    assert "reason" in quarantine.columns


def test_cell_put_merges_into_existing_table(spark, tmp_dir):
    d = data_dir("sf0.001")
    base = os.path.join(tmp_dir, "cells")
    merged = os.path.join(tmp_dir, "merged")
    jobs.main(["cell_put", "--input", d, "--output", base], spark=spark)
    jobs.main(["cell_put", "--input", d, "--output", merged, "--table", base], spark=spark)
    a = sorted(map(tuple, spark.read.parquet(base).collect()))
    b = sorted(map(tuple, spark.read.parquet(merged).collect()))
    assert a == b


def test_writes_merge_into_bulk_loaded_cells(spark, tmp_dir):
    d = data_dir("sf0.001")
    loaded, merged = os.path.join(tmp_dir, "loaded"), os.path.join(tmp_dir, "merged")
    jobs.main(["load_player_cells", "--input", d, "--output", loaded], spark=spark)
    jobs.main(["cell_put", "--input", d, "--output", merged, "--table", loaded], spark=spark)
    # the load is the newest write of the cells that it has
    cells = {(r.row_key, r.family, r.qualifier): r.value for r in spark.read.parquet(merged).collect()}
    assert all(cells[r.row_key, r.family, r.qualifier] == r.value for r in spark.read.parquet(loaded).collect())
    assert len(cells) > spark.read.parquet(loaded).count()


@pytest.mark.parametrize(
    "job",
    ["gender_pair_transfer_report", "transfer_amount_histogram", "latest_ratings", "follow_graph_max_degree",
     "movie_recommendations", "artist_recommendations", "similar_artists", "news_clustering"],
)
def test_jobs_replace_earlier_output(spark, tmp_dir, job):
    out = os.path.join(tmp_dir, job)
    files = []
    for _ in range(2):
        jobs.main([job, "--input", data_dir("sf0.001"), "--output", out], spark=spark)
        files.append(len(glob.glob(f"{out}/**/part-*", recursive=True)))
    assert files[0] and files[1] <= 2 * files[0]


@pytest.mark.parametrize(
    "job, tables",
    [("compare_classifiers", [""]), ("wiki_cluster_then_classify", [""]), ("tune_als", ["grid", "test_error"])],
)
def test_model_jobs_give_the_same_rows_again(spark, tmp_dir, job, tables):
    out = os.path.join(tmp_dir, job)
    runs = []
    for _ in range(2):
        jobs.main([job, "--input", data_dir("sf0.001"), "--output", out], spark=spark)
        runs.append([spark.read.parquet(os.path.join(out, t)).collect() for t in tables])
    assert all(runs[0])
    for first, second in zip(*runs, strict=True):
        assert_rows_equal(first, second, rel=1e-6)


def test_wiki_extraction_job(spark, tmp_dir):
    d = data_dir("odd")
    out = os.path.join(tmp_dir, "wiki")
    jobs.main(["wiki_text_extraction", "--input", d, "--output", out], spark=spark)
    assert spark.read.text(f"{out}/text").count() > 0
    assert "skipped_revisions" in spark.read.text(f"{out}/skipped").collect()[0].value


def test_stream_job_resumes(spark, tmp_dir):
    d = data_dir("sf0.001")
    work = os.path.join(tmp_dir, "stream")
    for _ in range(2):
        jobs.main(["stream_news_word_count", "--input", d, "--output", work], spark=spark)
    from brisk.streaming.common import current

    table = current(spark, f"{work}/table", ["word"], ["count"], "word string, count bigint")
    want = duck(d, "SELECT count(*) FROM (SELECT DISTINCT unnest(regexp_split_to_array(content, '[ \t\n\r\f]+')) w FROM news) WHERE w <> ''", ["news"])[0][0]
    assert table.count() == want


def test_attrition_job_reports(spark, tmp_dir):
    d = data_dir("sf0.01")
    out = os.path.join(tmp_dir, "attrition")
    jobs.main(["attrition_tree", "--input", d, "--output", out], spark=spark)
    levels = spark.read.parquet(f"{out}/levels")
    want = duck(d, "SELECT count(DISTINCT department) + count(DISTINCT salary) FROM staff", ["staff"])[0][0]
    assert levels.where("value IS NOT NULL").count() == want
    assert "If (feature" in spark.read.text(f"{out}/rules").collect()[0].value
    assert spark.read.parquet(f"{out}/hits").count() > 0


@pytest.mark.parametrize("job", ["wiki_revision_changes", "wiki_link_targets", "attrition_hazards", "artists_heard_together"])
def test_table_jobs_replace_their_output(spark, tmp_dir, job):
    out = os.path.join(tmp_dir, "out")
    sizes = []
    for _ in range(2):
        jobs.main([job, "--input", data_dir("sf0.001"), "--output", out], spark=spark)
        sizes.append(spark.read.parquet(out).count())
    assert sizes[0] == sizes[1]
    assert "edits" in spark.read.parquet(out).columns or job != "wiki_revision_changes"
