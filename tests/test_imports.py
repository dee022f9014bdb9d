import os

from brisk import jobs
from brisk.plans import arrivals, follows, movie_graph, transfers
from brisk.sources.files import read_csv_table
from tests.conftest import assert_matches_sql, assert_rows_equal, data_dir

DUMP = """<mediawiki xmlns="http://www.mediawiki.org/xml/export-0.10/" version="0.10" xml:lang="en">
<page><title>A &amp; B</title><ns>0</ns><id>7</id>
<revision><id>1</id><timestamp>2021-03-01T10:00:00Z</timestamp><contributor><ip>192.0.2.1</ip></contributor>
<text xml:space="preserve">  two
lines </text></revision>
<revision><id>2</id><parentid>1</parentid><timestamp>2021-03-02T10:00:00Z</timestamp>
<contributor><username>Ann</username></contributor><text /></revision></page>
<page><title>Empty</title><ns>1</ns><id>8</id></page>
</mediawiki>"""


def test_csv_text_survives_and_header_lines_go(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t.csv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('id,name\n1,"a ""b"", c\\d"\n2,"x\r\n y "\nid,name\n3,\n4,name\n5, é \n')
    rows = read_csv_table(spark, path, "id bigint, name string").collect()
    assert [tuple(r) for r in rows] == [(1, 'a "b", c\\d'), (2, "x\r\n y "), (3, None), (4, "name"), (5, " é ")]


def _write_csv(spark, name, folder):
    """The table as CSV files, each with its header line."""
    table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
    path = os.path.join(folder, name)
    table.repartition(3).write.option("header", "true").option("escape", '"').option("quoteAll", "true").option(
        "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    return f"{name}={path}"


def test_jobs_read_raw_csv(spark, tmp_dir):
    movies, credits, moved = (_write_csv(spark, n, tmp_dir) for n in ("movies", "credits", "transfers"))
    out = os.path.join(tmp_dir, "out")
    center = movie_graph.typed_graph_edges(spark, data_dir("sf0.001")).where("type = 'A'").agg({"dst": "min"}).first()[0]
    jobs.main(["movie_graph_report", "--csv", movies, credits, "--center", center, "--output", out], spark=spark)
    got = spark.read.csv(out, sep="\t", header=True).collect()
    want = movie_graph.movie_graph_report(spark, data_dir("sf0.001"), center).collect()
    assert {(r.question, r.vertex_id) for r in got} == {(r.question, r.vertex_id) for r in want} and len(want) == 4
    jobs.main(["load_transfers", "--csv", moved, "--output", out], spark=spark)
    assert_rows_equal(spark.read.parquet(f"{out}/table").collect(), transfers.load_transfers(spark, data_dir("sf0.001")).collect())


def test_statement_and_suggestions_match_sql(spark):
    for scale in ("sf0.001", "odd"):
        d = data_dir(scale)
        assert_matches_sql(transfers.account_monthly_statement(spark, d), d, transfers.ACCOUNT_MONTHLY_STATEMENT_SQL, ["transfers"])
        assert_matches_sql(follows.follow_suggestions(spark, d), d, follows.FOLLOW_SUGGESTIONS_SQL, ["follows"])


def test_influence_solves_its_equations(spark, tmp_dir):
    pairs = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "b"), ("d", "a"), ("d", "c"), ("e", "e"), ("source_id", "target_id")]
    spark.createDataFrame(pairs, "source_id string, target_id string").write.parquet(f"{tmp_dir}/follows.parquet")
    score = {r.account: r.score for r in follows.follow_influence(spark, tmp_dir).collect()}
    links = {(a, b) for a, b in pairs[:-1] if a != b}
    count = {v: sum(a == v for a, _ in links) for v in score}
    lost = sum(score[v] for v in score if not count[v])
    assert set(score) == set("abcde") and abs(sum(score.values()) - 1) < 1e-9
    for v in score:
        right = 0.15 / 5 + 0.85 * (sum(score[a] / count[a] for a, b in links if b == v) + lost / 5)
        assert abs(score[v] - right) < 2e-4 * score[v]


def test_predicted_arrivals_beat_the_departure_delay(spark):
    d = data_dir("sf0.01")
    found = arrivals.arrival_delay_prediction(spark, d).collect()
    square = lambda c: sum(r.flights * r[c] ** 2 for r in found)
    assert len(found) == 12 and square("model_rmse") < square("naive_rmse")
    untrained = arrivals.arrival_delay_prediction(spark, d, test_from="2020-01-01").collect()
    assert len(untrained) == 24 and all(r.model_rmse is None for r in untrained)
