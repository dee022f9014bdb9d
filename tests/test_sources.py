import os

from pyspark.sql import functions as F

from brisk.functions.text import extract_field
from brisk.operators.aggregate import lookup
from brisk.sources.files import drop_header_rows, drop_missing, read_csv, read_delimited, read_lines, sql_view


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_csv_all_strings_and_quotes(spark, tmp_dir):
    path = os.path.join(tmp_dir, "movies.csv")
    # made-up rows for the test: a quoted title with a comma and a doubled quote
    _write(path, 'id,title\n1,"Heat, The (1995)"\n2,"A ""B"" C (2001)"\n')
    df = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "string"]
    assert [r.title for r in df.orderBy("id").collect()] == ["Heat, The (1995)", 'A "B" C (2001)']


def test_read_csv_checks_header_names(spark, tmp_dir):
    path = os.path.join(tmp_dir, "players.csv")
    _write(path, "account_id,total_wins,total_matches\n1,14,24\n")
    df = read_csv(spark, path, schema="account_id bigint, total_matches int, total_wins int")
    try:
        df.collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_read_delimited_na_and_lines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "flights.csv")
    _write(path, "2021,1,NA\n2021,2,7\n")
    df = read_delimited(spark, path, "year int, month int, arr_delay int", null_value="NA")
    assert [tuple(r) for r in df.orderBy("month").collect()] == [(2021, 1, None), (2021, 2, 7)]
    assert read_lines(spark, path).count() == 2
    assert drop_missing(df, ["arr_delay"]).count() == 1


def test_drop_missing_sentinel_and_headers(spark):
    df = spark.createDataFrame([("a", "NA"), ("b", "1"), ("c", None), ("index", "x")], "k string, v string")
    assert [r.k for r in drop_missing(df, ["v"], "NA").collect()] == ["b", "index"]
    assert [r.k for r in drop_header_rows(df, ["k"], "index").collect()] == ["a", "b", "c"]


def test_extract_fields(spark):
    df = spark.createDataFrame([("a,b,12",), ("x,y",), ("p,q,zz",)], "line string")
    out = df.select(
        extract_field("line", ",", 0).alias("first"),
        extract_field("line", ",", 2, "int").alias("third"),
        extract_field("line", ",", -1).alias("last"),
    ).collect()
    assert [tuple(r) for r in out] == [("a", 12, "12"), ("x", None, "y"), ("p", None, "zz")]


def test_sql_view_and_lookup(spark):
    ratings = spark.createDataFrame([(1, 10), (2, 11), (3, 99)], "user_id long, movie_id long")
    movies = spark.createDataFrame([(10, "Ten"), (11, "Eleven")], "movie_id long, title string")
    got = sorted(tuple(r) for r in lookup(ratings, movies, "movie_id", ["title"]).collect())
    assert got == [(10, 1, "Ten"), (11, 2, "Eleven"), (99, 3, None)]
    out = sql_view(ratings, "r_view", "SELECT count(*) AS n FROM r_view WHERE movie_id > :m", m=10)
    assert out.collect()[0].n == 2


def test_hashed_counts_equal_unhashed(spark):
    from pyspark.ml.feature import HashingTF

    from brisk.operators.text import term_frequency

    docs = spark.createDataFrame([("d1", ["a", "b", "a"]), ("d2", ["c"])], "doc string, tokens array<string>")
    hashing = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 18)
    vectors = {r.doc: r.tf for r in hashing.transform(docs).collect()}
    for r in term_frequency(docs, "doc", "tokens").collect():
        assert vectors[r.doc][hashing.indexOf(r.term)] == r.tf
