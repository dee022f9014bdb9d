import math

import pytest
from pyspark.sql import functions as F

from brisk.functions.text import punctuation_tokens, space_tokens, whitespace_words
from brisk.operators.text import document_terms, kmeans, term_frequency, tf_idf
from brisk.plans import news, wiki
from brisk.sources.tables import load
from tests.conftest import assert_matches_sql, assert_rows_equal, data_dir, duck

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_word_count_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(news.word_count(spark, d), d, news.WORD_COUNT_SQL, ["news"])


@pytest.mark.parametrize("scale", SCALES)
def test_wiki_extraction_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(wiki.wiki_text_extraction(spark, d), d, wiki.WIKI_TEXT_EXTRACTION_SQL, ["wiki_pages"])


def test_token_rules(spark):
    text = " A  b-c\nd e "
    df = spark.createDataFrame([(text,), ("   ",), ("",)], "t string")
    rows = df.select(space_tokens("t").alias("s"), punctuation_tokens("t").alias("p")).collect()
    assert rows[0].s == ["", "a", "", "b-c", "d", "e"]
    assert rows[0].p == ["a", "b", "c\nd", "e"]
    assert rows[1].s == [] and rows[2].s == [""]
    assert rows[1].p == [] and rows[2].p == []


def test_words_keep_case_and_punctuation(spark):
    df = spark.createDataFrame([("ROMEO Romeo Romeo, Romeo.\tRomeo\x0bX",)], "t string")
    words = df.select(F.explode(whitespace_words("t"))).collect()
    assert [w[0] for w in words] == ["ROMEO", "Romeo", "Romeo,", "Romeo.", "Romeo\x0bX"]


def test_cleaning_rule(spark):
    df = spark.createDataFrame([("café [[A]]",)], "t string")
    from brisk.functions.text import clean_text

    assert df.select(clean_text("t")).collect()[0][0] == "caf A "


def test_idf_of_a_rare_term(spark):
    rows = [("d1", ["x", "y"]), ("d2", ["y"]), ("d3", ["y"]), ("d4", ["y"]), ("d5", ["y"])]
    df = spark.createDataFrame(rows, "doc string, tokens array<string>")
    out = {r.term: r.tf_idf for r in tf_idf(term_frequency(df, "doc", "tokens"), "doc", 5).collect()}
    assert out["x"] == pytest.approx(math.log(3))
    assert out["y"] == pytest.approx(0.0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_news_tokens_tf_and_tf_idf(spark, scale):
    import re

    d = data_dir(scale)
    rows = duck(d, "SELECT _c0, content FROM news WHERE content IS NOT NULL", ["news"])
    splitter = re.compile(r"""[~!@#$^%&*()_+={}\[\]|;:"'<,>.?`/\\ -]""")
    expected_tokens = [(c0, tuple(t for t in splitter.split(text.lower()) if t)) for c0, text in rows]
    got = [(r._c0, tuple(r.tokens)) for r in news.news_tokens(spark, d).collect()]
    assert sorted(got) == sorted(expected_tokens)
    per_article = dict(expected_tokens)
    tf = {}
    for c0, toks in per_article.items():
        for t in toks:
            tf[(c0, t)] = tf.get((c0, t), 0) + 1
    got_tf = {(r._c0, r.term): r.tf for r in news.news_term_frequency(spark, d).collect()}
    assert got_tf == tf
    n = len(per_article)
    dfreq = {}
    for c0, t in tf:
        dfreq[t] = dfreq.get(t, 0) + 1
    got_idf = {(r._c0, r.term): r.tf_idf for r in news.news_tf_idf(spark, d).collect()}
    for key, count in tf.items():
        assert got_idf[key] == pytest.approx(count * math.log((n + 1) / (dfreq[key[1]] + 1)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_wiki_tokens(spark, scale):
    d = data_dir(scale)
    out = wiki.wiki_tokens(spark, d).collect()
    ext = {(r.page_id, r.rev_id): r.content for r in wiki.wiki_text_extraction(spark, d).collect()}
    assert len(out) == len(ext)
    for r in out:
        expected = ext[(r.page_id, r.rev_id)].lower().split(" ")
        while expected and expected[-1] == "":
            expected.pop()
        assert r.tokens == expected


def test_skipped_revisions(spark):
    d = data_dir("odd")
    got = wiki.skipped_revisions(load(spark, d, "wiki_pages")).collect()[0][0]
    want = duck(
        d, "SELECT count(*) FROM (SELECT unnest(revisions) r FROM wiki_pages) WHERE r.text IS NULL OR r.text = ''",
        ["wiki_pages"],
    )[0][0]
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_news_clustering_laws(spark, scale):
    d = data_dir(scale)
    rows = news.news_clustering(spark, d).collect()
    docs = duck(d, "SELECT count(*) FROM news WHERE content IS NOT NULL", ["news"])[0][0]
    assert len(rows) <= 20 and all(0 <= r.cluster < 20 for r in rows)
    total = sum(r.articles for r in rows)
    assert abs(total / docs - 0.9) <= 3 * math.sqrt(0.09 / docs) + 1 / docs
    cost = news.news_cluster_cost(spark, d).collect()[0]
    assert cost.documents == total and cost.cost >= 0


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_cluster_then_classify_laws(spark, scale):
    rows = wiki.wiki_cluster_then_classify(spark, data_dir(scale), fraction=1.0).collect()
    assert all(r.total > 0 for r in rows)
    assert {r.model for r in rows} == {"tree", "forest"}
    assert len({r.total for r in rows}) == 1
    assert all(0 <= r.errors <= r.total for r in rows)


@pytest.mark.parametrize("scale", SCALES)
def test_skipped_revisions_match_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(wiki.wiki_skipped_revisions(spark, d), d, wiki.WIKI_SKIPPED_REVISIONS_SQL, ["wiki_pages"])


def test_terms_are_counted_inside_their_document(spark):
    """Equal to counting over all rows, without a shuffle or a table of all terms."""
    rows = [("1", ["b", "a", "b", "B"]), ("2", []), ("3", None), ("4", [None]), (None, ["é", "é", "z"])]
    docs = spark.createDataFrame(rows, "doc string, tokens array<string>")
    found = document_terms(docs, "doc", "tokens")
    assert sorted(map(str, found.collect())) == sorted(map(str, term_frequency(docs, "doc", "tokens").collect()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_articles_count_their_terms_without_another_aggregate(spark):
    plan = news.news_term_frequency(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 1  # the one that drops copies of articles


def test_clustering_caches_vectors_alone(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(news, "kmeans", lambda df, k, seed: seen.append(df.columns))
    news.clustered_news(spark, data_dir("sf0.001"))
    assert seen == [["features"]]


def test_clustering_deals_vectors_over_tasks_by_their_number(spark, monkeypatch):
    """However few files hold the articles, no task reads the vectors of many."""
    d = data_dir("sf0.001")
    plain = news.clustered_news(spark, d, k=2)[0]
    parts = []
    monkeypatch.setattr(news, "ARTICLES_PER_TASK", 10)
    monkeypatch.setattr(news, "kmeans", lambda df, *args: parts.append(df.rdd.getNumPartitions()) or kmeans(df, *args))
    sizes = news.clustered_news(spark, d, k=2)[0]
    assert sum(sizes) == sum(plain)
    assert parts[0] >= sum(sizes) / 10 > 1
