"""BM25 search against a scan of all articles."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from brisk.functions.text import punctuation_tokens
from brisk.operators import search
from brisk.plans import news
from tests.conftest import data_dir


def _scan(docs, queries, k=10):
    """Scores of every document with any term of each query."""
    counts = {d: Counter(t) for d, t in docs.items()}
    df, mean = Counter(t for c in counts.values() for t in c), sum(map(len, docs.values())) / len(docs)
    out = []
    for query, tokens in queries.items():
        scores = []
        for d, c in counts.items():
            parts = [
                math.log(1 + (len(docs) - df[t] + 0.5) / (df[t] + 0.5)) * 2.2 * c[t] / (c[t] + 0.3 + 0.9 * len(docs[d]) / mean)
                for t in set(tokens) if c[t]
            ]
            if parts:
                scores.append((-round(sum(parts), 6), d))
        out += [(query, n, d, -s) for n, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def _same(found, expected):
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert all(abs(a[3] - b[3]) < 2e-6 for a, b in zip(found, expected))


def test_small_blocks_lose_nothing(spark, tmp_dir, monkeypatch):
    """Made-up texts in blocks of five, so that most blocks are ruled out."""
    monkeypatch.setattr(search, "FIRST", 2)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)]
    docs = {f"d{i:04}": rng.choices(words, [1 / (i + 1) for i in range(60)], k=rng.randint(0, 40)) for i in range(700)}
    queries = {"one": ["w3"], "two": ["w0", "w40", "w55", "w55"], "rare": ["w59", "w58"], "none": ["x"], "empty": []}
    frame = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} string, tokens array<string>")
    search.write_index(frame(docs, "doc"), tmp_dir, block=5)
    found = sorted(map(tuple, search.search(spark, tmp_dir, frame(queries, "query")).collect()))
    _same(found, _scan(docs, queries))


def test_find_articles(spark, tmp_dir):
    d = data_dir("sf0.01")
    docs = {r["_c0"]: r["tokens"] for r in news.articles(spark, d).collect()}
    titles = spark.read.parquet(f"{d}/news.parquet").select(F.col("title").alias("query")).where("length(title) > 3").distinct().orderBy("query").limit(5)
    queries = {r["query"]: r["t"] for r in titles.select("query", punctuation_tokens("query").alias("t")).collect()}
    news.write_search_index(spark, d, tmp_dir)
    found = news.find_articles(spark, tmp_dir, titles)
    _same(sorted(map(tuple, found.drop("title").collect())), _scan(docs, queries))

    shuffled = titles.select(F.upper(F.array_join(F.reverse(F.split("query", " ")), " ")).alias("query"))
    order = lambda df: sorted((r["rank"], r["_c0"], r["score"]) for r in df.collect())
    assert order(news.find_articles(spark, tmp_dir, shuffled)) == order(found)
