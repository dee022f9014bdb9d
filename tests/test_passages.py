"""Repeated passages against a search through all passages of small texts."""

import os
import random
from collections import defaultdict

import pytest

from brisk import jobs
from brisk.operators import passages

KIND = "doc_id long, text string, rank string"


def _search(rows, min_words, top):
    holders = defaultdict(set)
    for doc, text, _ in rows:
        words = (text or "").split()
        for a in range(len(words)):
            for b in range(a + 1, len(words) + 1):
                holders[tuple(words[a:b])].add(doc)
    longer = defaultdict(int)
    for words, docs in holders.items():
        for part in (words[1:], words[:-1]):
            longer[part] = max(longer[part], len(docs))
    found = [
        (" ".join(w), len(w), len(d), sorted(d)) for w, d in holders.items() if len(w) >= min_words and len(d) > 1 and longer[w] < len(d)
    ]
    found.sort(key=lambda r: (-r[2], -r[1], r[0].encode()))
    return [(n, *row) for n, row in enumerate(found[:top], 1)]


def _texts(seed, documents):
    """Made-up texts of few different words with shared parts, some of them edited."""
    rng = random.Random(seed)
    shared = [[rng.choice("abcdefgh\u00e9") for _ in range(rng.randint(5, 25))] for _ in range(4)]
    rows = []
    for doc in range(documents):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [rng.choice("abcdefghij") for _ in range(rng.randint(0, 6))]
            part = list(rng.choice(shared))
            if rng.random() < 0.5:
                part[rng.randrange(len(part))] = "edited"
            words += part
        rows.append((doc, rng.choice([" ", "  ", "\n", "\t "]).join(words), "x"))
    return rows


@pytest.mark.parametrize(("seed", "min_words", "top"), [(1, 4, 10), (2, 3, 10_000), (3, 5, 60)])
def test_equals_search_through_all_passages(spark, monkeypatch, seed, min_words, top):
    monkeypatch.setattr(passages, "FIRST", 1)
    monkeypatch.setattr(passages, "_SLICE", 16)
    rows = _texts(seed, 30)
    rows += [(None, rows[3][1], "x"), (100, None, "x"), (101, "", "x"), rows[5], (7, rows[8][1], "x")]
    found = passages.repeated_passages(spark.createDataFrame(rows, KIND), min_words, top)
    assert [tuple(r) for r in found.collect()] == _search([r for r in rows if r[0] is not None], min_words, top)


def test_nothing_shared(spark):
    assert passages.repeated_passages(spark.createDataFrame([], KIND)).collect() == []
    rows = [(1, "word " * 200, "x"), (2, "other " * 200, "x"), (3, "short", "x"), (4, "short", "x")]
    assert passages.repeated_passages(spark.createDataFrame(rows, KIND)).collect() == []


def test_job_replaces_earlier_output(spark, tmp_dir):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"one {text} a", "x"), (2, f"two {text} b", "x")]
    spark.createDataFrame(rows, KIND).selectExpr("doc_id", "text", "'' AS lang", "'' AS source", "0L AS n_chars").write.parquet(f"{tmp_dir}/documents.parquet")
    out = os.path.join(tmp_dir, "report")
    for _ in range(2):
        jobs.main(["repeated_passages_report", "--input", tmp_dir, "--output", out], spark=spark)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(1, text, 60, 2, [1, 2])]
