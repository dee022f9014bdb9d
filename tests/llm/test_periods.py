"""Periodic runs against a search that compares every word with every other."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brisk.llm import periods


def brute_runs(words, copies=4, shortest=6):
    found = set()
    for q in range(1, len(words) // copies + 1):
        start = 0
        while start + q < len(words):
            stop = start
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            stretch = words[start : stop + q]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, q))
            if len(stretch) >= max(shortest, copies * q) and not smaller:
                found.add((start, q, len(stretch)))
            start = stop + 1
    return sorted(found)


def texts(count, seed):
    """Made-up texts of few different words, with planted periods."""
    rng = random.Random(seed)
    for _ in range(count):
        words = [rng.choice("abcdefg"[: rng.randint(1, 7)]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            unit = [rng.choice("abc") for _ in range(rng.randint(1, 30))]
            long = (unit * 9)[: int(len(unit) * rng.uniform(2, 8))]
            at = rng.randint(0, len(words))
            words[at:at] = long
        yield words


@pytest.mark.parametrize("width", [8, 64, 1 << 18])
def test_pieces_cover_runs(spark, width):
    """With tiles far smaller than the texts, stitching finds the same runs."""
    rows, expected = [], []
    for i, words in enumerate(texts(150, 7)):
        codes = np.array([ord(w) for w in words], np.int64)
        for found in periods.pieces(codes, 4, 6, len(codes), width):
            rows += [(i, 0, *map(int, r)) for r in found]
        expected += [(i, *r) for r in brute_runs(words)]
    frame = spark.createDataFrame(rows, "id long, text_hash long, period long, start long, stop long")
    found = periods.stitch(frame, 4, 6).select("id", "start", "period", "length").collect()
    assert sorted(map(tuple, found)) == expected


def test_report_equals_brute_force(spark):
    rows = [(i, " \n".join(words)) for i, words in enumerate(texts(300, 3))]
    rows += [(900, None), (901, ""), (902, " \t "), (903, "ha " * 5000), (904, "x\x1cy é é " * 6), (905, "no runs here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in periods.run_report(docs).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        words = (text or "").encode().split()
        runs = brute_runs(words) if i != 903 else [(0, 1, 5000)]
        drop = {w for start, q, length in runs for w in range(start + q, start + length)}
        kept = b" ".join(w for at, w in enumerate(words) if at not in drop)
        lines = "".join(f"{start},{length},{q}\n" for start, q, length in runs)
        best = max(runs, key=lambda r: (r[2], -r[0], -r[1]), default=(None, None, None))
        r = found[i]
        assert (r.n_runs, r.start, r.period, r.length) == (len(runs), *best), text
        assert r.exponent_milli == (best[2] * 1000 // best[1] if runs else None)
        assert r.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeated_rows_null_ids_and_clashing_names(spark):
    kind = "doc_id long, text string, runs string, period int, data string"
    rows = [(1, "a b " * 4, "r", 1, None)] * 2 + [(None, "a b " * 4, None, 2, "d"), (None, None, None, 3, "d")]
    docs = spark.createDataFrame(rows, kind)
    out = periods.periodic_runs(docs).select("row.*", F.size("runs").alias("n"), "collapsed").collect()
    assert sorted((r.period, r.n, r.collapsed) for r in out) == [(1, 1, "a b"), (1, 1, "a b"), (2, 1, "a b"), (3, 0, "")]
    assert periods.run_report(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periods.periodic_runs(docs, copies=3)
