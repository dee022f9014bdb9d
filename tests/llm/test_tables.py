"""Vector, archive and pipeline operators on small tables."""

import hashlib
import os

import numpy as np

import corpus_pipeline
from brisk.llm import topk, vectors, warc
from tests.conftest import data_dir


def _vectors(spark, folder):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(240):
        base = rows[-1][1] if i % 3 else None
        vector = rng.normal(size=8) if base is None else np.array(base) + rng.normal(size=8) * 0.05
        rows.append((i * 5, [float(x) for x in vector], i // 3 % 2))
    rows += [rows[0], (3, None, 0), (4, [0.0] * 8, 0), (6, [float("nan")] * 8, 0), (7, rows[0][1], None), (8, [None] * 8, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{folder}/embeddings.parquet")
    return rows


def test_vector_groups(spark, tmp_dir):
    rows = _vectors(spark, tmp_dir)
    fine = lambda v: v is not None and None not in v and np.isfinite(v).all() and any(v)
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    linked = [
        [j for j, b in enumerate(rows) if i != j and fine(a[1]) and fine(b[1]) and a[2] is not None and a[2] == b[2] and cosine(a[1], b[1]) >= 0.98]
        for i, a in enumerate(rows)
    ]
    least = [r[0] for r in rows]
    for _ in rows:
        least = [min([own, *(least[j] for j in near)]) for own, near in zip(least, linked, strict=True)]
    expected = sorted((r[0], len(near), low, r[0] == low) for r, near, low in zip(rows, linked, least, strict=True))
    assert sorted(map(tuple, vectors.embedding_groups(spark, tmp_dir).collect())) == expected
    assert sum(map(len, linked)) > 50


def test_best_scores(spark, tmp_dir):
    rows = _vectors(spark, tmp_dir)
    usable = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()]
    expected = []
    for at, (i, query) in enumerate(usable):
        if i % 20 == 0:
            scores = sorted((-int(query @ v), j) for other, (j, v) in enumerate(usable) if other != at)[:20]
            expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores, 1)]
    assert sorted(map(tuple, topk.embedding_neighbours(spark, tmp_dir).collect())) == sorted(expected)


def test_archives_round_trip(spark, tmp_dir):
    big = "é" * (warc.CHUNK + 5)
    pages = [(5, "u", "x" * 200), (3, "v", "x" * 200), (3, "v", "x" * 200), (9, None, "y"), (10, "a\r\nb", "y"), (None, "n", None), (12, "w", big)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_dir}/pages.parquet")
    got = warc.page_archives(spark, tmp_dir).collect()
    count = lambda html: (len((html or "").encode()), hashlib.sha256((html or "").encode()).hexdigest())
    assert sorted((r.payload_bytes, r.payload_digest) for r in got) == sorted(count(h) for _, _, h in pages)
    kinds = sorted((r.page_id, r.record_type, r.refers_to) for r in got if r.payload_bytes == 200)
    assert kinds == [(3, "response", None), (3, "revisit", 3), (5, "revisit", 3)]
    assert all(r.record_type == "response" for r in got if r.payload_bytes != 200)


def test_pipeline_on_odd_rows_and_on_none(spark, tmp_dir):
    packed = corpus_pipeline.run(spark, data_dir("odd"))
    assert packed.count() > 500
    for table in ("documents", "labels"):
        spark.read.parquet(f"{data_dir('odd')}/{table}.parquet").limit(0).write.parquet(os.path.join(tmp_dir, f"{table}.parquet"))
    assert corpus_pipeline.run(spark, tmp_dir).count() == 0
