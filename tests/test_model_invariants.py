"""Invariants of the model operators on small inputs built here."""

import random

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from brisk.operators.recommend import als, top_items
from brisk.operators.text import assign_clusters, kmeans


def test_als_recovers_planted_blocks(spark):
    rng = random.Random(3)
    rows = []
    for user in range(40):
        group = user % 2
        for item in range(20):
            if rng.random() < 0.6:
                liked = (item % 2) == group
                rows.append((user, item, 5.0 if liked else 1.0))
    ratings = spark.createDataFrame(rows, "user int, item int, rating double")
    model = als("user", "item", "rating", rank=4, max_iter=15, reg=0.05, seed=1).fit(ratings)
    users = spark.createDataFrame([(u,) for u in range(40)], "user int")
    recs = top_items(model, users, 5).collect()
    hits = sum(1 for r in recs if (r["item"] % 2) == (r["user"] % 2))
    assert hits / len(recs) > 0.95
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user"], []).append((r["rank"], r["score"]))
    for ranked in by_user.values():
        ranked.sort()
        scores = [s for _, s in ranked]
        assert scores == sorted(scores, reverse=True)


def test_implicit_als_prefers_played_block(spark):
    rows = [(u, i, 10.0) for u in range(30) for i in range(12) if (i < 6) == (u < 15)]
    plays = spark.createDataFrame(rows, "user int, item int, plays double")
    model = als("user", "item", "plays", rank=4, max_iter=10, reg=0.01, implicit=True, alpha=1.0).fit(plays)
    scored = model.transform(
        spark.createDataFrame([(u, i) for u in range(30) for i in range(12)], "user int, item int")
    ).collect()
    inside = [r.prediction for r in scored if (r["item"] < 6) == (r["user"] < 15)]
    outside = [r.prediction for r in scored if (r["item"] < 6) != (r["user"] < 15)]
    assert min(inside) > max(outside)


def test_kmeans_recovers_separated_groups(spark):
    rng = random.Random(5)
    centres = [(0.0, 0.0), (50.0, 0.0), (0.0, 50.0)]
    rows = []
    for g, (x, y) in enumerate(centres):
        for _ in range(30):
            rows.append((g, Vectors.dense([x + rng.uniform(-1, 1), y + rng.uniform(-1, 1)])))
    df = spark.createDataFrame(rows, ["group", "features"])
    model = kmeans(df, 3, seed=1)
    out = assign_clusters(df, model).groupBy("group").agg(F.collect_set("cluster").alias("c")).collect()
    clusters = [r.c for r in out]
    assert all(len(c) == 1 for c in clusters)
    assert len({c[0] for c in clusters}) == 3
    sizes = assign_clusters(df, model).groupBy("cluster").count().collect()
    assert sum(r["count"] for r in sizes) == len(rows)


def test_kmeans_with_fewer_points_than_k(spark):
    df = spark.createDataFrame([(Vectors.dense([0.0]),), (Vectors.dense([0.0]),), (Vectors.dense([9.0]),)], ["features"])
    model = kmeans(df, 5, seed=1)
    assert len(model.clusterCenters()) == 2
    single = spark.createDataFrame([(Vectors.dense([1.0]),)], ["features"])
    assert len(kmeans(single, 5).clusterCenters()) == 1
    assert kmeans(single.limit(0), 5) is None
    assert assign_clusters(single, None).collect()[0].cluster == 0


def test_exclusion_is_exact(spark):
    rng = random.Random(4)
    rows = [(u, i, float(rng.randint(1, 5))) for u in range(12) for i in range(15) if rng.random() < 0.5]
    ratings = spark.createDataFrame(rows, "user int, item int, rating double")
    model = als("user", "item", "rating", rank=3, max_iter=5, reg=0.1, seed=2).fit(ratings)
    users = spark.createDataFrame([(u,) for u in range(12)], "user int")
    full = top_items(model, users, 15).collect()
    rated = {(r[0], r[1]) for r in rows}
    got = top_items(model, users, 4, exclude=ratings.select("user", "item")).collect()
    for u in range(12):
        want = [r["item"] for r in sorted(full, key=lambda r: r["rank"]) if r["user"] == u and (u, r["item"]) not in rated][:4]
        mine = [r["item"] for r in sorted(got, key=lambda r: r["rank"]) if r["user"] == u]
        assert mine == want


def test_normalised_vectors_have_unit_length(spark):
    from brisk.operators.text import hashed_tf_idf

    docs = spark.createDataFrame([(["a", "b", "b"],), (["c"],), (["a", "c", "d"],)], "tokens array<string>")
    out = hashed_tf_idf(docs, "tokens", 64, normalize=True).collect()
    for r in out:
        norm = float(r.features.norm(2))
        assert norm == 0.0 or abs(norm - 1.0) < 1e-9
