"""Hard negatives against a search over all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brisk.llm import negatives


def brute(rows, every=3):
    out, seen = [], [(i, r) for i, r in enumerate(rows) if r[1] is not None and r[1] and None not in r[1] and r[2] is not None]
    for i, (a, v, label) in seen:
        if a is None or a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), b, j, other) for j, (b, w, other) in seen if len(w) == len(v))
        mates = [s for s in scored if s[3] == label and s[2] != i][:5]
        for score, b, *_ in mates:
            fits = [s for s in scored if s[3] != label and -50 * score <= -100 * s[0] <= -95 * score][:3]
            out += [(a, b, n, s[1], -score, -s[0]) for n, s in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("size,width,most", [(60, 2, 3), (400, 5, 40), (300, 3, 1 << 24)])
def test_equals_all_pairs(spark, monkeypatch, size, width, most):
    rng = np.random.default_rng(size)
    monkeypatch.setattr(negatives, "TOGETHER", 7)
    rows = [(i, rng.integers(-most, most + 1, width).tolist(), int(rng.integers(0, 3)) or None if i % 9 == 0 else i % 2) for i in range(size)]
    rows += [(size + i, rows[1][1], i % 2) for i in range(40)]  # a group of copies
    rows += [(900, None, 1), (901, [], 1), (902, [None] * width, 1), (903, [1] * (width + 1), 1), (906, [2] * (width + 1), 1), (909, [1] * (width + 1), 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>, label int").repartition(4)
    found = negatives.hard_negatives(df, F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, found.collect())) == brute(rows)


def test_small_blocks_and_early_stop(spark):
    """One strong direction lets anchors stop before they have met all rows."""
    rng = np.random.default_rng(4)
    points = rng.integers(-5, 6, (3000, 4))
    points[:20, 0] += 500
    anchors = np.array([[100, 1, 0, -1], [-3, 2, 2, 1]])
    low, high = np.array([[0, 10], [5, 5]]), np.array([[10**9, 60000], [20, 4]])
    met = []
    barred = lambda a, p: met.append(len(a) * len(p)) or np.zeros((len(a), len(p)), bool)
    found = negatives.windowed_best(points, anchors, barred, low, high, 3)
    expected = []
    for a in range(2):
        scores = points @ anchors[a]
        for w in range(2):
            fits = sorted((-s, p) for p, s in enumerate(scores.tolist()) if low[a, w] <= s <= high[a, w])[:3]
            expected += [(a, w, p, -s) for s, p in fits]
    assert [tuple(r) for r in found.tolist()] == expected
    assert sum(met) < 2 * len(points)


def test_empty_table_and_too_large_components(spark):
    kind = "vec_id long, embedding array<long>, label string"
    assert negatives.hard_negatives(spark.createDataFrame([], kind), F.lit(True)).count() == 0
    with pytest.raises(ValueError):
        negatives.inner_products(np.array([[2**40]]), np.array([[2**20]]))
    assert negatives.inner_products(np.array([[2**27 + 1]]), np.array([[2**27 + 1]])) == (2**27 + 1) ** 2
