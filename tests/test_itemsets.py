"""Frequent sets and rules against a count of every combination."""

import itertools
import random
from collections import Counter

import pytest

from brisk.operators.itemsets import association_rules, frequent_sets
from brisk.plans import plays
from brisk.sources.tables import load
from tests.conftest import data_dir


def _counted(rows, least, size=3):
    baskets = {}
    for b, i in rows:
        if b is not None and i is not None:
            baskets.setdefault(b, set()).add(i)
    sets = Counter(c for items in baskets.values() for k in range(1, size + 1) for c in itertools.combinations(sorted(items), k))
    return {c: n for c, n in sets.items() if n >= least}, baskets


def test_sets_and_rules(spark):
    """Made-up baskets, many of them equal, with repeated rows and NULLs."""
    rng = random.Random(6)
    rows = [(b, i) for b in range(60) for i in "abc"] + [(b, rng.choice("abcdefghij")) for b in range(50, 200) for _ in range(5)]
    rows += [(None, "a"), (3, None)]
    expected, baskets = _counted(rows, 12)
    sets = frequent_sets(spark.createDataFrame(rows, "b int, i string"), "b", "i", 12)
    assert {tuple(r["items"]): r["count"] for r in sets.collect()} == expected
    rules = association_rules(sets, len(baskets)).collect()
    assert len(rules) == sum(len(c) for c in expected if len(c) > 1)
    for r in rules:
        having = [items for items in baskets.values() if items.issuperset(r.given)]
        both = sum(r["item"] in items for items in having)
        among_all = sum(r["item"] in items for items in baskets.values()) / len(baskets)
        assert r["count"] == both and r.confidence == both / len(having)
        assert r.lift == pytest.approx(r.confidence / among_all)


def test_nothing_frequent(spark):
    none = frequent_sets(spark.createDataFrame([(1, "a")], "b int, i string"), "b", "i", 2)
    assert none.count() == 0 == association_rules(none, 1).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_artists_heard_together(spark, scale):
    d = data_dir(scale)
    rows = [tuple(r) for r in load(spark, d, "plays").where("artist_id IS NOT NULL").select("user_sha1", "artist_id").collect()]
    listeners = len({b for b, _ in rows} - {None})
    sets, _ = _counted(rows, max(10, -(-listeners // 50)))
    expected = {}
    for items, n in sets.items():
        for item in items if len(items) > 1 else ():
            given = tuple(i for i in items if i != item)
            if n / sets[given] >= 0.3:
                expected[given, item] = n
    found = plays.artists_heard_together(spark, d).collect()
    assert {(tuple(r.given), r.artist_id): r.listeners for r in found} == expected
