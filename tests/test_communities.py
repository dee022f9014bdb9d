"""Communities of planted groups and of the follow graph."""

import random

from brisk.operators.communities import communities, modularity
from brisk.plans import follows
from tests.conftest import data_dir


def test_planted_groups_are_recovered(spark):
    rng = random.Random(1)
    links = set()
    for a in range(120):
        for b in range(a + 1, 120):
            if rng.random() < (0.4 if a // 20 == b // 20 else 0.01):
                links.add((a, b))
    vertices = spark.range(123)  # three have no links
    found = communities(vertices, spark.createDataFrame(sorted(links), "a long, b long")).collect()
    groups = {}
    for r in found:
        groups.setdefault(r.c, set()).add(r.id)
    planted = [set(range(i, i + 20)) for i in range(0, 120, 20)] + [{120}, {121}, {122}]
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, planted))


def test_follow_communities(spark):
    """Each is connected, and modularity equals its definition."""
    d = data_dir("odd")
    found = follows.follow_communities(spark, d)
    community = dict(map(tuple, found.collect()))
    links = [tuple(r) for r in follows.follow_pairs(spark, d).where("a <> b").collect()]
    assert {v for p in follows.follow_pairs(spark, d).collect() for v in p} == set(community)
    near, inside, ends = {}, {}, {}
    for a, b in links:
        for x, y in ((a, b), (b, a)):
            ends[community[x]] = ends.get(community[x], 0) + 1
            if community[a] == community[b]:
                near.setdefault(x, set()).add(y)
        inside[community[a]] = inside.get(community[a], 0) + (community[a] == community[b])
    for name in set(community.values()):
        seen, todo = {name}, [name]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        assert seen == {v for v, c in community.items() if c == name} and name == min(seen)
    expected = {c: inside.get(c, 0) / len(links) - (ends.get(c, 0) / 2 / len(links)) ** 2 for c in set(community.values())}
    report = {r.community: r for r in follows.community_report(spark, d, found).collect()}
    assert set(report) == set(expected) and sum(r.members for r in report.values()) == len(community)
    assert all(abs(report[c].modularity - q) < 1e-12 for c, q in expected.items())
