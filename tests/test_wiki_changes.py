"""What revisions change, and links between pages."""

import random

import pytest

from brisk.functions.edits import apply_edits, shortest_edits
from brisk.plans import wiki
from brisk.sources.tables import SCHEMAS, load
from tests.conftest import assert_matches_sql, data_dir


def _common(a, b):
    """Length of the longest common subsequence, cell by cell."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = row
        row = [0]
        for j, y in enumerate(b):
            row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
    return row[-1]


def test_shortest_edits():
    rng = random.Random(3)
    for letters in ("a", "ab", "abcdefgh"):
        for _ in range(400):
            a, b = (rng.choices(letters, k=rng.randint(0, 30)) for _ in "ab")
            edits = shortest_edits(a, b)
            assert apply_edits(a, edits) == b
            assert sum(e[1] for e in edits) == len(a) - _common(a, b)


def test_long_texts_without_common_ends():
    rng = random.Random(4)
    a = [str(rng.randint(0, 3000)) for _ in range(20000)]
    b = ["x", *(w for w in a if rng.random() < 0.9), "y"]
    edits = shortest_edits(a, b)
    assert apply_edits(a, edits) == b
    assert sum(len(e[2]) for e in edits) == 2


def _pages(spark, *texts, title="T"):
    revisions = [None if t is Ellipsis else (i, None, None, f"c{i}", t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(1, title, 0, revisions), (2, "Empty", 0, []), (3, "Null", 0, None)], SCHEMAS["wiki_pages"])


def test_skipped_revisions_and_white_space(spark):
    """A NULL revision, NULL and empty texts are passed over."""
    pages = _pages(spark, "a b", None, "", "a\n\tb ", ..., "a c b b", " ")
    found = wiki.revision_changes(pages).orderBy("rev_id").collect()
    assert [(r.rev_id, r.contributor, r.words, r.added, r.removed) for r in found] == [
        (0, "c0", 2, 2, 0), (3, "c3", 2, 0, 0), (5, "c5", 4, 2, 0), (6, "c6", 0, 0, 4),
    ]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_edits_rebuild_every_revision(spark, scale):
    pages = load(spark, data_dir(scale), "wiki_pages")
    changes = {}
    for r in wiki.revision_changes(pages).collect():
        changes.setdefault((r.page_id, r.rev_id), []).append(r)
    seen = 0
    for page in pages.collect():
        words = []
        for rev in page.revisions or []:
            if rev and rev.text:
                now = [w for w in rev.text.translate(str.maketrans("\t\n\r\f", "    ")).split(" ") if w]
                assert any(apply_edits(words, r.edits) == now and r.words == len(words) + r.added - r.removed for r in changes[page.page_id, rev.rev_id])
                words, seen = now, seen + 1
    assert seen == sum(map(len, changes.values())) > 0


def test_link_forms(spark):
    text = "[[red_fox#Diet|foxes]] [[Red fox]] [[ élan ]] [[#Top]] [[a\nb]] [[[x]] [[Category:Y|]] [[T]] [[open"
    found = {tuple(r) for r in wiki.link_targets(_pages(spark, "[[Old]]", text, "")).collect()}
    assert found == {("Red fox", 1, 2, False), ("Élan", 1, 1, False), ("X", 1, 1, False), ("Category:Y", 1, 1, False), ("T", 1, 1, True)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_link_targets_match_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(wiki.wiki_link_targets(spark, d), d, wiki.WIKI_LINK_TARGETS_SQL, ["wiki_pages"])
