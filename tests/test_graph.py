import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from brisk.operators import graph, searches
from brisk.plans import follows, movie_graph
from brisk.session import cut_lineage
from tests import brute_graph as brute
from tests.conftest import assert_matches_sql, data_dir, duck

SCALES = ["sf0.001", "sf0.01", "odd"]


def _frames(spark, pairs, extra_vertices=()):
    df = spark.createDataFrame(pairs, "a string, b string")
    und = graph.undirected_pairs(df, "a", "b")
    ids = {x for p in pairs for x in p} | set(extra_vertices)
    vertices = spark.createDataFrame([(v,) for v in sorted(ids)], "id string")
    return und, vertices, graph.adjacency(und)


def _scores(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_degrees_with_loops_and_isolated(spark):
    und, vertices, _ = _frames(spark, [("a", "b"), ("b", "a"), ("a", "a")], ["c"])
    got = {r.id: r.degree for r in graph.degrees(und, vertices).collect()}
    assert got == {"a": 3, "b": 1, "c": 0}


@pytest.mark.parametrize(
    "pairs,close,between",
    [
        ([("a", "b"), ("b", "c"), ("c", "d")], [0.5, 0.75, 0.75, 0.5], [0, 2 / 3, 2 / 3, 0]),
        ([("a", "b"), ("b", "c"), ("c", "d"), ("d", "a")], [0.75] * 4, [1 / 6] * 4),
    ],
)
def test_path_and_square(spark, pairs, close, between):
    _, vertices, adj = _frames(spark, pairs)
    c = _scores(graph.closeness(vertices, adj), "closeness")
    b = _scores(graph.betweenness(vertices, adj), "betweenness")
    assert [c[v] for v in "abcd"] == pytest.approx(close)
    assert [b[v] for v in "abcd"] == pytest.approx(between)


def test_isolated_vertex_closeness(spark):
    _, vertices, adj = _frames(spark, [("a", "b")], ["c"])
    c = _scores(graph.closeness(vertices, adj), "closeness")
    assert c == pytest.approx({"a": 0.5, "b": 0.5, "c": 0.0})


def test_closeness_of_more_sources_than_one_row_holds(spark):
    """A hub with 1,100 leaves, in one batch and in several."""
    n = 1101
    vertices = spark.range(n).select(F.col("id").cast("int").alias("id"))
    adj = graph.adjacency(vertices.where("id > 0").select(F.lit(0).alias("a"), F.col("id").alias("b")))
    for states in (graph.MAX_STATES, 1000):
        got = {(r.r, r.s): r.n for r in graph.reach_counts(vertices, adj, n, states).groupBy("r", "s").agg(F.count("*").alias("n")).collect()}
        assert got == {(n, n - 1): 1, (n, 1 + 2 * (n - 2)): n - 1}


def test_ego_of_triangle(spark):
    und, vertices, adj = _frames(spark, [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")])
    members = graph.ego(vertices, adj, "a", 1)
    assert {r.id: r.hops for r in members.collect()} == {"a": 0, "b": 1, "c": 1}
    inner = graph.induced_pairs(und, members)
    assert sorted(map(tuple, inner.collect())) == [("a", "b"), ("a", "c"), ("b", "c")]
    assert graph.ego(vertices, adj, "zz", 3).count() == 0


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    names = [f"v{i}" for i in range(14)]
    pairs = [tuple(rng.sample(names, 2)) for _ in range(22)] + [("v0", "v0")]
    _, vertices, adj = _frames(spark, pairs)
    ref = brute.build(pairs)
    c = _scores(graph.closeness(vertices, adj), "closeness")
    b = _scores(graph.betweenness(vertices, adj), "betweenness")
    for v, want in brute.closeness(ref).items():
        assert c[v] == pytest.approx(want)
    for v, want in brute.betweenness(ref).items():
        assert b[v] == pytest.approx(want, abs=1e-12)
    # batching the sources does not change the result
    b2 = _scores(graph.betweenness(vertices, adj, max_states=40), "betweenness")
    assert b2 == pytest.approx(b)
    pivots = spark.createDataFrame([("v1",), ("v2",), ("v3",)], "id string")
    sampled = _scores(graph.betweenness(vertices, adj, pivots=pivots), "betweenness")
    for v, want in brute.betweenness(ref, ["v1", "v2", "v3"]).items():
        assert sampled[v] == pytest.approx(want, abs=1e-12)


def test_sources_share_the_rows_of_a_traversal(spark):
    """One row per vertex and level serves a whole group of sources."""
    ids = spark.range(graph.WIDTH).select(F.col("id").cast("int").alias("vertex"), F.col("id").cast("int").alias("n"))
    pairs = spark.createDataFrame([(a, b) for a in range(graph.WIDTH) for b in range(a)], "a int, b int")
    levels = graph.path_counts(ids, graph.neighbour_lists(graph.adjacency(pairs)), 1)
    assert [level.count() for level in levels] == [graph.WIDTH] * 2


def test_searches_inside_tasks_match_shuffled_ones(spark):
    """A hub, a chain behind it, a part of its own and a loop; broadcast
    neighbour lists and shuffled ones give the same scores."""
    pairs = [("hub", f"v{i}") for i in range(12)] + [("v0", "v1"), ("v1", "x"), ("x", "y"), ("p", "q"), ("z", "z")]
    _, vertices, adj = _frames(spark, pairs)
    ref = brute.build(pairs)
    for limit in (0, graph.BROADCAST_NEIGHBOURS):
        close = _scores(graph.closeness(vertices, adj, broadcast_limit=limit), "closeness")
        between = _scores(graph.betweenness(vertices, adj, broadcast_limit=limit), "betweenness")
        assert close == pytest.approx(brute.closeness(ref))
        assert between == pytest.approx(brute.betweenness(ref), abs=1e-12)


def test_search_of_hubs_and_several_rounds_of_sources(monkeypatch):
    rng = random.Random(5)
    pairs = [(0, i) for i in range(1, 90)] + [tuple(rng.sample(range(90), 2)) for _ in range(60)] + [(89, 90), (90, 91)]
    ref = brute.build(pairs)
    n = len(ref)
    links = searches.Links(np.arange(n), np.array([len(ref[v]) for v in range(n)]), np.array([w for v in range(n) for w in ref[v]]))
    for name, value in {"CHUNK": 16, "HUB": 20, "PATH_COLUMNS": 7, "REACH_WORDS": 1}.items():
        monkeypatch.setattr(searches, name, value)
    found = searches.reached(links, n, np.arange(n))
    depends = searches.dependencies(links, n, np.arange(n))["d"]
    assert (found["r"] == n - 1).all()
    close, between = brute.closeness(ref), brute.betweenness(ref)
    assert [(n - 1) / s for s in found["s"]] == pytest.approx([close[v] for v in range(n)])
    assert list(depends / ((n - 1) * (n - 2))) == pytest.approx([between[v] for v in range(n)])


def _links(pairs):
    ref = brute.build(pairs)
    names = sorted(ref)
    return ref, searches.Links(np.array(names), np.array([len(ref[v]) for v in names]), np.array([w for v in names for w in ref[v]]))


def test_search_asks_few_neighbours_once_most_sources_have_arrived(monkeypatch):
    """Accounts near a hub have nearly every source after three steps, so the
    later steps must not go through all links again."""
    rng = random.Random(3)
    pairs = [(0, i) for i in range(1, 200)] + [tuple(rng.sample(range(600), 2)) for _ in range(6000)]
    ref, links = _links(pairs)
    n, asked, rows_of = len(ref), [], searches.rows_of
    monkeypatch.setattr(searches, "rows_of", lambda state, vertices, out: asked.append(len(vertices)) or rows_of(state, vertices, out))
    found = searches.reached(links, n, np.arange(n))
    close = brute.closeness(ref)
    assert [(n - 1) / s for s in found["s"]] == pytest.approx([close[v] for v in range(n)])
    assert 0 < sum(asked) < len(links.to) / 2


def test_search_of_separate_parts_and_a_chain(monkeypatch):
    """Parts of several sizes share rows of sources; a chain takes many steps."""
    monkeypatch.setattr(searches, "REACH_WORDS", 1)
    pairs = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 90)] + [(90, 91), (92, 93), (93, 94), (94, 92)]
    pairs += [(i, i + 1) for i in range(41, 49)]
    ref, links = _links(pairs)
    assert 49 in ref and len(ref) == 95
    sources = np.arange(0, 95, 2)
    found = searches.reached(links, 95, sources)
    r, s = np.zeros(95, int), np.zeros(95, int)
    for source in sources:
        distance, queue = {source: 0}, [source]
        for v in queue:
            for w in ref[v]:
                if w not in distance:
                    distance[w] = distance[v] + 1
                    queue.append(w)
        for v, d in distance.items():
            r[v] += d > 0
            s[v] += d
    assert list(found["r"]) == list(r) and list(found["s"]) == list(s)


def test_page_rank_repeats_without_the_original_ids(spark, monkeypatch):
    """Long ids would be shuffled with every link each time."""
    pairs = spark.createDataFrame([("a", "b"), ("b", "c")], "a string, b string")
    written = []
    monkeypatch.setattr(graph, "cut_lineage", lambda df: written.append(df.columns if "string" in dict(df.dtypes).values() else None) or cut_lineage(df))
    assert sum(_scores(graph.page_rank(graph.endpoints(pairs), pairs), "score").values()) == pytest.approx(1)
    assert [columns for columns in written if columns] == [["id", "vid"]]


def test_running_peak_across_chunks(spark):
    rows = [("x", 1, 100), ("x", 2, -90), ("y", 5, 50), ("z", 3, -5), ("z", 9, -1), ("w", 1, 1), ("w", 7, 3), ("w", 12, -10)]
    df = spark.createDataFrame(rows, "g string, o long, v long")
    for width in (1, 4, 4096):
        got = {r.g: r.peak for r in graph.running_peak(df, "g", "o", "v", chunk_width=width).collect()}
        assert got == {"x": 100, "y": 50, "z": -5, "w": 4}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "query,sql",
    [
        (follows.follow_degrees, follows.FOLLOW_DEGREES_SQL),
        (follows.follow_graph_max_degree, follows.FOLLOW_GRAPH_MAX_DEGREE_SQL),
    ],
)
def test_follow_queries_match_sql(spark, scale, query, sql):
    d = data_dir(scale)
    assert_matches_sql(query(spark, d), d, sql, ["follows"])


def _follow_adj(d):
    rows = duck(
        d, "SELECT source_id, target_id FROM follows WHERE source_id <> 'source_id' AND target_id <> 'source_id'",
        ["follows"],
    )
    return brute.build(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_follow_centralities_match_brute_force(spark, scale):
    d = data_dir(scale)
    ref = _follow_adj(d)
    c = {r.vertex_id: r.closeness for r in follows.follow_closeness(spark, d).collect()}
    assert set(c) == set(ref)
    for v, want in brute.closeness(ref).items():
        assert c[v] == pytest.approx(want)
    b = {r.vertex_id: r.betweenness for r in follows.follow_betweenness(spark, d).collect()}
    for v, want in brute.betweenness(ref).items():
        assert b[v] == pytest.approx(want, abs=1e-12)


def test_sampled_betweenness_is_close(spark):
    d = data_dir("sf0.001")
    exact = {r.vertex_id: r.betweenness for r in follows.follow_betweenness(spark, d).collect()}
    est = {r.vertex_id: r.betweenness for r in follows.follow_betweenness_sampled(spark, d, pivots=len(exact) // 2).collect()}
    assert set(est) == set(exact)
    # with half of the accounts as pivots the scores are off by under 30% in all
    assert sum(abs(est[v] - exact[v]) for v in exact) < 0.3 * sum(exact.values())


def test_sampled_betweenness_of_a_small_graph_is_exact(spark):
    """A graph smaller than the number of pivots uses every vertex."""
    pairs = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d")], "a string, b string")
    vertices, adj = graph.endpoints(pairs), graph.adjacency(pairs)
    got = {r.id: r.betweenness for r in graph.betweenness(vertices, adj, graph.seeded_pivots(vertices, 256, 1)).collect()}
    assert got == pytest.approx({"a": 0, "b": 2 / 3, "c": 2 / 3, "d": 0})


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize(
    "query,sql",
    [
        (movie_graph.typed_graph_vertices, movie_graph.TYPED_GRAPH_VERTICES_SQL),
        (movie_graph.typed_graph_edges, movie_graph.TYPED_GRAPH_EDGES_SQL),
        (movie_graph.movie_graph_degrees, movie_graph.MOVIE_GRAPH_DEGREES_SQL),
        (movie_graph.max_degree_by_type, movie_graph.MAX_DEGREE_BY_TYPE_SQL),
        (movie_graph.actor_total_profit, movie_graph.ACTOR_TOTAL_PROFIT_SQL),
        (movie_graph.actor_peak_profit, movie_graph.ACTOR_PEAK_PROFIT_SQL),
    ],
)
def test_movie_graph_queries_match_sql(spark, scale, query, sql):
    d = data_dir(scale)
    assert_matches_sql(query(spark, d), d, sql, ["movies", "credits"])


def _movie_adj(d):
    rows = duck(d, "SELECT src, dst FROM (" + movie_graph.TYPED_GRAPH_EDGES_SQL + ")", ["movies", "credits"])
    vertices = duck(d, "SELECT vertex_id, type FROM (" + movie_graph.TYPED_GRAPH_VERTICES_SQL + ")", ["movies", "credits"])
    adj = brute.build(rows)
    for v, _ in vertices:
        adj.setdefault(v, set())
    return adj, dict(vertices)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_ego_measures_match_brute_force(spark, scale):
    d = data_dir(scale)
    adj, types = _movie_adj(d)
    members = brute.ego(adj, "A85", 3)
    got = {r.vertex_id: r.hops for r in movie_graph.ego_network(spark, d).collect()}
    assert got == members
    sub = {v: {w for w in adj[v] if w in members} for v in members}
    edges = {tuple(r) for r in movie_graph.ego_network_edges(spark, d).collect()}
    assert len(edges) == sum(len(s) for s in sub.values()) // 2
    close = {r.vertex_id: r.closeness for r in movie_graph.ego_closeness(spark, d).collect()}
    between = {r.vertex_id: r.betweenness for r in movie_graph.ego_betweenness(spark, d).collect()}
    want_c, want_b = brute.closeness(sub), brute.betweenness(sub)
    assert close == pytest.approx(want_c)
    assert between == pytest.approx(want_b, abs=1e-12)
    central = {r.measure: r for r in movie_graph.most_central_directors(spark, d).collect()}
    for measure, scores in (("closeness", want_c), ("betweenness", want_b)):
        ds = [(-s, v) for v, s in scores.items() if types.get(v) == "D"]
        if not ds:
            assert measure not in central
            continue
        neg, vid = min(ds)
        assert central[measure].vertex_id == vid
        assert central[measure].score == pytest.approx(-neg)


def test_movie_graph_report_rows(spark):
    d = data_dir("sf0.01")
    rows = {r.question: r for r in movie_graph.movie_graph_report(spark, d).collect()}
    assert set(rows) <= {"max_degree_actor", "max_profit_actor", "closeness_director", "betweenness_director"}
    assert "max_degree_actor" in rows and "max_profit_actor" in rows
    best = duck(d, "SELECT vertex_id, degree FROM (" + movie_graph.MAX_DEGREE_BY_TYPE_SQL + ") WHERE type = 'A'",
                ["movies", "credits"])[0]
    assert rows["max_degree_actor"].vertex_id == best[0] and rows["max_degree_actor"].value == best[1]


@pytest.mark.parametrize("scale", SCALES)
def test_reciprocity_matches_sql(spark, scale):
    d = data_dir(scale)
    assert_matches_sql(follows.follow_reciprocity(spark, d), d, follows.FOLLOW_RECIPROCITY_SQL, ["follows"])
