"""Graph measures over vertex and edge DataFrames.

Graphs are undirected: an edge is an unordered pair ``(a, b)``; a loop has
``a == b``. Traversal is level-synchronous breadth-first search from many
sources at once, written as joins of the current frontier with the
neighbour lists:

* one row carries a vertex's state for a whole group of sources, in columns:
  ``WIDTH`` path counts, or the bits of ``WIDTH * 64`` sources where only the
  distance matters. An edge is followed once for the group, not once for each
  of its sources;
* the next level is the frontier spread over the neighbour lists, combined per
  ``(group, vertex)``, without what was reached in the current and previous
  level (in an undirected graph a neighbour of level k lies at level k-1, k or
  k+1); the frontier is first partitioned by group, so most of the expansion is
  combined inside each task and only the reduced level is shuffled;
* every level is checkpointed to the shared checkpoint folder, so plans stay
  small and a lost executor only recomputes the current level.

Betweenness follows Brandes (2001): dependencies are accumulated backwards,
level by level, ``delta(v) = sum over w one level deeper of
sigma(v) / sigma(w) * (1 + delta(w))``. Sampled betweenness uses a seeded
subset of sources as pivots (Brandes and Pich, 2007).

State is sources x reachable vertices, so sources are processed in batches
whose number is chosen from the graph size (``max_states``), and adaptive
skew-join splitting handles hub vertices.

When the neighbour lists are small enough to broadcast, none of this is
shuffled: each task follows its share of the sources by itself
(:mod:`brisk.operators.searches`).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisk.functions.keys import unit_hash
from brisk.operators import searches
from brisk.operators.encode import dense_index
from brisk.session import cut_lineage

# Upper bound on the states held by one batch of sources: path counts of a
# (source, vertex) pair, or words of 64 sources.
MAX_STATES = 200_000_000
# State columns of a traversal row.
WIDTH = 16
WORD_BITS = 64
# Adjacency lists up to this many directed edges (two ints each, a few tens of
# MB) are broadcast to the traversal joins; larger ones are joined by shuffle.
BROADCAST_EDGES = 1_000_000
# The same for neighbour lists, which take one int for each directed edge.
BROADCAST_NEIGHBOURS = 20_000_000


def _spread(spark) -> int:
    """Partitions for a frontier about to be expanded by the adjacency join.

    A fixed count, because adaptive execution would coalesce the frontier by
    its own (small) size although the join multiplies it by the average
    degree."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def traversal_edges(
    adj: DataFrame, broadcast_limit: int = BROADCAST_EDGES, materialised: bool = False
) -> DataFrame:
    """The adjacency list materialised once for the traversal loop and, when
    its counted size is within ``broadcast_limit``, marked for broadcast, so
    no level shuffles its frontier by vertex (where hub vertices would pile
    into one task). Checkpointed frames carry no size statistics, so the
    planner cannot make this choice by itself. ``materialised`` says ``adj``
    is already a checkpointed frame, so it is not written again."""
    edges = adj.select("src", "dst") if materialised else cut_lineage(adj.select("src", "dst"))
    return F.broadcast(edges) if edges.count() <= broadcast_limit else edges



def undirected_pairs(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Distinct unordered pairs ``(a, b)`` with ``a <= b``; repeated and
    reversed rows collapse, a loop is kept once."""
    return df.select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).distinct()


def endpoints(pairs: DataFrame) -> DataFrame:
    """Distinct vertex ids (column ``id``) appearing in ``pairs``."""
    return pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()


def degrees(pairs: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Incident edges per vertex: a loop adds 2. With ``vertices`` (column
    ``id``) isolated vertices get 0."""
    counts = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("degree")
    )
    if vertices is None:
        return counts
    return vertices.join(counts, "id", "left").withColumn("degree", F.coalesce("degree", F.lit(0)))


def triangles(pairs: DataFrame) -> DataFrame:
    """Rows (id, triangles) for the vertices of triangles in ``pairs`` (distinct,
    a < b).

    Each edge points to its busier end, so no vertex has more outgoing edges
    than the root of twice their number. Two of them open a pair, which is looked
    up among the edges; a hub opens hardly any."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    rank = lambda side: ends.select(F.col("id").alias(side), F.struct("n", "id").alias(f"_{side}"))
    ranked = pairs.join(rank("a"), "a").join(rank("b"), "b")
    low, high = F.least("_a", "_b"), F.greatest("_a", "_b")
    edges = cut_lineage(ranked.select(low["id"].alias("src"), high["id"].alias("dst"), high.alias("rank")))
    first = edges.select("src", F.col("dst").alias("mid"), F.col("rank").alias("_mid"))
    open_pairs = first.join(edges, "src").where("_mid < rank").select("src", "mid", "dst")
    closed = open_pairs.join(edges.select(F.col("src").alias("mid"), "dst"), ["mid", "dst"])
    return closed.select(F.explode(F.array("src", "mid", "dst")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))


def adjacency(pairs: DataFrame) -> DataFrame:
    """Directed ``(src, dst)`` rows in both directions, loops left out."""
    e = pairs.where(F.col("a") != F.col("b"))
    return e.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        e.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )


def neighbour_lists(adj: DataFrame, broadcast_limit: int = BROADCAST_NEIGHBOURS) -> DataFrame:
    """Rows (src, to): each vertex with the array of its neighbours, written
    once for the traversal loop and marked for broadcast when ``adj`` counts at
    most ``broadcast_limit`` directed edges."""
    lists = cut_lineage(adj.groupBy("src").agg(F.collect_list("dst").alias("to")))
    edges = lists.agg(F.sum(F.size("to"))).first()[0] or 0
    return F.broadcast(lists) if edges <= broadcast_limit else lists


def _columns(prefix: str) -> list[str]:
    return [f"{prefix}{i}" for i in range(WIDTH)]


def _passed_on(frontier: DataFrame, lists: DataFrame, groups: int) -> DataFrame:
    """The frontier's rows (g, vertex, c0, c1, ...) copied to all neighbours of
    their vertex. With few groups each is dealt over several tasks."""
    tasks = _spread(frontier.sparkSession)
    deal = F.pmod(F.hash("vertex"), F.lit(max(1, math.ceil(4 * tasks / max(groups, 1)))))
    dealt = frontier.repartition(tasks, "g", deal)
    return dealt.join(lists, dealt["vertex"] == lists["src"]).select("g", F.explode("to").alias("vertex"), *_columns("c"))


def path_counts(sources: DataFrame, lists: DataFrame, groups: int) -> list[DataFrame]:
    """Breadth-first levels from ``sources`` (vertex, and its number ``n``), one
    checkpointed frame (g, vertex, c0, c1, ...) per level: column ``i`` of group
    ``g`` has the number of shortest paths from source ``g * WIDTH + i`` to the
    vertex, or 0 where the vertex isn't on that source's level."""
    cols = _columns("c")
    level = cut_lineage(
        sources.select(
            F.floor(F.col("n") / WIDTH).cast("int").alias("g"), "vertex",
            *[(F.col("n") % WIDTH == i).cast("double").alias(c) for i, c in enumerate(cols)],
        )
    )
    levels: list[DataFrame] = []
    while not level.isEmpty():
        levels.append(level)
        mask = lambda: reduce(Column.bitwiseOR, [F.when(F.col(c) > 0, 1 << i).otherwise(0) for i, c in enumerate(cols)])
        seen = _union([x.select("g", "vertex", *[F.lit(0.0).alias(c) for c in cols], mask().alias("seen")) for x in levels[-2:]])
        passed = _passed_on(level, lists, groups).withColumn("seen", F.lit(0))
        reached = passed.unionByName(seen).groupBy("g", "vertex").agg(*[F.sum(c).alias(c) for c in cols], F.bit_or("seen").alias("seen"))
        new = reached.where(mask().bitwiseAND(F.bitwise_not("seen")) != 0).select(
            "g", "vertex", *[F.when(F.col("seen").bitwiseAND(1 << i) == 0, F.col(c)).otherwise(0.0).alias(c) for i, c in enumerate(cols)]
        )
        level = cut_lineage(new)
    return levels


def dependencies(levels: Sequence[DataFrame], lists: DataFrame, groups: int) -> DataFrame | None:
    """Brandes dependencies (vertex, d) on every vertex, summed over the sources
    of :func:`path_counts` that are at distance 1 or more; None without such."""
    cols, deltas = _columns("c"), _columns("d")
    passed, parts = None, []
    for level in reversed(levels[1:]):
        if passed is None:
            current = level.select("*", *[F.lit(0.0).alias(d) for d in deltas])
        else:
            back = passed.select(F.col("g").alias("_g"), F.col("vertex").alias("_v"), *[F.col(c).alias(f"_{c}") for c in cols])
            joined = level.join(back, (F.col("g") == F.col("_g")) & (F.col("vertex") == F.col("_v")), "left")
            current = cut_lineage(
                joined.select("g", "vertex", *cols, *[(F.col(c) * F.coalesce(f"_{c}", F.lit(0.0))).alias(d) for c, d in zip(cols, deltas)])
            )
        parts.append(current.select("vertex", reduce(Column.__add__, [F.col(d) for d in deltas]).alias("d")))
        share = [F.when(F.col(c) > 0, (1 + F.col(d)) / F.col(c)).otherwise(0.0).alias(c) for c, d in zip(cols, deltas)]
        passed = _passed_on(current.select("g", "vertex", *share), lists, groups).groupBy("g", "vertex").agg(*[F.sum(c).alias(c) for c in cols])
    return _union(parts).groupBy("vertex").agg(F.sum("d").alias("d")) if parts else None


def encode_graph(vertices: DataFrame, adj: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Replace vertex ids by dense ints for traversal: smaller rows and cheaper
    hashing in every join and shuffle of the search. Returns (mapping with
    ``id`` and ``vid``, int vertices as ``id``, int adjacency)."""
    mapping = cut_lineage(dense_index(vertices, "id", "vid"))
    src = mapping.select(F.col("id").alias("src"), F.col("vid").alias("s"))
    dst = mapping.select(F.col("id").alias("dst"), F.col("vid").alias("d"))
    int_adj = cut_lineage(
        adj.join(src, "src").join(dst, "dst").select(F.col("s").alias("src"), F.col("d").alias("dst"))
    )
    return mapping, mapping.select(F.col("vid").alias("id")), int_adj


def decode(scores: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map int vertex ids (column ``id``) back to the original ids."""
    back = mapping.select(F.col("vid").alias("id"), F.col("id").alias("_orig"))
    return scores.join(back, "id").drop("id").withColumnRenamed("_orig", "id")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def reach_counts(
    vertices: DataFrame, adj: DataFrame, n: int, max_states: int = MAX_STATES, broadcast_limit: int = BROADCAST_NEIGHBOURS
) -> DataFrame:
    """For every vertex (int ids 0..n-1 in column ``id``): ``r``, the vertices
    reachable from it including itself, and ``s``, the sum of their hop
    distances.

    Bit-parallel multi-source search (Then et al., VLDB 2014): each source is
    one bit of its group's state, a level is a join with the neighbour lists and
    a ``bit_or`` per (group, vertex), masked by the last two frontiers. Distances
    are the same both ways, so the bits that arrive at a vertex count what is
    reachable from it. ``adj`` is the integer adjacency from :func:`encode_graph`.
    With at most ``broadcast_limit`` directed edges the levels stay inside tasks.
    """
    own = vertices.select("id", F.lit(1).cast("bigint").alias("r"), F.lit(0).cast("bigint").alias("s"))
    if adj.count() <= broadcast_limit:
        lists = neighbour_lists(adj, broadcast_limit).withColumn("source", F.col("src"))
        found = searches.search(lists, n, n, searches.reached, "r long, s long")
        return own.unionByName(found).groupBy("id").agg(F.sum("r").alias("r"), F.sum("s").alias("s"))
    cols = _columns("c")
    groups = max(1, math.ceil(n / (WORD_BITS * WIDTH)))
    batches = min(groups, max(1, math.ceil(n * n / WORD_BITS / max_states)))
    lists = neighbour_lists(adj, broadcast_limit)
    word = F.floor(F.col("id") / WORD_BITS)
    bit = F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(id % {WORD_BITS} AS INT))")
    start = vertices.select(
        F.floor(word / WIDTH).cast("int").alias("g"), F.col("id").alias("vertex"),
        *[F.when(word % WIDTH == i, bit).otherwise(F.lit(0).cast("bigint")).alias(c) for i, c in enumerate(cols)],
    )
    results = []
    for b in range(batches):
        frontier = cut_lineage(start.where(F.col("g") % batches == b))
        previous, levels = None, []
        while True:
            passed = _passed_on(frontier, lists, math.ceil(groups / batches))
            reached = passed.groupBy("g", "vertex").agg(*[F.bit_or(c).alias(c) for c in cols])
            # a neighbour of level k lies at level k-1, k or k+1, so masking
            # with the last two frontiers leaves exactly the new level
            seen = frontier if previous is None else frontier.unionByName(previous)
            seen = seen.groupBy(F.col("g").alias("_g"), F.col("vertex").alias("_v")).agg(*[F.bit_or(c).alias(f"_{c}") for c in cols])
            both = reached.join(seen, (F.col("g") == F.col("_g")) & (F.col("vertex") == F.col("_v")), "left")
            old = [F.coalesce(f"_{c}", F.lit(0).cast("bigint")) for c in cols]
            # worded unlike the columns below: Spark tries every mix of equal expressions and their names
            fresh = reduce(Column.bitwiseOR, [F.col(c).bitwiseOR(o).bitwiseXOR(o) for c, o in zip(cols, old)])
            new = cut_lineage(
                both.where(fresh != 0).select("g", "vertex", *[F.col(c).bitwiseAND(F.bitwise_not(o)).alias(c) for c, o in zip(cols, old)])
            )
            if new.isEmpty():
                break
            bits = reduce(Column.__add__, [F.bit_count(c).cast("bigint") for c in cols])
            levels.append(new.select(F.col("vertex").alias("id"), bits.alias("r"), (bits * (len(levels) + 1)).alias("s")))
            previous, frontier = frontier, new
        if levels:
            results.append(cut_lineage(_union(levels).groupBy("id").agg(F.sum("r").alias("r"), F.sum("s").alias("s"))))
    return _union([own, *results]).groupBy("id").agg(F.sum("r").alias("r"), F.sum("s").alias("s"))


def closeness(
    vertices: DataFrame, adj: DataFrame, max_states: int = MAX_STATES, broadcast_limit: int = BROADCAST_NEIGHBOURS
) -> DataFrame:
    """Closeness ``((r-1)/S) * ((r-1)/(n-1))`` of every vertex (column ``id``),
    r being the vertices reachable from it (itself included) and S the sum of
    their hop distances; 0 when r = 1."""
    mapping, vertices, adj = encode_graph(vertices, adj)
    n = vertices.count()
    reach = reach_counts(vertices, adj, n, max_states, broadcast_limit)
    r1 = F.col("r") - 1
    score = F.when((F.col("r") > 1) & F.lit(n > 1), (r1 / F.col("s")) * (r1 / F.lit(max(n - 1, 1))))
    out = reach.select("id", F.coalesce(score, F.lit(0.0)).alias("closeness"))
    return decode(out, mapping).select("id", "closeness")


def betweenness(
    vertices: DataFrame,
    adj: DataFrame,
    pivots: DataFrame | None = None,
    max_states: int = MAX_STATES,
    broadcast_limit: int = BROADCAST_NEIGHBOURS,
) -> DataFrame:
    """Normalised betweenness of every vertex (column ``id``).

    Exact when ``pivots`` is None: the share of shortest paths through each
    vertex summed over unordered pairs of other vertices, times
    ``2 / ((n-1)(n-2))``. With ``pivots`` (column ``id``), only paths from the
    pivots are followed and the sum is scaled by ``n / k``. With at most
    ``broadcast_limit`` directed edges the levels stay inside tasks.
    """
    mapping, vertices, adj = encode_graph(vertices, adj)
    n = vertices.count()
    sources = vertices.select(F.col("id").alias("vertex"), F.col("id").alias("n"))
    k = n
    if pivots is not None:
        chosen = pivots.join(mapping, "id").select(F.col("vid").alias("vertex"))
        sources = cut_lineage(dense_index(chosen, "vertex", "n"))
        k = sources.count()
    lists = neighbour_lists(adj, broadcast_limit)
    parts = []
    if adj.count() <= broadcast_limit:
        numbered = lists.join(sources.select(F.col("vertex").alias("src"), F.col("n").alias("source")), "src", "left")
        found = searches.search(numbered, n, k, searches.dependencies, "d double")
        parts.append(found.withColumnRenamed("id", "vertex"))
    else:
        groups = max(1, math.ceil(k / WIDTH))
        batches = min(groups, max(1, math.ceil(k * n / max_states)))
        for b in range(batches):
            batch = sources.where(F.floor(F.col("n") / WIDTH) % batches == b)
            share = math.ceil(groups / batches)
            found = dependencies(path_counts(batch, lists, share), lists, share)
            if found is not None:
                parts.append(cut_lineage(found))
    none = vertices.select(F.col("id").alias("vertex"), F.lit(0.0).alias("d"))
    total = _union([none, *parts]).groupBy("vertex").agg(F.sum("d").alias("d"))
    scale = 0.0 if n <= 2 else 1.0 / ((n - 1) * (n - 2))
    if pivots is not None and k > 0:
        scale *= n / k
    out = total.select(F.col("vertex").alias("id"), (F.col("d") * F.lit(scale)).alias("betweenness"))
    return decode(out, mapping).select("id", "betweenness")


def seeded_pivots(vertices: DataFrame, count: int, seed: int) -> DataFrame:
    """A repeatable sample of ``count`` vertices (all, if there are fewer) to
    use as betweenness pivots. The work of an estimate then grows with the
    graph, not with its square."""
    return vertices.select("id").orderBy(unit_hash(seed, "id"), "id").limit(count)


def ego(vertices: DataFrame, adj: DataFrame, center: str, radius: int, materialised: bool = False) -> DataFrame:
    """Vertices within ``radius`` hops of ``center`` with their ``hops``; an
    unknown center gives no rows. Each hop joins the last one's vertices,
    spread over all tasks, with the adjacency list; ``materialised`` says that
    ``adj`` reads a checkpointed frame."""
    edges = traversal_edges(adj, materialised=materialised)
    level = cut_lineage(vertices.where(F.col("id") == F.lit(center)).select("id", F.lit(0).alias("hops")))
    found = level
    for hop in range(1, radius + 1):
        frontier = level.repartition(_spread(level.sparkSession), "id")
        reached = frontier.join(edges, frontier["id"] == edges["src"]).select(F.col("dst").alias("id")).distinct()
        seen = found.select("id", F.lit(True).alias("_seen"))
        level = reached.join(seen, "id", "left").where(F.col("_seen").isNull()).select("id", F.lit(hop).alias("hops"))
        level = cut_lineage(level)
        found = found.unionByName(level)
    return found


def induced_pairs(pairs: DataFrame, ids: DataFrame) -> DataFrame:
    """Edges with both ends in ``ids`` (column ``id``)."""
    keep = ids.select("id")
    inside = pairs.join(keep.withColumnRenamed("id", "a"), "a", "left_semi")
    return inside.join(keep.withColumnRenamed("id", "b"), "b", "left_semi").select("a", "b")


def running_peak(
    df: DataFrame, group: str, order: str, value: str, chunk_width: int = 4096
) -> DataFrame:
    """Per group, the greatest running sum of ``value`` taken in ``order``
    (the sums after the first, second, ... row), as column ``peak``.

    Computed in two levels so that no task holds a whole group: rows are cut
    into chunks of ``chunk_width`` consecutive ``order`` values (at most that
    many rows per chunk when ``order`` is unique within a group), running sums
    and chunk totals are formed per chunk, and chunk offsets come from a
    running sum over the much shorter list of chunk totals.
    """
    chunk = F.floor(F.col(order) / F.lit(chunk_width))
    rows = df.select(group, order, value, chunk.alias("_chunk"))
    within = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    chunks = rows.withColumn("_run", F.sum(value).over(within)).groupBy(group, "_chunk").agg(
        F.sum(value).alias("_total"), F.max("_run").alias("_peak")
    )
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    return offsets.groupBy(group).agg(F.max(F.col("_offset") + F.col("_peak")).alias("peak"))


def page_rank(vertices: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Score (id, score) of every id in ``vertices``, adding up to 1: a share
    of ``1 - damping`` is spread evenly, the rest follows the distinct
    ``links`` (a, b) in equal parts, and that of ids without links goes to all.

    Repeated until no score changes by more than ``tolerance`` of itself, which
    leaves each within about six times that of its limit. Ids are replaced by
    ints and each id's links are kept in one row, so a repetition shuffles little
    more than one number for each link.
    """
    mapping, ids, edges = encode_graph(vertices, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    lists = cut_lineage(edges.groupBy("src").agg(F.collect_list("dst").alias("to")))
    known = ids.join(lists.select("src", F.size("to").alias("links")), F.col("id") == F.col("src"), "left")
    ranks = cut_lineage(known.select("id", F.coalesce("links", F.lit(0)).alias("links"), F.lit(1.0).alias("score"), F.lit(0.0).alias("before")))
    while True:
        n, lost, change = ranks.agg(
            F.count(F.lit(1)), F.sum(F.when(F.col("links") == 0, F.col("score"))), F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))
        ).first()
        if not n or change <= tolerance:
            return decode(ranks.select("id", (F.col("score") / F.lit(float(n))).alias("score")), mapping).select("id", "score")
        even = 1 - damping + damping * (lost or 0.0) / n  # scores add up to n until the end
        shares = ranks.where("links > 0").select(F.col("id").alias("src"), (F.col("score") / F.col("links")).alias("share"))
        given = lists.join(shares, "src").select(F.explode("to").alias("to"), "share").groupBy("to").agg(F.sum("share").alias("given"))
        ranks = cut_lineage(
            ranks.join(given, F.col("id") == F.col("to"), "left").select(
                "id", "links", (F.lit(even) + F.lit(damping) * F.coalesce("given", F.lit(0.0))).alias("score"), F.col("score").alias("before")
            )
        )
