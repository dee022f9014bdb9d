"""Communities of a graph by modularity (Blondel and others, 2008), as joins.

Vertices move to the neighbouring community that raises modularity most. All
moves of a round happen at once, so only half of the vertices may move, and the
other half in the next; otherwise neighbours would swap places for ever. When moves no
longer pay, every community becomes one vertex of a smaller graph and the moves
begin again. At the end, communities that fell apart are divided.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisk.session import written_step

#: Rounds of moves on one graph, at most, and the share of vertices that is too
#: few to go on for.
ROUNDS, FEW = 12, 1e-3


def modularity(links: DataFrame, members: DataFrame) -> DataFrame:
    """Per community of ``members`` (id, community) its members and its share
    of the modularity over ``links`` (a, b, distinct, a <> b); the shares add
    up to the division's modularity."""
    total = float(links.count() or 1)
    side = lambda c: members.select(F.col("id").alias(c), F.col("community").alias(f"c{c}"))
    placed = links.join(side("a"), "a").join(side("b"), "b")
    counts = placed.select(F.explode(F.array("ca", "cb")).alias("community"), (F.col("ca") == F.col("cb")).alias("inside"))
    counts = counts.groupBy("community").agg(F.count(F.lit(1)).alias("ends"), (F.count_if("inside") / 2).alias("links"))
    share = F.coalesce(F.col("links") / total - F.pow(F.col("ends") / (2 * total), F.lit(2)), F.lit(0.0))
    sizes = members.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return sizes.join(counts, "community", "left").select("community", "members", share.alias("modularity"))


def _move(edges: DataFrame, nodes: DataFrame, total: float, seed: int) -> DataFrame:
    """One round of moves. ``edges`` (src, dst, w) hold both directions, and
    ``nodes`` (id, k, c) the weight at each vertex and its community."""
    sizes = nodes.groupBy("c").agg(F.sum("k").alias("all"))
    movers = nodes.where(F.pmod(F.xxhash64("id", F.lit(seed // 2)), F.lit(2)) == seed % 2)
    # links of one vertex to one community are summed up first, so a hub leaves few rows
    near = edges.where("src <> dst").join(nodes.select(F.col("id").alias("dst"), "c"), "dst").groupBy("src", "c").agg(F.sum("w").alias("w"))
    stay = movers.select(F.col("id").alias("src"), "c", F.lit(0.0).alias("w"))
    options = near.unionByName(stay).groupBy("src", "c").agg(F.sum("w").alias("w"))
    own = movers.select(F.col("id").alias("src"), "k", F.col("c").alias("old"))
    others = F.col("all") - F.when(F.col("c") == F.col("old"), F.col("k")).otherwise(0.0)
    gains = options.join(own, "src").join(sizes, "c").withColumn("gain", F.col("w") - F.col("k") * others / (2 * total))
    # of equal gains, staying comes first, then the smaller community
    best = gains.groupBy("src").agg(F.max(F.struct(F.round("gain", 9).alias("gain"), (F.col("c") == F.col("old")).alias("stays"), (-F.col("c")).alias("c"))).alias("best"))
    return nodes.join(best, nodes["id"] == best["src"], "left").select("id", "k", F.coalesce(-F.col("best.c"), F.col("c")).alias("c"), F.col("c").alias("old"))


def _connected(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows (id, c): the smallest id that ``links`` (src, dst) lead to."""
    state = written_step(nodes.select("id", F.col("id").alias("c")))
    while True:
        near = links.join(state.select(F.col("id").alias("dst"), "c"), "dst").groupBy("src").agg(F.min("c").alias("near"))
        lower = state.join(near, state["id"] == near["src"], "left").select("id", F.least("c", "near").alias("n"), F.col("c").alias("old"))
        jump = state.select(F.col("id").alias("n"), F.col("c").alias("further"))  # follow where the smallest neighbour leads
        state = written_step(lower.join(jump, "n").select("id", F.least("n", "further").alias("c"), "old"))
        if state.where("c <> old").isEmpty():
            return state.select("id", "c")


def _settle(edges: DataFrame, nodes: DataFrame, total: float) -> DataFrame:
    """Rounds of moves until hardly any vertex moves."""
    moved = 0
    for seed in range(ROUNDS):
        nodes = written_step(_move(edges, nodes.select("id", "k", "c"), total, seed))
        count, new = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("c") != F.col("old"))).first()
        if seed % 2 and moved + new <= FEW * count:
            break
        moved = new
    return nodes.select("id", "k", "c")


def communities(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Rows (id, c) for the int ids of ``vertices`` (id): the community of
    each. ``links`` (a, b) are distinct with a <> b."""
    both = links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    first = edges = written_step(both.withColumn("w", F.lit(1.0)))
    total = edges.count() / 2
    members = written_step(vertices.select("id", F.col("id").alias("c")))
    if not total:
        return members
    weights = lambda: edges.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("k"))
    while True:
        nodes = _settle(edges, written_step(weights().withColumn("c", F.col("id"))), total)
        if nodes.select("c").distinct().count() == nodes.count():  # nothing was joined
            break
        place = lambda name, to: nodes.select(F.col("id").alias(name), F.col("c").alias(to))
        members = written_step(members.join(place("c", "to"), "c", "left").select("id", F.coalesce("to", "c").alias("c")))
        ends = edges.join(place("src", "s"), "src").join(place("dst", "d"), "dst")
        edges = written_step(ends.groupBy(F.col("s").alias("src"), F.col("d").alias("dst")).agg(F.sum("w").alias("w")))
    # single vertices may now fit better elsewhere
    edges = first
    nodes = _settle(edges, written_step(weights().join(members, "id")), total)
    side = lambda name: nodes.select(F.col("id").alias(name), F.col("c").alias(f"c_{name}"))
    inside = written_step(first.join(side("src"), "src").join(side("dst"), "dst").where("c_src = c_dst").select("src", "dst"))
    return _connected(inside, vertices)
