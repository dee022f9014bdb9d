"""Closed chains of timed edges: money that returns to its sender.

Joining edge to edge would open every pair of incoming and outgoing edges of a
hub. Instead, every cycle is put together at its busiest vertex, the one with the
most edges. Only vertices less busy than that are passed through, and these have
few edges, so the pairs opened grow with the edges times the root of their number
at worst. A hub is an end of such a path and never its middle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisk.session import cut_lineage


def _in_turn(edges: list[Column]) -> Column:
    """Whether the edges, taken round the cycle, are in order of time but for
    the one place where the round begins."""
    falls = [(a > b).cast("int") for a, b in zip(edges, [*edges[1:], edges[0]])]
    return reduce(lambda a, b: a + b, falls) == 1


def timed_cycles(edges: DataFrame, days: int) -> DataFrame:
    """Cycles of two, three or four of the ``edges`` (src, dst, date, index and
    any others), as an array ``path`` of them in order of (date, index).

    Each edge starts where the one before ended and is later than it; the last
    ends where the first began, no vertex is left twice, and the last is dated
    at most ``days`` after the first. Edges from a vertex to itself are in no
    cycle, and each choice among parallel edges is a cycle of its own."""
    rest = [c for c in edges.columns if c not in ("src", "dst", "date", "index")]
    edges = cut_lineage(edges.where("src <> dst").select("src", "dst", F.struct("date", "index", "src", *rest).alias("e")))
    ends = edges.select(F.explode(F.array("src", "dst")).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    busy = lambda side: ends.select(F.col("v").alias(side), F.struct("n", "v").alias(f"{side}_rank"))
    ranked = cut_lineage(edges.join(busy("src"), "src").join(busy("dst"), "dst"))

    near = lambda a, b: F.abs(F.date_diff(a, b)) <= days
    into = ranked.select(F.col("src").alias("a"), F.col("dst").alias("v"), F.col("e").alias("e1"), F.col("src_rank").alias("ra"), F.col("dst_rank").alias("rv"))
    out = ranked.select(F.col("src").alias("v"), F.col("dst").alias("c"), F.col("e").alias("e2"), F.col("dst_rank").alias("rc"))
    # a -> v -> c with a or c busier than both others; ends that leave their vertex are kept apart from those that reach it
    leaving = into.where("ra > rv").join(out, "v").where((F.col("ra") > F.col("rc")) & near("e1.date", "e2.date")).select("a", "v", "c", "e1", "e2")
    reaching = into.join(out, "v").where("rc > rv AND rc > ra").where(near("e1.date", "e2.date"))
    reaching = reaching.select(F.col("c").alias("a"), F.col("a").alias("c"), F.col("v").alias("w"), F.col("e1").alias("e3"), F.col("e2").alias("e4"))
    leaving = cut_lineage(leaving)

    back = ranked.select(F.col("src").alias("c"), F.col("dst").alias("a"), F.col("e").alias("e3"))
    pairs = ranked.where("src_rank > dst_rank").select(F.col("src").alias("a"), F.col("dst").alias("c"), F.col("e").alias("e1"))
    found = [
        (pairs.join(back, ["a", "c"]), ["e1", "e3"]),
        (leaving.join(back, ["a", "c"]), ["e1", "e2", "e3"]),
        (leaving.join(reaching, ["a", "c"]).where("v <> w"), ["e1", "e2", "e3", "e4"]),
    ]
    cycles = None
    for joined, names in found:
        round_trip = [F.col(n) for n in names]
        within = F.date_diff(F.greatest(*[c["date"] for c in round_trip]), F.least(*[c["date"] for c in round_trip])) <= days
        order = [F.struct(c["date"], c["index"]) for c in round_trip]
        part = joined.where(within & _in_turn(order)).select(F.array_sort(F.array(*round_trip)).alias("path"))
        cycles = part if cycles is None else cycles.unionByName(part)
    return cycles
