"""Connected components of a link table, by joins and aggregates alone.

Each round hangs every node's larger neighbours, then its smaller ones, on the
smallest node it knows of (the large-star and small-star steps of Kiveris and
others, 2014). Rounds grow with the logarithm of the longest chain. No node's
links are gathered in one place: a hub's links are reduced by partial
aggregates and joined back, and Spark splits such joins when they are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brisk.llm.workspace import Workspace


def _hang(pairs: DataFrame) -> DataFrame:
    """Rows (node, near) with the smallest ``near`` of each node as ``least``."""
    least = pairs.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    return pairs.join(least, "node")


def components(work: Workspace, links: DataFrame, name: str = "links") -> DataFrame:
    """Rows (node, component) for the nodes of ``links`` (a, b), component
    being the smallest node that links lead to. Nodes without links to other
    nodes are left out."""
    tree = work.save(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(),
        f"{name}0",
    )
    before, step = None, 0
    while True:
        state = tree.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == before or not state[0]:
            return tree.select("node", F.col("near").alias("component"))
        before, step = state, step + 1
        both = tree.unionByName(tree.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _hang(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        small = _hang(large).select(
            F.explode(F.array(F.struct("node", "least"), F.struct(F.col("near").alias("node"), "least"))).alias("e")
        )
        small = small.where("e.node <> e.least").select("e.node", F.col("e.least").alias("near")).distinct()
        tree = work.save(small, f"{name}{step}")
        work.drop(f"{name}{step - 1}")
