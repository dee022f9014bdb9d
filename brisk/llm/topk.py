"""Exact top-k search by inner product without looking up single vectors.

Candidates are dealt into blocks, and a block keeps one list per component,
sorted by value. A query reads all lists from the end that suits its sign,
deeper each round (no-random-access aggregation, Fagin and others, 2003). What
it has read and the value where each list stands bound every candidate's score
from both sides. Reading stops once few candidates can still be among the best
k; their scores are then computed in full. The best of each block are merged.

Queries and candidates meet block by block, so no task grows with the table.
A candidate is copied once for every ``QUERIES`` queries, which costs far less
than bounding that many scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisk.llm.negatives import inner_products
from brisk.llm.vectors import usable
from brisk.llm.workspace import Workspace
from brisk.session import table_path

#: Candidates and queries of a block, and queries that read the lists together.
CANDIDATES, QUERIES, TOGETHER = 8192, 8192, 512


class SortedLists:
    """One list per component of ``points``, read from both ends at once."""

    def __init__(self, points: np.ndarray):
        self.points, self.depth = points, 0
        self.order = np.argsort(points, axis=0, kind="stable")
        self.least, self.most = points.min(0), points.max(0)
        self.low, self.high = np.zeros(points.shape, bool), np.zeros(points.shape, bool)

    def read(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Read on to ``depth`` entries. Returns what bounds the scores from
        below and above, for the positive and the negative part of a query."""
        n = len(self.points)
        np.put_along_axis(self.low, self.order[self.depth : depth], True, 0)
        np.put_along_axis(self.high, self.order[n - depth : n - self.depth], True, 0)
        self.depth = depth
        at_low = np.take_along_axis(self.points, self.order[depth - 1 : depth], 0)
        at_high = np.take_along_axis(self.points, self.order[n - depth : n - depth + 1], 0)
        below = np.hstack([np.where(self.high, self.points, self.least), np.where(self.low, self.points, self.most)])
        above = np.hstack([np.where(self.high, self.points, at_high), np.where(self.low, self.points, at_low)])
        return below, above


def best(points: np.ndarray, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the positions of its ``k`` best points, highest score
    first and the smaller id first among equals. ``own`` is the row that a
    query leaves out. Points and queries hold whole numbers."""
    lists, found = SortedLists(points.astype(np.float64)), [np.zeros(0, np.int64)] * len(queries)
    most = float(np.abs(points).max(initial=0)) * float(np.abs(queries).max(initial=0)) * points.shape[1]
    slack = 0.0 if most < 2**53 else most * 2.0**-45  # bounds beyond that are rounded
    signed = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
    waiting, depth, n = np.arange(len(queries)), max(1, len(points) // 16), len(points)
    while len(waiting):
        below, above = lists.read(depth)
        lower, upper = signed[waiting] @ below.T, signed[waiting] @ above.T
        left_out = own[waiting][:, None] == rows
        lower[left_out] = upper[left_out] = -np.inf
        kth = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(waiting), -np.inf)
        able = (upper >= kth[:, None] - slack) & ~left_out
        done = (able.sum(1) <= 8 * k) | (depth == n)
        for i in np.flatnonzero(done):
            at = np.flatnonzero(able[i])
            scores = inner_products(points[at], queries[waiting[i], None])[:, 0]
            found[waiting[i]] = at[np.lexsort((rows[at], ids[at], -scores))[:k]]
        waiting, depth = waiting[~done], min(n, 2 * depth)
    return found


def _search(k: int):
    """Spark task: the best of a candidate block for a block of queries."""

    def task(block: pd.DataFrame) -> pd.DataFrame:
        points, queries = block[~block["query"]], block[block["query"]]
        if points.empty or queries.empty:
            return pd.DataFrame({"query_row": [], "query_id": [], "row": [], "id": [], "score": []})
        values, wanted = (np.stack(x["vector"].to_numpy()) for x in (points, queries))
        rows, ids, own = points["row"].to_numpy(), points["id"].to_numpy(), queries["row"].to_numpy()
        parts = [slice(i, i + TOGETHER) for i in range(0, len(wanted), TOGETHER)]
        found = [f for part in parts for f in best(values, ids, rows, wanted[part], own[part], k)]
        who = np.repeat(np.arange(len(found)), [len(f) for f in found])
        at = np.concatenate(found)
        scores = np.einsum("ij,ij->i", values[at], wanted[who])
        return pd.DataFrame(
            {"query_row": queries["row"].to_numpy()[who], "query_id": queries["id"].to_numpy()[who], "row": rows[at], "id": ids[at], "score": scores}
        )

    return task


def top_scores(rows: DataFrame, k: int) -> DataFrame:
    """Rows (query_id, rank, id, score): for every row of ``rows`` (id, vector
    of whole numbers, query boolean) that is a query the ``k`` other rows with
    the highest inner product, all if there are fewer. The smaller id wins
    between equal scores; null ids come last. Repeated rows are rows of their
    own, and vectors of different lengths never meet. Scores must stay below
    2**55; larger components raise an error."""
    work = Workspace(rows.sparkSession, "topk")
    none = 2**63 - 1
    rows = rows.select(F.coalesce("id", F.lit(none)).alias("id"), "vector", F.coalesce("query", F.lit(False)).alias("query"))
    rows = work.save(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    size = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("query").alias("queries")).first()
    blocks, query_blocks = -(-size["all"] // CANDIDATES), -(-size["queries"] // QUERIES)
    if not query_blocks:
        blocks = query_blocks = 1
    deal = lambda n: F.array(F.pmod(F.xxhash64("row"), F.lit(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    points = rows.withColumn("query", F.lit(False)).withColumn("i", F.explode(deal(blocks))).withColumn("j", F.explode(every(query_blocks)))
    queries = rows.where("query").withColumn("i", F.explode(every(blocks))).withColumn("j", F.explode(deal(query_blocks)))
    # a stated number of partitions, since blocks are small but take long
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = points.unionByName(queries).withColumn("width", F.size("vector")).repartition(parts, "width", "i", "j")
    found = met.groupBy("width", "i", "j").applyInPandas(
        _search(k), "query_row long, query_id long, row long, id long, score long"
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "id", "row")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.nullif("id", F.lit(none)).alias("id"), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches by inner product, in steps of 1/64 per component,
    for every twentieth embedding among all others."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    rows = vectors.select(F.col("vec_id").alias("id"), steps.alias("vector"), (F.col("vec_id") % 20 == 0).alias("query"))
    return top_scores(rows, 20).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
