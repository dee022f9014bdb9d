"""Hard negatives for contrastive training: rows of another label that score
almost as high with an anchor as its positives do.

Both searches, for positives and for negatives, use the threshold algorithm
(Fagin, Lotem and Naor, 2003). A block of candidates keeps one list per component,
sorted by value. An anchor reads each list from the end that its sign prefers.
Every row met is scored in full at once. A row not met yet scores at most what the
values reached in all lists would give together. An anchor stops when this
threshold is strictly below the kth best score of each of its windows, so that no
row with an equal score and a smaller id is missed.

Anchors that meet the same block read their lists together, from both ends, and
score what they meet with one matrix product. A label that very many rows share
is cut into blocks like any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brisk.llm.vectors import usable
from brisk.llm.workspace import Workspace

#: Rows of a block, and anchors that a task takes and that read together.
CANDIDATES, ANCHORS, TOGETHER = 8192, 8192, 256
_NONE = -(2**62)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, as 64-bit integers."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:  # doubles hold these exactly
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    if most >= 2**55:
        raise ValueError("components are too large: inner products must stay below 2**55")
    return a.astype(np.int64) @ b.astype(np.int64).T


def _first(found: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best of each anchor and window; columns are anchor, window,
    candidate and score, and candidates are in the order that breaks ties."""
    found = found[np.lexsort((found[:, 2], -found[:, 3], found[:, 1], found[:, 0]))]
    new = np.append(True, (np.diff(found[:, :2], axis=0) != 0).any(1))[: len(found)]
    starts = np.flatnonzero(new)
    return found[np.arange(len(found)) - starts[np.cumsum(new) - 1] < k]


def windowed_best(points: np.ndarray, anchors: np.ndarray, barred, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
    """Rows (anchor, window, point, score): for each anchor and each of its
    windows the ``k`` best points that score from ``low`` to ``high`` (both
    anchors x windows). ``barred(anchors, points)`` tells which pairs don't count."""
    n, order = len(points), np.argsort(points, axis=0, kind="stable")
    up, down = np.maximum(anchors, 0).astype(np.float64), np.minimum(anchors, 0).astype(np.float64)
    met, found = np.zeros(n, bool), np.zeros((0, 4), np.int64)
    reading, read, depth = np.arange(len(anchors)), 0, max(1, n // 32)
    while len(reading):
        new = np.zeros(n, bool)
        new[order[read:depth]] = new[order[n - depth : n - read]] = True
        new = np.flatnonzero(new & ~met)
        met[new] = True
        scores = inner_products(anchors[reading], points[new])
        scores[barred(reading, new)] = _NONE
        parts = [found]
        for w in range(low.shape[1]):
            fits = (scores >= low[reading, w, None]) & (scores <= high[reading, w, None])
            inside = np.where(fits, scores, _NONE)
            if len(new) > k:  # leave out what k better ones beat
                fits &= inside >= np.partition(inside, len(new) - k, axis=1)[:, len(new) - k, None]
            a, p = np.nonzero(fits)
            parts.append(np.stack([reading[a], np.full(len(a), w), new[p], scores[a, p]], 1))
        found = _first(np.concatenate(parts), k)
        if depth == n:
            break
        # the score to beat: the kth best of a full window, else its lower end
        counts = np.zeros(low.shape, np.int64)
        np.add.at(counts, (found[:, 0], found[:, 1]), 1)
        last = np.full(low.shape, -_NONE)
        np.minimum.at(last, (found[:, 0], found[:, 1]), found[:, 3])
        bar = np.where(counts == k, last, low)
        top, bottom = (np.take_along_axis(points, order[at : at + 1], 0)[0] for at in (n - depth, depth - 1))
        threshold = up[reading] @ top + down[reading] @ bottom
        threshold += 1e-9 * np.abs(threshold)  # for rounding
        reading = reading[(threshold[:, None] >= bar[reading]).any(1)]
        read, depth = depth, min(n, 2 * depth)
    return found


def _search(k: int, same_label: bool, low: int, high: int):
    """Spark task: the best of a block of candidates for a block of anchors,
    for each window that an anchor brings. A window goes from ``low`` to
    ``high`` percent of the score it was made from."""

    def task(block: pd.DataFrame) -> pd.DataFrame:
        searching = block["windows"].notna()
        points, anchors = block[~searching].sort_values(["id", "row"]), block[searching]
        names = ["anchor", "window", "row", "id", "score"]
        if points.empty or anchors.empty:
            return pd.DataFrame({n: np.zeros(0, np.int64) for n in names})
        values, rows, ids = np.stack(points["vector"].to_numpy()), points["row"].to_numpy(), points["id"].to_numpy()
        labels, found = points["label_hash"].to_numpy(), []
        for at in range(0, len(anchors), TOGETHER):
            part = anchors.iloc[at : at + TOGETHER]
            own, label = part["row"].to_numpy(), part["label_hash"].to_numpy()
            if same_label:
                barred = lambda a, p: own[a, None] == rows[p]
                bounds = np.array([[_NONE + 1]] * len(part)), np.array([[-_NONE]] * len(part))
            else:
                barred = lambda a, p: label[a, None] == labels[p]
                width = max(len(w) for w in part["windows"])
                scores = np.array([[*w, *[-1] * (width - len(w))] for w in part["windows"]], np.int64)  # -1: an empty window
                bounds = -(-scores * low // 100), scores * high // 100
            best = windowed_best(values, np.stack(part["vector"].to_numpy()), barred, *bounds, k)
            found.append(pd.DataFrame(dict(zip(names, (own[best[:, 0]], best[:, 1], rows[best[:, 2]], ids[best[:, 2]], best[:, 3])))))
        return pd.concat(found)

    return task


def _meet(rows: DataFrame, anchors: DataFrame, group: list[str], task, k: int) -> DataFrame:
    """Let every anchor meet every row of its group, block by block, and keep
    the ``k`` best of each anchor and window. Rows are copied once for each
    ``ANCHORS`` anchors."""
    sizes = [
        side.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias(name))
        for side, name, most in ((rows, "m", CANDIDATES), (anchors, "n", ANCHORS))
    ]
    blocks = sizes[0].join(sizes[1], group)
    own = lambda n: F.array(F.pmod(F.xxhash64("row"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    kind = anchors.schema["windows"].dataType
    points = rows.withColumn("windows", F.lit(None).cast(kind)).join(blocks, group).withColumn("i", F.explode(own("m"))).withColumn("j", F.explode(every("n")))
    asking = anchors.join(blocks, group).withColumn("i", F.explode(every("m"))).withColumn("j", F.explode(own("n")))
    # a stated number of partitions, since blocks are small but take long
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = points.unionByName(asking).repartition(parts, *group, "i", "j").groupBy(*group, "i", "j").applyInPandas(task, "anchor long, window long, row long, id long, score long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    df: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
    id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). An anchor is a row for which ``anchor`` is true. Its
    positives are the rows of its label with the highest inner products, and each
    positive gets the best rows of other labels whose score lies from ``low`` to
    ``high`` percent of its own. The smaller id wins between equal scores.

    Vectors hold whole numbers. Rows with a null label or vector or a null
    component take no part, and vectors of different lengths never meet. Repeated
    rows are rows of their own; a null id counts as the greatest. A positive with
    a negative score has no such rows."""
    work = Workspace(df.sparkSession, "negatives")
    last = 2**63 - 1
    rows = df.where(usable(F.col(vector_col)) & F.col(label_col).isNotNull()).select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(last)).alias("id"),
        F.col(vector_col).cast("array<long>").alias("vector"),
        F.size(vector_col).alias("width"),
        F.xxhash64(label_col).alias("label_hash"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    rows = work.save(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    points, anchors = rows.drop("anchor"), rows.where("anchor").drop("anchor")
    asking = anchors.withColumn("windows", F.array(F.lit(0).cast("long")))
    near = _meet(points, asking, ["width", "label_hash"], _search(positives, True, low, high), positives)
    near = work.save(near.select("anchor", F.col("rank").alias("nth"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    scores = near.groupBy(F.col("anchor").alias("row")).agg(F.sort_array(F.collect_list(F.struct("nth", "positive_score"))).alias("s"))
    asking = anchors.join(scores, "row").withColumn("windows", F.col("s.positive_score")).drop("s")
    far = _meet(points, asking, ["width"], _search(negatives, False, low, high), negatives)
    far = far.select("anchor", (F.col("window") + 1).alias("nth"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    known = lambda name: F.nullif(F.col(name), F.lit(last)).alias(name)
    return (
        far.join(near, ["anchor", "nth"])
        .join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
        .select(known("anchor_id"), known("positive_id"), "rank", known("negative_id"), "positive_score", "negative_score")
    )
