"""Near-duplicate vectors through an inverted file with product quantisation.

An index is fitted on a bounded sample: coarse centres that divide the vectors
into lists, and for every subspace a codebook for what remains of a vector
after its centre is taken off. Every vector is then indexed.

A search looks into all lists that can hold a partner. Unit vectors with a
cosine of at least c lie within r = sqrt(2 - 2c) of each other, so a vector has
no partner in the list of another centre if it lies further than r from the
plane midway between that centre and its own. In a list, distances to codes are
sums of table entries. They are off by at most the error stored with each code,
which makes skipping by them safe too. The cosine of what is left is computed in
double precision. Neither step loses a pair.

Equal vectors count as one with a weight. A list is searched in blocks of
bounded size; a block reports sums and a spanning forest, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.llm.components import components
from brisk.llm.workspace import Workspace
from brisk.session import table_path

#: Vectors that the index is fitted on, at most.
SAMPLE = 20_000
#: Coarse lists at most; the model travels with every task.
LISTS = 1024
#: Vectors of either side in a block.
BLOCK = 1024
_SLACK = 1e-5  # for the rounding of stored single-precision errors


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~bad, F.lit(False))


def _centres(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squares(points, centres).argmin(1)


@dataclass
class Index:
    """Coarse centres, and a codebook for each subspace (its columns)."""

    centres: np.ndarray
    books: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, parts: int = 8, codes: int = 256, seed: int = 1) -> Index:
        rng = np.random.default_rng(seed)
        centres = _centres(sample, lists, rng)
        rest = sample - centres[_nearest(sample, centres)]
        columns = np.array_split(np.arange(sample.shape[1]), min(parts, sample.shape[1]))
        return cls(centres, [(c, _centres(rest[:, c], codes, rng)) for c in columns])

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and distance from the coded to the true vector."""
        lists = _nearest(units, self.centres)
        rest = units - self.centres[lists]
        codes = np.stack([_nearest(rest[:, c], book) for c, book in self.books], 1)
        error = sum(((rest[:, c] - book[codes[:, i]]) ** 2).sum(1) for i, (c, book) in enumerate(self.books))
        return lists, codes, np.sqrt(error)

    def probes(self, units: np.ndarray, lists: np.ndarray, radius: float) -> np.ndarray:
        """Which lists can hold a vector within ``radius`` of each unit vector."""
        squares = _squares(units, self.centres)
        own = squares[np.arange(len(units)), lists][:, None]
        apart = np.sqrt(_squares(self.centres, self.centres))[lists]
        return squares - own <= 2 * apart * (radius + _SLACK) + _SLACK

    def distances(self, units: np.ndarray, which: int, codes: np.ndarray) -> np.ndarray:
        """Distances from unit vectors to coded ones of list ``which``, summed
        from one table for each subspace."""
        rest, total = units - self.centres[which], 0
        for i, (c, book) in enumerate(self.books):
            total = total + _squares(rest[:, c], book)[:, codes[:, i]]
        return np.sqrt(total)


def _units(vectors: pd.Series) -> np.ndarray:
    points = np.stack(vectors.to_numpy()).astype(np.float64)
    points /= np.abs(points).max(1, keepdims=True)  # keeps the squares of huge and tiny components finite
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _assign(index: Index, radius: float):
    """Spark task: each vector as a member of its list and as a query to every
    list that can hold a partner."""

    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                part = frame.iloc[at : at + BLOCK]
                units = _units(part["vector"])
                lists, codes, error = index.encode(units)
                who, where = np.nonzero(index.probes(units, lists, radius))
                members = part.assign(list=lists, member=True, codes=list(codes), error=error)
                queries = part.iloc[who].assign(list=where, member=False, codes=None, error=0.0)
                yield pd.concat([members, queries])[["node", "weight", "label", "vector", "list", "member", "codes", "error"]]

    return task


def _forest(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """One link from every node of the links (a, b) to the smallest node that
    they lead to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a) :]
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == root).all():
            return pd.DataFrame({"node": nodes, "near": nodes[root]})
        root = new


def _search(index: Index, cosine: float):
    """Spark task: of one block the weight that each query links to, and the
    links that hold the block's groups together."""
    radius = np.sqrt(2 - 2 * cosine)

    def task(block: pd.DataFrame) -> pd.DataFrame:
        members, queries = block[block["member"]], block[~block["member"]]
        if members.empty or queries.empty:
            return pd.DataFrame({"node": [], "near": [], "linked": []})
        left, right = _units(queries["vector"]), _units(members["vector"])
        bound = index.distances(left, int(block["list"].iloc[0]), np.stack(members["codes"].to_numpy()))
        q, m = np.nonzero(bound - members["error"].to_numpy() <= radius + _SLACK)
        nodes, partners = queries["node"].to_numpy(), members["node"].to_numpy()
        close = np.concatenate(
            [np.einsum("ij,ij->i", left[q[i : i + 65536]], right[m[i : i + 65536]]) for i in range(0, len(q), 65536)] or [np.zeros(0)]
        )
        found = (close >= cosine) & (nodes[q] != partners[m])
        q, m = q[found], m[found]
        sums = np.bincount(q, members["weight"].to_numpy()[m], len(queries)).astype(np.int64)
        out = pd.DataFrame({"node": nodes, "near": nodes, "linked": sums})[sums > 0]
        return pd.concat([out, _forest(nodes[q], partners[m]).assign(linked=0)]) if len(q) else out

    return task


def near_vectors(df: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Rows (id, n_links, component_id), one for each row of ``df``: how many
    other vectors of the same label have at least this cosine with it, and the
    smallest id that such links lead to, its own included.

    Vectors that are null, empty, all zero or have null or non-finite
    components link with nothing, nor do those with a null label. Repeated rows
    link with each other. Usable vectors must have one length."""
    spark = df.sparkSession
    work = Workspace(spark, "vectors")
    fine = usable(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0) & F.col(label_col).isNotNull()
    rows = df.select(F.col(id_col).alias("id"), F.when(fine, F.col(vector_col)).alias("vector"), F.when(fine, F.col(label_col)).alias("label"))
    distinct = rows.where("vector is not null").groupBy("label", "vector").agg(F.count(F.lit(1)).alias("weight"), F.min("id").alias("least"))
    distinct = work.save(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct")
    count = distinct.count()
    if not count:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))

    sample = distinct.select("vector", F.xxhash64("vector").alias("h")).orderBy("h").limit(SAMPLE).toPandas()
    index = Index.fit(_units(sample["vector"]), min(LISTS, max(1, int(count**0.5 / 2))))
    kind = distinct.schema["label"].dataType.simpleString()
    element = distinct.schema["vector"].dataType.simpleString()
    schema = f"node long, weight long, label {kind}, vector {element}, list int, member boolean, codes array<int>, error double"
    radius = float(np.sqrt(2 - 2 * cosine))
    spread = distinct.select("node", "weight", "label", "vector").repartition(spark.sparkContext.defaultParallelism * 4)
    listed = work.save(spread.mapInPandas(_assign(index, radius), schema), "listed")

    # both sides of a list are cut into blocks; each row meets every block of the other side
    blocks = listed.groupBy("label", "list").agg(
        *[F.ceil(F.count(F.when(side, 1)) / BLOCK).cast("int").alias(name) for name, side in (("m", F.col("member")), ("q", ~F.col("member")))]
    ).where("m > 0 and q > 0")
    own = lambda n: F.array(F.pmod(F.xxhash64("node"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    placed = listed.join(blocks, ["label", "list"]).withColumn("i", F.explode(F.when(F.col("member"), own("m")).otherwise(every("m"))))
    placed = placed.withColumn("j", F.explode(F.when(F.col("member"), every("q")).otherwise(own("q")))).drop("m", "q")
    found = placed.groupBy("label", "list", "i", "j").applyInPandas(_search(index, cosine), "node long, near long, linked long")
    found = work.save(found, "found")
    work.drop("listed")

    links = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    groups = components(work, found.where("linked = 0").select(F.col("node").alias("a"), F.col("near").alias("b")))
    nodes = distinct.join(links, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    nodes = nodes.join(least, "component").select(
        "label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"
    )
    return rows.join(nodes, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.when(F.col("vector").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.98; the vector
    with the smallest id of each group is marked as kept."""
    rows = near_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return rows.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.expr("id <=> component_id").alias("kept"))
