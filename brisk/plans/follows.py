"""The undirected follow graph: degrees, the best-connected account,
closeness and betweenness (exact and sampled)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisk.operators import communities, graph
from brisk.operators.aggregate import arg_max
from brisk.operators.encode import dense_index
from brisk.session import cut_lineage
from brisk.sources.tables import load

HEADER = "source_id"  # a field holding this text marks a repeated header line
PIVOT_SEED = 31
# Accounts whose shortest paths the sampled betweenness follows.
PIVOTS = 256


def follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct undirected pairs of the follow rows, header lines dropped; ids
    compare exactly as stored."""
    follows = load(spark, data_dir, "follows")
    rows = follows.where((F.col("source_id") != HEADER) & (F.col("target_id") != HEADER))
    return graph.undirected_pairs(rows, "source_id", "target_id")


def directed_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (a, b), a following b, header lines dropped; self-follows stay."""
    follows = load(spark, data_dir, "follows").where((F.col("source_id") != HEADER) & (F.col("target_id") != HEADER))
    return follows.select(F.col("source_id").alias("a"), F.col("target_id").alias("b")).distinct()


def follow_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of every account. Links count once, self-follows add none, and
    accounts that follow nobody pass their score on to all."""
    follows = directed_follows(spark, data_dir)
    vertices = follows.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    scores = graph.page_rank(vertices, follows.where("a <> b"))
    return scores.select(F.col("id").alias("account"), "score")


def follow_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every account the ``k`` accounts that most of those it follows
    follow, leaving out itself and whom it follows already. Equal counts go by
    the smaller id."""
    follows = cut_lineage(directed_follows(spark, data_dir).where("a <> b"))
    further = follows.select(F.col("a").alias("b"), F.col("b").alias("suggestion"))
    found = follows.join(further, "b").where("a <> suggestion").groupBy("a", "suggestion").agg(F.count(F.lit(1)).alias("common"))
    known = follows.withColumnRenamed("b", "suggestion")
    order = Window.partitionBy("a").orderBy(F.desc("common"), "suggestion")
    ranked = found.join(known, ["a", "suggestion"], "left_anti").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(F.col("a").alias("account"), "rank", "suggestion", "common")


def follow_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every account its neighbours in the undirected follow graph, the
    triangles it belongs to, and the share of its neighbours' pairs that are
    linked. Self-follows add no link."""
    pairs = cut_lineage(follow_pairs(spark, data_dir))
    links = pairs.where("a <> b")
    counts = graph.degrees(links, graph.endpoints(pairs)).join(graph.triangles(links), "id", "left")
    n, found = F.col("degree"), F.coalesce("triangles", F.lit(0))
    return counts.select(
        F.col("id").alias("vertex_id"),
        n.cast("bigint").alias("neighbours"),
        found.cast("bigint").alias("triangles"),
        F.when(n > 1, found / (n * (n - 1) / 2)).otherwise(0.0).alias("clustering"),
    )


def follow_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of every account in the undirected follow graph, named by
    its smallest id. Members are linked more among themselves than with others,
    and each is linked to all of them by way of members."""
    pairs = cut_lineage(follow_pairs(spark, data_dir))
    index = cut_lineage(dense_index(graph.endpoints(pairs), "id", "v"))
    a, b = (index.select(F.col("id").alias(c), F.col("v").alias(f"_{c}")) for c in ("a", "b"))
    links = pairs.where("a <> b").join(a, "a").join(b, "b").select(F.col("_a").alias("a"), F.col("_b").alias("b"))
    found = communities.communities(index.select(F.col("v").alias("id")), links)
    named = index.join(found.select(F.col("id").alias("v"), "c"), "v")
    names = named.groupBy("c").agg(F.min("id").alias("community"))
    return named.join(names, "c").select(F.col("id").alias("vertex_id"), "community")


def community_report(spark: SparkSession, data_dir: str, found: DataFrame) -> DataFrame:
    """Members of each of the communities ``found`` and what it adds to the
    division's modularity."""
    links = follow_pairs(spark, data_dir).where("a <> b")
    return communities.modularity(links, found.withColumnRenamed("vertex_id", "id"))


def follow_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct follows between different accounts, the unordered pairs that
    follow each other both ways, and the share of follows that are returned."""
    follows = load(spark, data_dir, "follows")
    rows = follows.where((F.col("source_id") != HEADER) & (F.col("target_id") != HEADER))
    directed = rows.where(F.col("source_id") != F.col("target_id")).select(
        F.col("source_id").alias("a"), F.col("target_id").alias("b")
    ).distinct()
    back = directed.select(F.col("b").alias("a"), F.col("a").alias("b"), F.lit(True).alias("_back"))
    flagged = directed.join(back, ["a", "b"], "left")
    returned = F.count_if(F.col("_back").isNotNull())
    return flagged.agg(
        F.count(F.lit(1)).alias("follows"),
        (returned / 2).cast("bigint").alias("mutual_pairs"),
        F.try_divide(returned, F.count(F.lit(1))).alias("reciprocity"),
    )


def follow_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accounts linked to each account, plus 2 for a self-follow."""
    deg = graph.degrees(follow_pairs(spark, data_dir))
    return deg.select(F.col("id").alias("vertex_id"), F.col("degree").cast("bigint"))


def follow_graph_max_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest degree and its account (ties to the smallest id)."""
    return arg_max(follow_degrees(spark, data_dir), "degree", "vertex_id").select("vertex_id", "degree")


def _graph(spark: SparkSession, data_dir: str):
    pairs = cut_lineage(follow_pairs(spark, data_dir))
    return graph.endpoints(pairs), graph.adjacency(pairs)


def follow_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closeness of every account in the whole follow graph."""
    vertices, adj = _graph(spark, data_dir)
    return graph.closeness(vertices, adj).select(F.col("id").alias("vertex_id"), "closeness")


def follow_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact betweenness of every account in the whole follow graph."""
    vertices, adj = _graph(spark, data_dir)
    return graph.betweenness(vertices, adj).select(F.col("id").alias("vertex_id"), "betweenness")


def follow_betweenness_sampled(
    spark: SparkSession, data_dir: str, pivots: int = PIVOTS, seed: int = PIVOT_SEED
) -> DataFrame:
    """Betweenness estimated from the shortest paths of ``pivots`` accounts
    chosen by a seeded hash, scaled by n / pivots."""
    vertices, adj = _graph(spark, data_dir)
    chosen = graph.seeded_pivots(vertices, pivots, seed)
    return graph.betweenness(vertices, adj, pivots=chosen).select(
        F.col("id").alias("vertex_id"), "betweenness"
    )


_PAIRS = """
(SELECT DISTINCT least(source_id, target_id) AS a, greatest(source_id, target_id) AS b FROM follows
 WHERE source_id <> 'source_id' AND target_id <> 'source_id')
"""
# DuckDB statements over a view named ``follows``.
FOLLOW_DEGREES_SQL = f"""
SELECT id AS vertex_id, count(*) AS degree
FROM (SELECT a AS id FROM {_PAIRS} UNION ALL SELECT b FROM {_PAIRS}) GROUP BY id
"""
FOLLOW_GRAPH_MAX_DEGREE_SQL = f"""
SELECT vertex_id, degree FROM ({FOLLOW_DEGREES_SQL}) ORDER BY degree DESC, vertex_id LIMIT 1
"""
FOLLOW_RECIPROCITY_SQL = """
WITH d AS (SELECT DISTINCT source_id AS a, target_id AS b FROM follows
           WHERE source_id <> 'source_id' AND target_id <> 'source_id' AND source_id <> target_id),
     f AS (SELECT d.a, d.b, r.a IS NOT NULL AS back FROM d LEFT JOIN d r ON r.a = d.b AND r.b = d.a)
SELECT count(*) AS follows, CAST(count(*) FILTER (WHERE back) / 2 AS BIGINT) AS mutual_pairs,
       count(*) FILTER (WHERE back) / count(*) AS reciprocity
FROM f
"""
FOLLOW_SUGGESTIONS_SQL = """
WITH d AS (SELECT DISTINCT source_id AS a, target_id AS b FROM follows
           WHERE source_id <> 'source_id' AND target_id <> 'source_id' AND source_id <> target_id),
     c AS (SELECT x.a, y.b, count(*) AS common FROM d x JOIN d y ON x.b = y.a WHERE x.a <> y.b GROUP BY ALL),
     r AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY common DESC, b) AS rank
           FROM c ANTI JOIN d ON c.a = d.a AND c.b = d.b)
SELECT a AS account, rank, b AS suggestion, common FROM r WHERE rank <= 10
"""
