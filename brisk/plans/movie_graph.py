"""The movie / actor / director graph: typed vertices and edges, degrees,
profits of actors' films, and centralities inside an ego graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.operators import graph
from brisk.operators.aggregate import arg_max
from brisk.session import cut_lineage
from brisk.sources.tables import load

CENTER = "A85"  # default ego-graph centre vertex
RADIUS = 3
PREFIX = {"actor": "A", "director": "D"}


def _prefix(role: F.Column) -> F.Column:
    return F.when(role == "actor", F.lit("A")).when(role == "director", F.lit("D"))


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (movie_id, person_id, type) of actor and director credits whose
    movie is in the catalogue."""
    movies = load(spark, data_dir, "movies").select("movie_id")
    credits = load(spark, data_dir, "credits").where(F.col("role").isin(*PREFIX))
    return (
        credits.join(movies, "movie_id", "left_semi")
        .select("movie_id", "person_id", _prefix(F.col("role")).alias("type"))
        .distinct()
    )


def typed_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies ('M' + id), actors ('A' + id) and directors ('D' + id)."""
    movies = load(spark, data_dir, "movies").select(
        F.concat(F.lit("M"), F.col("movie_id").cast("string")).alias("vertex_id"),
        F.lit("M").alias("type"),
        F.col("movie_id").alias("source_id"),
        F.lit(None).cast("string").alias("name"),
    )
    credits = load(spark, data_dir, "credits").where(F.col("role").isin(*PREFIX))
    people = credits.groupBy(_prefix(F.col("role")).alias("type"), "person_id").agg(
        F.max("person_name").alias("name")
    )
    people = people.select(
        F.concat("type", F.col("person_id").cast("string")).alias("vertex_id"),
        "type",
        F.col("person_id").alias("source_id"),
        "name",
    )
    return movies.unionByName(people)


def typed_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One undirected edge per (movie, person) credit: src the movie vertex,
    dst the person vertex, type the person's type."""
    return _links(spark, data_dir).select(
        F.concat(F.lit("M"), F.col("movie_id").cast("string")).alias("src"),
        F.concat("type", F.col("person_id").cast("string")).alias("dst"),
        "type",
    )


def _graph(spark: SparkSession, data_dir: str):
    vertices = typed_graph_vertices(spark, data_dir)
    pairs = typed_graph_edges(spark, data_dir).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    return vertices, pairs


def movie_graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct neighbours of every vertex; 0 for vertices without edges."""
    vertices, pairs = _graph(spark, data_dir)
    deg = graph.degrees(pairs, vertices.select(F.col("vertex_id").alias("id"), "type"))
    return deg.select(F.col("id").alias("vertex_id"), "type", F.col("degree").cast("bigint"))


def max_degree_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex type, the vertex with most neighbours (ties to smallest id)."""
    best = arg_max(movie_graph_degrees(spark, data_dir), "degree", "vertex_id", group=["type"])
    return best.select("type", "vertex_id", "degree")


def _profits(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "movies").select(
        "movie_id", (F.col("revenue") - F.col("budget")).alias("profit")
    )


def _actors(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_graph_vertices(spark, data_dir).where(F.col("type") == "A").select("vertex_id", "source_id")


def actor_total_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor, the summed profit (revenue - budget) of their distinct films;
    unknown profits add nothing."""
    films = _links(spark, data_dir).where(F.col("type") == "A").join(_profits(spark, data_dir), "movie_id")
    sums = films.groupBy("person_id").agg(F.sum("profit").alias("total_profit"))
    return _actors(spark, data_dir).join(
        sums, F.col("source_id") == F.col("person_id"), "left"
    ).select("vertex_id", F.coalesce("total_profit", F.lit(0)).cast("bigint").alias("total_profit"))


def actor_peak_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor, the greatest running profit over their films in id order
    (an unknown profit counts as 0)."""
    films = (
        _links(spark, data_dir)
        .where(F.col("type") == "A")
        .join(_profits(spark, data_dir), "movie_id")
        .select("person_id", "movie_id", F.coalesce("profit", F.lit(0)).alias("profit"))
    )
    peaks = graph.running_peak(films, "person_id", "movie_id", "profit")
    return _actors(spark, data_dir).join(
        peaks, F.col("source_id") == F.col("person_id"), "left"
    ).select("vertex_id", F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak_profit"))


def _ego(spark: SparkSession, data_dir: str, center: str, radius: int):
    vertices, pairs = _graph(spark, data_dir)
    pairs = cut_lineage(pairs)
    ids = vertices.select(F.col("vertex_id").alias("id"))
    members = graph.ego(ids, graph.adjacency(pairs), center, radius, materialised=True)
    inner = cut_lineage(graph.induced_pairs(pairs, members))
    return vertices, members, inner


def ego_network(spark: SparkSession, data_dir: str, center: str = CENTER, radius: int = RADIUS) -> DataFrame:
    """Vertices within ``radius`` hops of ``center``, with type and hops."""
    vertices, members, _ = _ego(spark, data_dir, center, radius)
    return members.join(vertices, members["id"] == vertices["vertex_id"]).select(
        "vertex_id", "type", "hops"
    )


def ego_network_edges(spark: SparkSession, data_dir: str, center: str = CENTER, radius: int = RADIUS) -> DataFrame:
    """The ego graph's edges: every edge with both ends inside it."""
    _, _, inner = _ego(spark, data_dir, center, radius)
    return inner.select(F.col("a").alias("src"), F.col("b").alias("dst"))


def ego_closeness(spark: SparkSession, data_dir: str, center: str = CENTER, radius: int = RADIUS) -> DataFrame:
    """Closeness of every ego vertex, distances measured inside the ego graph."""
    _, members, inner = _ego(spark, data_dir, center, radius)
    score = graph.closeness(members.select("id"), graph.adjacency(inner))
    return score.select(F.col("id").alias("vertex_id"), "closeness")


def ego_betweenness(spark: SparkSession, data_dir: str, center: str = CENTER, radius: int = RADIUS) -> DataFrame:
    """Betweenness of every ego vertex, paths counted inside the ego graph."""
    _, members, inner = _ego(spark, data_dir, center, radius)
    score = graph.betweenness(members.select("id"), graph.adjacency(inner))
    return score.select(F.col("id").alias("vertex_id"), "betweenness")


def _central_directors(spark: SparkSession, data_dir: str, center: str, radius: int) -> DataFrame:
    vertices, members, inner = _ego(spark, data_dir, center, radius)
    adj = graph.adjacency(inner)
    ids = members.select("id")
    scores = (
        graph.closeness(ids, adj).select("id", F.lit("closeness").alias("measure"), F.col("closeness").alias("score"))
        .unionByName(
            graph.betweenness(ids, adj).select(
                "id", F.lit("betweenness").alias("measure"), F.col("betweenness").alias("score")
            )
        )
    )
    directors = vertices.where(F.col("type") == "D")
    scored = scores.join(directors, scores["id"] == directors["vertex_id"]).select(
        "measure", "vertex_id", F.col("source_id").alias("person_id"), "score", "name"
    )
    # scores are sums of doubles in no fixed order, so equal ones can differ in
    # their last digits; twelve digits decide before the id does
    scored = scored.withColumn("rounded", F.format_string("%.11e", "score").cast("double"))
    best = arg_max(scored, "rounded", "vertex_id", group=["measure"], payload=["person_id", "score", "name"])
    return best.drop("rounded")


def most_central_directors(
    spark: SparkSession, data_dir: str, center: str = CENTER, radius: int = RADIUS
) -> DataFrame:
    """The director with the greatest closeness and the one with the greatest
    betweenness inside the ego graph of ``center``."""
    return _central_directors(spark, data_dir, center, radius).select(
        "measure", "vertex_id", "person_id", "score", "name"
    )


def movie_graph_report(spark: SparkSession, data_dir: str, center: str = CENTER) -> DataFrame:
    """Best-connected actor, most profitable actor, and the most central
    directors around ``center``, one row per question."""
    names = typed_graph_vertices(spark, data_dir).select("vertex_id", "name")
    degree = arg_max(
        movie_graph_degrees(spark, data_dir).where(F.col("type") == "A"), "degree", "vertex_id"
    ).select(F.lit("max_degree_actor").alias("question"), "vertex_id", F.col("degree").cast("double").alias("value"))
    profit = arg_max(actor_total_profit(spark, data_dir), "total_profit", "vertex_id").select(
        F.lit("max_profit_actor").alias("question"), "vertex_id", F.col("total_profit").cast("double").alias("value")
    )
    central = _central_directors(spark, data_dir, center, RADIUS).select(
        F.concat("measure", F.lit("_director")).alias("question"), "vertex_id", F.col("score").alias("value")
    )
    rows = degree.unionByName(profit).unionByName(central)
    return rows.join(names, "vertex_id", "left").select("question", "vertex_id", "name", "value")


# DuckDB statements over views named ``movies`` and ``credits``.
_LINKS = """
(SELECT DISTINCT c.movie_id, c.person_id, CASE c.role WHEN 'actor' THEN 'A' ELSE 'D' END AS type
 FROM credits c SEMI JOIN movies m ON c.movie_id = m.movie_id
 WHERE c.role IN ('actor', 'director'))
"""
_VERTICES = """
(SELECT 'M' || movie_id AS vertex_id, 'M' AS type, movie_id AS source_id FROM movies
 UNION ALL
 SELECT DISTINCT CASE role WHEN 'actor' THEN 'A' ELSE 'D' END || person_id,
        CASE role WHEN 'actor' THEN 'A' ELSE 'D' END, person_id
 FROM credits WHERE role IN ('actor', 'director'))
"""
TYPED_GRAPH_VERTICES_SQL = f"""
SELECT v.vertex_id, v.type, v.source_id,
       (SELECT max(person_name) FROM credits c
        WHERE v.type <> 'M' AND c.person_id = v.source_id
          AND c.role = CASE v.type WHEN 'A' THEN 'actor' ELSE 'director' END) AS name
FROM {_VERTICES} v
"""
TYPED_GRAPH_EDGES_SQL = f"SELECT 'M' || movie_id AS src, type || person_id AS dst, type FROM {_LINKS}"
MOVIE_GRAPH_DEGREES_SQL = f"""
WITH e AS (SELECT 'M' || movie_id AS src, type || person_id AS dst FROM {_LINKS}),
     d AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM e UNION ALL SELECT dst FROM e) GROUP BY id)
SELECT v.vertex_id, v.type, coalesce(d.degree, 0) AS degree FROM {_VERTICES} v LEFT JOIN d ON d.id = v.vertex_id
"""
MAX_DEGREE_BY_TYPE_SQL = f"""
WITH g AS ({MOVIE_GRAPH_DEGREES_SQL})
SELECT type, vertex_id, degree FROM (
  SELECT *, row_number() OVER (PARTITION BY type ORDER BY degree DESC, vertex_id) AS rn FROM g) WHERE rn = 1
"""
ACTOR_TOTAL_PROFIT_SQL = f"""
WITH a AS (SELECT DISTINCT person_id FROM credits WHERE role = 'actor'),
     s AS (SELECT l.person_id, sum(m.revenue - m.budget) AS p
           FROM {_LINKS} l JOIN movies m USING (movie_id) WHERE l.type = 'A' GROUP BY l.person_id)
SELECT 'A' || a.person_id AS vertex_id, CAST(coalesce(s.p, 0) AS BIGINT) AS total_profit
FROM a LEFT JOIN s USING (person_id)
"""
ACTOR_PEAK_PROFIT_SQL = f"""
WITH a AS (SELECT DISTINCT person_id FROM credits WHERE role = 'actor'),
     r AS (SELECT l.person_id,
                  sum(coalesce(m.revenue - m.budget, 0)) OVER (PARTITION BY l.person_id ORDER BY l.movie_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
           FROM {_LINKS} l JOIN movies m USING (movie_id) WHERE l.type = 'A'),
     p AS (SELECT person_id, max(run) AS peak FROM r GROUP BY person_id)
SELECT 'A' || a.person_id AS vertex_id, CAST(coalesce(p.peak, 0) AS BIGINT) AS peak_profit
FROM a LEFT JOIN p USING (person_id)
"""
