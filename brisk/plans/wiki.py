"""Wiki revisions: text extraction and cleaning, tokens, what each revision
changed, links between pages, and a cluster-then-classify experiment on a
sample of revisions."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.functions.edits import shortest_edits
from brisk.functions.text import clean_text, space_tokens, whitespace_words
from brisk.operators.models import decision_tree, random_forest
from brisk.operators.sampling import sample_by_key, split_by_key
from brisk.operators.text import assign_clusters, hashed_tf_idf, kmeans
from brisk.sources.tables import load
from brisk.sources.wiki import revisions

log = logging.getLogger(__name__)

SAMPLE_SEED = 1
SPLIT_SEED = 9
HASH_SLOTS = 1 << 18
REVISION = ["page_id", "rev_id"]
# [[Target]] or [[Target|shown text]]; brackets and line breaks end a link.
LINK = r"\[\[([^\[\]|\n\r]+)(?:\||\]\])"
CHANGES = """
page_id bigint, rev_id bigint, contributor string, words bigint, added bigint, removed bigint,
edits array<struct<kept: int, removed: int, added: array<string>>>
"""


def _has_text():
    return F.col("text").isNotNull() & (F.col("text") != "")


def extracted_revisions(pages: DataFrame) -> DataFrame:
    """Kept revisions with cleaned content: every run of characters outside
    ASCII letters and digits becomes one space."""
    revs = revisions(pages)
    return revs.where(_has_text()).select(*REVISION, clean_text("text").alias("content"))


def skipped_revisions(pages: DataFrame) -> DataFrame:
    """Number of revisions skipped for NULL or empty text."""
    return revisions(pages).agg(F.count_if(F.col("text").isNull() | (F.col("text") == "")).alias("skipped"))


def wiki_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """page_id, rev_id and cleaned content of every revision with text."""
    return extracted_revisions(load(spark, data_dir, "wiki_pages"))


def wiki_skipped_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of revisions skipped by the extraction for NULL or empty text."""
    return skipped_revisions(load(spark, data_dir, "wiki_pages"))


def wiki_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned revision text lower-cased and split at single spaces."""
    docs = wiki_text_extraction(spark, data_dir)
    return docs.select(*REVISION, space_tokens("content").alias("tokens"))


def _with_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spark task: the shortest edit from ``before`` to ``after`` of each row."""
    names = ["page_id", "rev_id", "contributor", "words", "added", "removed", "edits"]
    step = pa.struct([("kept", pa.int32()), ("removed", pa.int32()), ("added", pa.list_(pa.string()))])
    for batch in batches:
        for i in range(batch.num_rows):  # one revision at a time: texts can be long
            before, after = batch.column("before")[i].as_py(), batch.column("after")[i].as_py()
            edits = shortest_edits(before, after)
            removed = sum(e[1] for e in edits)
            counts = [len(after), len(after) - len(before) + removed, removed]
            steps = [dict(zip(("kept", "removed", "added"), e, strict=True)) for e in edits]
            values = [pa.array([n], pa.int64()) for n in counts] + [pa.array([steps], pa.list_(step))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(i, 1) for c in names[:3]), *values], names=names)


def revision_changes(pages: DataFrame) -> DataFrame:
    """Each revision with text, compared word by word with the one before it in
    its page's list (the first with an empty text): its words, the fewest added
    and removed, and the ``edits`` that make it from the earlier words.

    Neighbours are paired within the page's row. The pairs are then spread over
    all tasks, so that a page with a long history isn't compared by one."""
    kept = pages.select("page_id", F.filter("revisions", lambda r: r["text"] != "").alias("kept"))
    pair = F.transform(
        "kept", lambda r, i: F.struct(r["rev_id"], r["contributor"], F.get("kept", i - 1)["text"].alias("before"), r["text"].alias("after"))
    )
    pairs = kept.select("page_id", F.inline(pair).alias("rev_id", "contributor", "before", "after")).repartition(*REVISION)
    words = [whitespace_words(F.coalesce(c, F.lit(""))).alias(c) for c in ("before", "after")]
    return pairs.select(*REVISION, "contributor", *words).mapInArrow(_with_edits, CHANGES)


def wiki_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every revision with text, and how many it added and removed."""
    return revision_changes(load(spark, data_dir, "wiki_pages")).drop("edits")


def link_targets(pages: DataFrame) -> DataFrame:
    """Per linked title: the pages that link to it in their latest text, all
    their links, and whether a page has the title. ``[[red_fox#Diet|foxes]]``
    links to ``Red fox``."""
    latest = F.try_element_at(F.filter("revisions", lambda r: r["text"] != ""), F.lit(-1))["text"]
    links = pages.select("page_id", F.explode(F.regexp_extract_all(latest, F.lit(LINK), F.lit(1))).alias("link"))
    title = F.trim(F.replace(F.substring_index("link", "#", 1), F.lit("_"), F.lit(" ")))
    target = F.concat(F.upper(F.substring(title, 1, 1)), F.substring(title, 2, 2**31 - 1))
    # by page first, so that the links to a popular title are counted in parts
    per_page = links.select("page_id", target.alias("target")).where("target <> ''").groupBy("target", "page_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_page.groupBy("target").agg(F.count(F.lit(1)).alias("pages"), F.sum("n").alias("links"))
    titles = pages.select(F.col("title").alias("target"), F.lit(True).alias("found")).distinct()
    return counts.join(titles, "target", "left").select("target", "pages", "links", F.coalesce("found", F.lit(False)).alias("has_page"))


def wiki_link_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pages link to each title, and whether it has a page."""
    return link_targets(load(spark, data_dir, "wiki_pages"))


def wiki_cluster_then_classify(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.01,
    k: int = 5,
) -> DataFrame:
    """Cluster a seeded sample of revisions by TF-IDF (k-means), then learn the
    cluster labels with a tree and a forest on a 90/10 split; errors per model.

    In a tiny sample some clusters stay empty. With no training documents every test
    document counts as an error; with no test documents both totals are 0 and
    accuracy is NULL.
    """
    docs = sample_by_key(wiki_tokens(spark, data_dir), fraction, SAMPLE_SEED, REVISION)
    features = hashed_tf_idf(docs, "tokens", HASH_SLOTS).persist()
    labelled = assign_clusters(features, kmeans(features, k, 1))
    labelled = labelled.withColumn("label", F.col("cluster").cast("double"))
    train, test = split_by_key(labelled, [0.9, 0.1], SPLIT_SEED, REVISION)
    train = train.persist()
    can_fit = train.limit(1).count() > 0
    results = []
    for name, estimator in [("tree", decision_tree(10, 100)), ("forest", random_forest(5, 10, 100))]:
        if can_fit:
            scored = estimator.fit(train).transform(test)
        else:
            scored = test.withColumn("prediction", F.lit(-1.0))
        errors, total = scored.agg(
            F.count_if(F.col("label") != F.col("prediction")), F.count(F.lit(1))
        ).first()
        results.append((name, errors, total, 1 - errors / total if total else None))
    train.unpersist()
    features.unpersist()
    return spark.createDataFrame(results, "model string, errors long, total long, accuracy double")


# DuckDB statements over a view named ``wiki_pages``.
_REVISIONS = "(SELECT page_id, unnest(revisions) AS r FROM wiki_pages)"
WIKI_TEXT_EXTRACTION_SQL = f"""
SELECT page_id, r.rev_id AS rev_id, regexp_replace(r.text, '[^0-9a-zA-Z]+', ' ', 'g') AS content
FROM {_REVISIONS} WHERE r.text IS NOT NULL AND r.text <> ''
"""
WIKI_SKIPPED_REVISIONS_SQL = f"""
SELECT count(*) FILTER (WHERE r.text IS NULL OR r.text = '') AS skipped FROM {_REVISIONS}
"""
WIKI_LINK_TARGETS_SQL = r"""
WITH latest AS (SELECT page_id, list_filter(revisions, lambda r: r.text <> '')[-1].text AS text FROM wiki_pages),
     links AS (SELECT page_id, unnest(regexp_extract_all(text, '\[\[([^\[\]|\n\r]+)(?:\||\]\])', 1)) AS link FROM latest),
     titles AS (SELECT page_id, trim(replace(split_part(link, '#', 1), '_', ' '), ' ') AS t FROM links)
SELECT upper(t[1]) || t[2:] AS target, count(DISTINCT page_id) AS pages, count(*) AS links,
       upper(t[1]) || t[2:] IN (SELECT title FROM wiki_pages) AS has_page
FROM titles WHERE t <> '' GROUP BY 1
"""
