"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that disguised words look like plain ones: letters
of other scripts and digits that stand for Latin letters, accents and invisible
characters. All terms are then found in one pass (Aho-Corasick). The score rests
on the weights of the terms found, relative to the length of the text; a term
inside an exception phrase does not count.

Terms, weights, exceptions and the scale of the score are learned from labelled
documents, at most :data:`SAMPLE` of them. A term is listed if a tenth
of the toxic documents have it; rarer ones are chosen one by one for the toxic
documents that no earlier term explains, so words that merely come along in
copies of a toxic text stay out of the lexicon.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heapreplace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.llm.workspace import Workspace
from brisk.session import table_path

#: Labelled documents that a lexicon is learned from, at most.
SAMPLE = 30_000
THRESHOLD = 0.3

#: Cyrillic and Greek letters that look like the Latin letters below them.
_LOOKALIKES = str.maketrans(
    "абвгеѕіјкмнорстухԁԛԝαβεηικνορτυχω",
    "abbresijkmhopctyxdqwabenikvoptuxw",
)
#: Digits and signs used as letters. The digit 1 stands for i as well as l, so
#: both letters fold to i.
_DIGITS = {"0": "o", "1": "i", "l": "i", "|": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
_SIGNS = {"$": "s", "@": "a", "!": "i"}
_SIGN_IN_WORD = re.compile(r"[$@!](?=[a-z0-9])")


class _Fold(dict):
    """Character table made as characters are met: letters and digits stay,
    marks and invisible characters go, everything else is a space."""

    def __missing__(self, code: int) -> str | None:
        char = chr(code)
        kind = unicodedata.category(char)
        out = _DIGITS.get(char) or char.translate(_LOOKALIKES)
        self[code] = None if kind in ("Mn", "Cf") else out if kind[0] in "LN" or char == "|" else " "
        return self[code]


_FOLD = _Fold()


def fold(text: str) -> str:
    """``text`` in plain lower-case letters, with a space at both ends."""
    text = text.lower() if text.isascii() else unicodedata.normalize("NFKD", text).lower()
    if "$" in text or "@" in text or "!" in text:
        text = _SIGN_IN_WORD.sub(lambda m: _SIGNS[m[0]], text)
    return f" {text.translate(_FOLD)} "


@dataclass
class Lexicon:
    """Terms start with a space and so match at the start of a word; those that
    also end with one match whole words only."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    scale: tuple[float, float] = (-4.0, 8.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found


def strength(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weights of the terms in a folded text relative to its length; of terms
    that start at one place the heaviest counts."""
    hits: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (size, weight) in automaton.iter(text) if len(automaton) else ():
        start = end - size + 1
        if weight is None:
            spared.append((start, end))
        else:
            hits[start] = max(weight, hits.get(start, 0.0))
    if spared:
        hits = {at: w for at, w in hits.items() if not any(a <= at < b for a, b in spared)}
    return float(np.log1p(100 * sum(hits.values()) / (10 + text.count(" "))))


def _terms(text: str) -> set[str]:
    """The words of a folded text, whole and by their first 4 to 7 letters."""
    words = set(text.split())
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in range(4, min(len(w), 7) + 1)}


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update(_terms(fold(text)))
    terms = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in counts)], names=["term", "clean", "toxic"]
    )


def _choose(documents: list[list[str]], odds: dict[str, float], least: int) -> list[str]:
    """Terms that each explain at least ``least`` toxic documents which the
    terms before them do not; of equally good ones the longest."""
    where = defaultdict(list)
    for i, terms in enumerate(documents):
        for term in terms:
            where[term].append(i)
    left = {t: len(docs) for t, docs in where.items() if len(docs) >= least}
    order = sorted(left, key=lambda t: (len(t), t), reverse=True)
    best = [(-left[t] * odds[t], i) for i, t in enumerate(order)]
    heapify(best)
    explained: set[int] = set()
    chosen = []
    while best:
        value, i = best[0]
        term = order[i]
        if left[term] < least:
            heappop(best)
        elif value != -left[term] * odds[term]:  # some of its documents were explained since
            heapreplace(best, (-left[term] * odds[term], i))
        else:
            heappop(best)
            chosen.append(term)
            for doc in set(where[term]) - explained:
                explained.add(doc)
                for other in documents[doc]:
                    if other in left:
                        left[other] -= 1
    return chosen


def _frequent(share: dict[str, float]) -> list[str]:
    """Terms in at least a tenth of the toxic documents; of a word and its
    beginnings the longest that is about as frequent."""
    out: list[str] = []
    longer: dict[str, float] = {}  # the largest share of a listed term by its beginnings
    for term in sorted((t for t, s in share.items() if s >= 0.1), key=len, reverse=True):
        if longer.get(term, 0.0) <= 0.8 * share[term]:
            out.append(term)
            for n in range(5, 9):  # a space and 4 to 7 letters
                longer[term[:n]] = max(share[term], longer.get(term[:n], 0.0))
    return out


def _phrases(text: str, automaton: ahocorasick.Automaton) -> set[str]:
    """The words around each term found, as phrases that could be exceptions."""
    out = set()
    for end, (size, _) in automaton.iter(text) if len(automaton) else ():
        start = end - size + 1
        stop = text.index(" ", start + 1)
        before, after = text.rfind(" ", 0, start), text.find(" ", stop + 1)
        if before >= 0 and start - before > 1:
            out.add(text[before : stop + 1])
        if after > stop + 1:
            out.add(text[start : after + 1])
    return out


def _calibrate(x: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a weak penalty."""
    design, w = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (p - toxic) + 0.01 * w
        w -= np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), slope)
    return float(w[0]), float(w[1])


def learn(labelled: DataFrame) -> Lexicon:
    """A lexicon from ``labelled`` (text, toxic 0 or 1), which should be a
    sample of bounded size, as that of :func:`learn_from_tables`."""
    work = Workspace(labelled.sparkSession, "toxicity")
    rows = work.save(labelled.where("toxic IN (0, 1) AND text IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic")), "sample")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return Lexicon({})
    least = max(3, toxic // 1000)
    counts = rows.mapInArrow(_count_terms, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    found = counts.withColumn("odds", odds).where((F.col("toxic") >= least) & (odds > 3)).collect()
    weights = {r["term"]: r["odds"] for r in found}
    frequent = _frequent({r["term"]: r["toxic"] / toxic for r in found})
    explained = set(frequent)

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [weights.keys() & _terms(fold(t)) for t in batch.column("text").to_pylist()]
            rest = [sorted(t) for t in terms if t and explained.isdisjoint(t)]
            yield pa.RecordBatch.from_arrays([pa.array(rest, pa.list_(pa.string()))], names=["terms"])

    rest = [r["terms"] for r in rows.where("toxic = 1").mapInArrow(matched, "terms array<string>").collect()]
    lexicon = Lexicon({t: weights[t] for t in [*frequent, *_choose(rest, weights, least)]})

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            pairs = zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True)
            yield pa.RecordBatch.from_pylist(
                [{"phrase": p, "toxic": y} for t, y in pairs for p in _phrases(fold(t), automaton)], pa.schema([("phrase", pa.string()), ("toxic", pa.int32())])
            )

    phrases = rows.mapInArrow(around, "phrase string, toxic int").groupBy("phrase").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
    lexicon.exceptions = [r["phrase"] for r in phrases.where("n >= 5 AND toxic = 0").select("phrase").collect()]
    points = rows.mapInArrow(_strengths(lexicon, "toxic"), "toxic int, strength double").toPandas()
    lexicon.scale = _calibrate(points["strength"].to_numpy(), points["toxic"].to_numpy())
    return lexicon


def _strengths(lexicon: Lexicon, carry: str):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            values = [strength(fold(t.as_py()), automaton) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(carry), pa.array(values, pa.float64())], names=[carry, "strength"])

    return task


def score(df: DataFrame, lexicon: Lexicon, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Rows (row, score): every row of ``df`` as a struct of its columns (or
    those in ``carry``) and its toxicity from 0 to 1. A null text counts as
    empty, and an empty one scores as a text without any listed term."""
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in carry or df.columns]).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = rows.schema["row"].dataType.simpleString()
    base, slope = lexicon.scale
    scored = rows.mapInArrow(_strengths(lexicon, "row"), f"row {kind}, strength double")
    return scored.select("row", (1 / (1 + F.exp(-(F.lit(base) + F.lit(slope) * F.col("strength"))))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A quarter of the ids that no lexicon is learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def learn_from_tables(spark: SparkSession, data_dir: str, sample: int = SAMPLE) -> Lexicon:
    """A lexicon from the labelled documents that are not held out; of more
    than ``sample``, those with the smallest hashed ids. These labels are few
    enough to be sent to every task, so no text is moved."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return learn(docs.join(F.broadcast(labels), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labels."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    scored = score(docs, learn_from_tables(spark, data_dir), carry=["doc_id"])
    return scored.select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def keep_clean(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without those that score at or above the threshold."""
    return score(docs, lexicon).where(F.col("score") < THRESHOLD).select("row.*")
