"""Long passages that several documents share, in full length.

A passage counts if no longer one around it is held by as many documents. So it
can only start where the words before it differ from place to place, and only
end where the words after it do. The search works on such places alone:

1. Every run of ``min_words`` words contains the smallest hashed half-length run
   in it, and equal runs contain equal ones. Documents that share none of these
   selected hashes share no passage, which settles most of a corpus cheaply.
2. Around shared hashes, all runs of ``min_words`` words are counted. They tell
   where a passage can start and end, and by how many documents it is held at most.
3. From each start, passages grow end by end while enough documents hold them.

Only passages held by at least ``least`` documents are followed; this bound is
lowered until the wanted number of passages is found. Words are named by 128-bit
hashes, and the name of any passage comes from two overlapping power-of-two
blocks, so naming one costs the same at every length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brisk.session import written_step

#: Ends that a passage is tried with in the first step; later steps try twice as many each.
FIRST = 8
_SLICE = 1 << 17  # rows that a task hands on at a time
_WORD = r"[^ \t\n\r\f]+"
_DOC = ["doc_id", "text_hash"]
_NAME = ["words", "a", "b"]


def _hashes(text: str) -> np.ndarray:
    """Two hashes of every word, as two rows; none is zero."""
    digests = b"".join(xxhash.xxh3_128_digest(word) for word in re.findall(_WORD, text))
    return np.frombuffer(digests, np.uint64).reshape(-1, 2).T | np.uint64(1)


def _mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = left * np.uint64(0x9E3779B97F4A7C15) + right
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(29))


def _names(hashes: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Names of the passages of ``size`` words from ``start`` on, as two rows."""
    out, level, reach = np.zeros((2, len(start)), np.uint64), hashes, 1
    while (size >= reach).any():
        here = np.flatnonzero((size >= reach) & (size < 2 * reach))
        out[:, here] = _mix(level[:, start[here]], level[:, start[here] + size[here] - reach])
        level = _mix(level[:, :-reach], level[:, reach:])
        reach *= 2
    return out


def _selected(hashes: np.ndarray, min_words: int) -> np.ndarray:
    """For each run of ``min_words`` words the smallest name of a half-length
    run in it."""
    half = (min_words + 1) // 2
    at = np.arange(hashes.shape[1] - half + 1)
    names = _names(hashes, at, np.full(len(at), half))[0]
    return np.lib.stride_tricks.sliding_window_view(names, min_words - half + 1).min(1)


def _task(rows):
    """Spark task: ``rows(document)`` yields columns for each document; they are
    handed on in batches of bounded size."""

    def batch(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
        joined = {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
        return pa.RecordBatch.from_pydict({n: c.view(np.int64) if c.dtype == np.uint64 else c for n, c in joined.items()})

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, count = [], 0
        for documents in batches:
            for i in range(documents.num_rows):
                document = {name: documents.column(name)[i] for name in documents.schema.names}
                for part in rows(document):
                    size = len(next(iter(part.values())))
                    key = {name: np.full(size, document[name].as_py(), np.int64) for name in _DOC}
                    parts.append(key | part)
                    count += size
                    if count >= _SLICE:
                        yield batch(parts)
                        parts, count = [], 0
        if parts:
            yield batch(parts)

    return task


def _around(hashes: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> dict[str, np.ndarray]:
    """The words before and after passages; zero at the edges of the text."""
    edged = np.concatenate([[np.uint64(0)], hashes[0], [np.uint64(0)]])
    return {"before": edged[start], "after": edged[start + size + 1]}


def _runs(docs: DataFrame, min_words: int) -> DataFrame:
    """All runs of ``min_words`` words that may occur in another document."""

    def select(document):
        hashes = _hashes(document["text"].as_py())
        if hashes.shape[1] >= min_words:
            yield {"selected": np.unique(_selected(hashes, min_words))}

    def place(document):
        hashes = _hashes(document["text"].as_py())
        shared = document["shared"].values.to_numpy().view(np.uint64)
        at = np.flatnonzero(np.isin(_selected(hashes, min_words), shared))
        yield {"at": at, "run": _names(hashes, at, np.full(len(at), min_words))[0], **_around(hashes, at, min_words)}

    selected = written_step(docs.mapInArrow(_task(select), "doc_id long, text_hash long, selected long"))
    shared = written_step(selected.groupBy("selected").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("selected"))
    shared = selected.join(shared, "selected").groupBy(*_DOC).agg(F.collect_set("selected").alias("shared"))
    return written_step(docs.join(shared, _DOC).mapInArrow(_task(place), "doc_id long, text_hash long, at long, run long, before long, after long"))


def _grow(min_words: int, least: int, begin: int, width: int):
    """For one document, its passages from each listed start to the ends number
    ``begin`` to ``begin + width`` after it."""

    def rows(document):
        marks = document["marks"].values
        at, held, starts, stops = (marks.field(n).to_numpy(zero_copy_only=False) for n in ("at", "documents", "starts", "stops"))
        order = np.argsort(at)
        order = order[held[order] >= least]
        at, starts, stops = at[order], starts[order], stops[order]
        gaps = np.flatnonzero(np.diff(at) != 1)
        reach = at[np.append(gaps, len(at) - 1)][np.searchsorted(gaps, np.arange(len(at)))] if len(at) else at
        if document["listed"].is_valid:
            starts = starts & np.isin(at, document["listed"].values.to_numpy())
        first, reach, ends = at[starts], reach[starts], at[stops]
        low = np.searchsorted(ends, first) + begin
        count = np.clip(np.searchsorted(ends, reach, side="right") - low, 0, width)
        first, low, count = first[count > 0], low[count > 0], count[count > 0]
        if not len(first):
            return
        hashes = _hashes(document["text"].as_py())
        parts = np.searchsorted(np.cumsum(count), np.arange(_SLICE, count.sum(), _SLICE))
        for some in np.split(np.arange(len(first)), np.unique(parts)):
            which = np.repeat(some, count[some])
            nth = np.arange(len(which)) - np.repeat(np.cumsum(count[some]) - count[some], count[some])
            start = first[which]
            size = ends[low[which] + nth] - start + min_words
            a, b = _names(hashes, start, size)
            yield {"at": start, "words": size, "a": a, "b": b, **_around(hashes, start, size), "last": nth == width - 1}

    return rows


def _held_by(marked: DataFrame, min_words: int, least: int) -> tuple[DataFrame, DataFrame]:
    """The passages in full length that at least ``least`` documents hold, and
    all places of passages looked at."""
    source, begin, width = marked.withColumn("listed", F.lit(None).cast("array<bigint>")), 0, FIRST
    places = passages = None
    while True:
        kind = "doc_id long, text_hash long, at long, words long, a long, b long, before long, after long, last boolean"
        rows = written_step(source.mapInArrow(_task(_grow(min_words, least, begin, width)), kind))
        # a passage by itself (side 0), with the word before it (1) and with the word after it (2)
        sides = F.array(*[F.struct(F.lit(i).alias("side"), w.alias("word")) for i, w in enumerate((F.lit(0).cast("long"), F.col("before"), F.col("after")))])
        wider = rows.select(*_NAME, "doc_id", F.struct(*_DOC, "at").alias("place"), F.inline(sides)).where("side = 0 OR word <> 0")
        counts = wider.groupBy(*_NAME, "side", "word").agg(F.count_distinct("doc_id").alias("n"), F.min("place").alias("place"))
        held = counts.groupBy(*_NAME).agg(
            F.max(F.when(F.col("side") == 0, F.col("n"))).alias("documents"),
            F.coalesce(F.max(F.when(F.col("side") > 0, F.col("n"))), F.lit(0)).alias("wider"),
            F.min("place").alias("place"),
        )
        held = written_step(held.where(F.col("documents") >= least))
        full = held.where("wider < documents").drop("wider")
        places, passages = (rows, full) if places is None else (places.unionByName(rows), passages.unionByName(full))
        listed = rows.where("last").join(held, _NAME, "left_semi").groupBy(*_DOC).agg(F.collect_set("at").alias("listed"))
        listed = written_step(listed)
        if listed.isEmpty():
            return passages, places
        source, begin, width = marked.join(listed, _DOC), begin + width, width * 2


def repeated_passages(docs: DataFrame, min_words: int = 50, top: int = 100) -> DataFrame:
    """The ``top`` passages of at least ``min_words`` words that most documents
    of ``docs`` (doc_id, text) hold: rank, passage, words, documents, doc_ids.

    Words are divided by white space, whose kind and amount do not matter, and
    are compared exactly. A passage that is part of a longer one held by as many
    documents is left out. Ties go to the passage with more words, then to the
    smallest in byte order. Rows with one id are one document; rows without an
    id or a text hold nothing. The result is empty if nothing is shared. Its
    lists of ids are the only values that grow with the corpus.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    runs = _runs(docs, min_words)
    varied = lambda side: (F.min(side) != F.max(side)) | F.max(F.col(side) == 0)
    counts = runs.groupBy("run").agg(F.count_distinct("doc_id").alias("documents"), varied("before").alias("starts"), varied("after").alias("stops"))
    counts = written_step(counts.where("documents > 1"))
    marks = runs.join(counts, "run").groupBy(*_DOC).agg(F.collect_set(F.struct("at", "documents", "starts", "stops")).alias("marks"))
    marked = written_step(docs.join(marks, _DOC))

    considered = top
    while True:
        most = counts.where("starts").select("documents").orderBy(F.desc("documents")).limit(considered)
        number, least = most.agg(F.count(F.lit(1)), F.min("documents")).first()
        least = least if number == considered else 2
        passages, places = _held_by(marked, min_words, least)
        if least == 2 or passages.count() >= top:
            break
        considered *= 4

    # texts are needed to order passages that tie at the last place, so all of these are read
    size = F.struct("documents", "words")
    last = passages.select(size.alias("size")).orderBy(F.desc("size")).limit(top).agg(F.min("size")).first()[0] or (0, 0)
    chosen = passages.where(size >= F.struct(*[F.lit(n).cast("long").alias(c) for n, c in zip(last, ("documents", "words"))])).select(*_NAME, "documents", "place.*")
    words = F.slice(F.regexp_extract_all("text", F.lit(f"({_WORD})")), (F.col("at") + 1).cast("int"), F.col("words").cast("int"))
    texts = chosen.join(marked, _DOC).select(*_NAME, "documents", F.array_join(words, " ").alias("passage")).dropDuplicates(_NAME)
    order = [F.desc("documents"), F.desc("words"), F.asc("passage")]
    ranked = written_step(texts.orderBy(*order).limit(top).withColumn("rank", F.row_number().over(Window.orderBy(*order))))
    holders = places.join(ranked.select("rank", *_NAME), _NAME).groupBy("rank").agg(F.sort_array(F.collect_set("doc_id")).alias("doc_ids"))
    return ranked.join(holders, "rank").select("rank", "passage", "words", "documents", "doc_ids").orderBy("rank")
