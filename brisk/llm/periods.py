"""Stretches of text that repeat with a period: "a b a b a b a b".

A run is a stretch of words with smallest period q, at least ``copies`` periods
long, that no neighbouring word extends. Periods are looked for by octave, from
m to 2m - 1 words. For each octave a document is laid out in overlapping tiles
with a boundary every 2m words. A run of four periods or more has a boundary
after which it goes on for two periods, so only periods whose first two copies
follow a boundary matter. Two Z-functions at the boundary, one to each side,
tell how far each of them reaches within the tile.

Tiles know nothing of each other: a tile reports the pieces it sees, keyed by
document and period, and pieces that overlap by a period are stitched. Tiles are
made in the task that solves them, since shuffling them would multiply the text
by the number of octaves. A text shorter than a tile is one tile for all octaves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Words in a tile, unless an octave needs more for eight periods.
TILE = 1 << 18
_PIECES = "id long, text_hash long, period long, start long, stop long"


class Tile:
    """Words as numbers, with names for every stretch of 1, 2, 4, ... of them:
    equal stretches have equal names."""

    def __init__(self, words: np.ndarray, longest: int):
        self.size, self.levels = len(words), [words.astype(np.uint64)]
        self.top = min(self.size, longest).bit_length() - 1  # no text has a longer stretch

    def names(self, level: int) -> np.ndarray:
        while len(self.levels) <= level:
            half, last = 1 << len(self.levels) - 1, self.levels[-1]
            mixed = last[:-half] * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed += last[half:]
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            self.levels.append(mixed ^ (mixed >> np.uint64(32)))
        return self.levels[level]

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on (a < b)."""
        reach = np.zeros(len(a), np.int64)
        for level in range(self.top, -1, -1):
            fits = np.flatnonzero(b + reach + (1 << level) <= self.size)
            names, at = self.names(level), reach[fits]
            reach[fits[names[a[fits] + at] == names[b[fits] + at]]] += 1 << level
        return reach

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words just before ``a`` equal those before ``b`` (a < b)."""
        reach = np.zeros(len(a), np.int64)
        for level in range(self.top, -1, -1):
            fits = np.flatnonzero(a - reach >= 1 << level)
            names, at = self.names(level), reach[fits] + (1 << level)
            reach[fits[names[a[fits] - at] == names[b[fits] - at]]] += 1 << level
        return reach


def _smallest(tile: Tile, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Whether the two copies from ``at`` on have no period that divides theirs."""
    factor = np.zeros(int(period.max(initial=1)) + 1, np.int64)  # smallest prime factors
    for f in range(2, len(factor)):
        if f * f >= len(factor):
            break
        if not factor[f]:
            multiples = factor[f * f :: f]
            multiples[multiples == 0] = f
    factor = np.where(factor == 0, np.arange(len(factor)), factor)
    fine, rest = np.ones(len(at), bool), period.copy()
    while len(which := np.flatnonzero(fine & (rest > 1))):
        part = period[which] // factor[rest[which]]
        fine[which] = tile.after(at[which], at[which] + part) < 2 * period[which] - part
        rest[which] //= factor[rest[which]]
    return fine


def solve(tile: Tile, least: int, first: int, last: int) -> np.ndarray:
    """Rows (period, start, stop): the stretches with a period of ``least`` (a
    power of two) to twice as many words around the boundaries from ``first``
    to ``last``, which lie twice ``least`` apart."""
    names, step = tile.names(least.bit_length() - 1), 2 * least
    rows = max(0, min(-(-(last - first) // step), (len(names) - first) // step))
    grid = names[first : first + rows * step].reshape(rows, step)
    row, column = np.nonzero(grid[:, least:] == grid[:, :1])
    at, period = first + row * step, column + least
    # the last boundary has no whole row of names after it
    if (end := first + rows * step) < min(last, len(names) - least):
        column = np.flatnonzero(names[end + least :] == names[end])
        at, period = np.append(at, np.full(len(column), end)), np.append(period, column + least)
    fits = at + 2 * period <= tile.size
    at, period = at[fits], period[fits]
    twice = names[at + period - least] == names[at + 2 * period - least]
    at, period = at[twice], period[twice]
    fine = _smallest(tile, at, period)
    at, period = at[fine], period[fine]
    start, stop = at - tile.before(at, at + period), at + period + tile.after(at, at + period)
    return np.unique(np.stack([period, start, stop], 1), axis=0)


def pieces(words: np.ndarray, copies: int, shortest: int, longest: int, width: int = TILE) -> Iterator[np.ndarray]:
    """Rows (period, start, stop) seen by each tile of ``words``, in which no
    document has more than ``longest`` words. Pieces that end inside their tile
    and are too short for a run are left out."""
    size, least, tile, held = len(words), 1, None, None
    while max(copies * least, shortest) <= longest:
        step = 2 * least
        span = max(width, 4 * step) // step * step
        for first in range(0, size, span):
            begin, end = max(0, first - step), min(size, first + span + 3 * step)
            if held != (begin, end):
                tile, held = Tile(words[begin:end], longest), (begin, end)
            found = solve(tile, least, first - begin, min(first + span, size) - begin)
            length = found[:, 2] - found[:, 1]
            cut = ((found[:, 1] == 0) & (begin > 0)) | ((found[:, 2] == tile.size) & (end < size))
            found = found[cut | (length >= np.maximum(copies * found[:, 0], shortest))]
            if len(found):
                yield found + [0, begin, begin]
        least = step


def _search(copies: int, shortest: int):
    """Spark task: rows (id, text_hash, data) to the pieces of their runs."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:  # short texts are solved together
                words, sizes, begin = [], [], at
                while at < batch.num_rows and (at == begin or len(words) < TILE // 2):
                    new = batch.column("data")[at].as_py().split()
                    sizes.append(len(new))
                    words += new
                    words.append(b"")  # stands between two texts
                    at += 1
                codes = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
                bounds = np.cumsum(np.array(sizes) + 1)
                codes[bounds - 1] = -1 - np.arange(len(bounds))  # equals no other, so no run crosses it
                for found in pieces(codes, copies, shortest, max(sizes)):
                    text = np.searchsorted(bounds, found[:, 1], side="right")
                    origin = bounds[text] - np.array(sizes)[text] - 1
                    who = pa.array(begin + text)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("id").take(who),
                            batch.column("text_hash").take(who),
                            *(pa.array(x) for x in (found[:, 0], found[:, 1] - origin, found[:, 2] - origin)),
                        ],
                        names=["id", "text_hash", "period", "start", "stop"],
                    )

    return task


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spark task: each text without the words that repeat the first period of
    a run that holds them."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part, kept = batch.slice(at, 256), []
            for data, runs in zip(part.column("data"), part.column("runs"), strict=True):
                words = data.as_py().split()
                for run in runs.as_py() or ():
                    begin, end = run["start"] + run["period"], run["start"] + run["length"]
                    words[begin:end] = [None] * (end - begin)
                kept.append(b" ".join(w for w in words if w is not None))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("runs"), pa.array(kept, pa.binary()).cast(pa.string())], names=["row", "runs", "collapsed"]
            )


def stitch(found: DataFrame, copies: int, shortest: int) -> DataFrame:
    """Whole runs from pieces (id, text_hash, period, start, stop). Two pieces
    with one period that share as many words belong to one run."""
    key = ["id", "text_hash", "period"]
    order = Window.partitionBy(*key).orderBy("start", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = found.withColumn("new", F.coalesce((before - F.col("start") < F.col("period")).cast("int"), F.lit(1)))
    groups = marked.withColumn("nth", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = groups.groupBy(*key, "nth").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    runs = runs.withColumn("length", F.col("stop") - F.col("start"))
    return runs.where(F.col("length") >= F.greatest(F.lit(shortest), copies * F.col("period"))).drop("nth", "stop")


def periodic_runs(df: DataFrame, copies: int = 4, shortest: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``df`` as a struct ``row``, with ``runs`` (start, period,
    length; in words, by start and then period) and ``collapsed``: its words
    joined by single spaces, without those that lie in a run after the first
    period of it.

    Words are what ASCII white space divides; they are compared exactly. A run
    has at least ``copies`` periods (four or more) and ``shortest`` words. Null
    and empty texts have no runs and collapse to an empty text; repeated rows
    and null ids are rows like any other."""
    if copies < 4:
        raise ValueError("runs need four copies or more")
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = df.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64(F.col(id_col), text).alias("text_hash"),  # only equal rows share both
        text.cast("binary").alias("data"),
        F.struct(*[F.col(f"`{c}`") for c in df.columns if c != text_col]).alias("row"),
    )
    found = texts.select("id", "text_hash", "data").mapInArrow(_search(copies, shortest), _PIECES)
    runs = stitch(found, copies, shortest)
    lists = runs.groupBy("id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
    none = F.array().cast("array<struct<start: bigint, period: bigint, length: bigint>>")
    joined = texts.join(lists, ["id", "text_hash"], "left").select("row", "data", F.coalesce("runs", none).alias("runs"))
    kinds = {f.name: f.dataType.simpleString() for f in joined.schema}
    return joined.mapInArrow(_collapse, f"row {kinds['row']}, runs {kinds['runs']}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text) the number of its runs, the longest one, and
    digests of all runs and of the text without their repeats."""
    by_length = lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    rows = periodic_runs(docs.select("doc_id", "text")).withColumn("longest", F.array_max(F.transform("runs", by_length)))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return rows.select(
        "row.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
