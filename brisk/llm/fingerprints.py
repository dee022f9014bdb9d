"""Fingerprints of texts that stay alike when a part of the text changes.

A hash of the last seven bytes decides where a text is cut, so an insertion
moves cuts only near itself (context-triggered piecewise hashing, Kornblum
2006). Each chunk gives one of 64 letters, and the letters in order are the
signature. The block size, a power of two, is how far cuts lie apart on average.
It follows the length of the text, so that signatures have a few dozen letters.
A fingerprint holds a second signature at twice the block size: texts whose
block sizes differ by one step can still be compared.
"""

from __future__ import annotations

from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brisk.llm.workspace import Workspace

LETTERS = ascii_letters + digits + "+/"
#: Letters of a signature: as expected at most, at least, and the limit, at
#: which the last letter stands for all of the remaining text.
USUAL, FEWEST, MOST = 48, 16, 64
#: Letters in a row that two signatures must share to be alike at all.
SHARED = 7
_WINDOW = 7
_SLICE = 1 << 20


def _cuts(data: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ends of chunks at block size 2**scale, and the hashes found there; a
    chunk ends at the larger block size too if its hash is in the lower half."""
    ends, hashes = [], []
    limit = np.uint64(1 << 32 - scale)
    for begin in range(0, len(data), _SLICE):
        part = data[max(0, begin - _WINDOW + 1) : begin + _SLICE]
        if begin == 0:
            part = np.concatenate([np.zeros(_WINDOW - 1, np.uint8), part])
        count = len(part) - _WINDOW + 1
        value = np.zeros(count, np.uint64)
        for i in range(_WINDOW):
            value <<= np.uint64(8)
            value |= part[i : i + count]
        value *= np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value >>= np.uint64(32)
        at = np.flatnonzero(value < limit)
        ends.append(at + begin + 1)
        hashes.append(value[at])
    return np.concatenate(ends), np.concatenate(hashes)


def _signature(text: memoryview, ends: np.ndarray) -> str:
    edges = [0, *ends[: MOST - 1].tolist()]
    if edges[-1] < len(text):
        edges.append(len(text))
    return "".join(LETTERS[xxhash.xxh32_intdigest(text[a:b]) & 63] for a, b in zip(edges, edges[1:]))


def fingerprint_bytes(text: bytes) -> str:
    """``scale:signature:signature at twice the block size``."""
    if not text:
        return "0::"
    data, view = np.frombuffer(text, np.uint8), memoryview(text)
    scale = max(0, (-(-len(text) // USUAL) - 1).bit_length())
    ends, hashes = _cuts(data, scale)
    while len(ends) < FEWEST and scale:
        scale -= 1
        ends, hashes = _cuts(data, scale)
    coarse = ends[hashes < np.uint64(1 << 31 - scale)]
    return f"{scale}:{_signature(view, ends)}:{_signature(view, coarse)}"


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; null texts count as empty."""

    @F.arrow_udf("string")
    def task(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_bytes(t.as_py()) for t in texts], pa.string())

    return task(F.coalesce(text, F.lit("")).cast("binary"))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: one less the edit distance
    of their signatures at a block size that both have, by the longer one. It
    is 0 without such a block size, or if they share no ``SHARED`` letters in a
    row (or the whole of a shorter signature)."""
    scale, fine, coarse = ([F.split(x, ":")[i] for x in (a, b)] for i in range(3))

    def alike(x: Column, y: Column) -> Column:
        shorter, longer = F.least(F.length(x), F.length(y)), F.greatest(F.length(x), F.length(y))
        row = F.least(shorter, F.lit(SHARED))
        common = F.exists(F.sequence(F.lit(1), F.length(x) - row + 1), lambda i: y.contains(F.substring(x, i, row)))
        return F.when((shorter > 0) & common, 1 - F.levenshtein(x, y) / longer).otherwise(0.0)

    step = scale[0].cast("int") - scale[1].cast("int")
    return (
        F.when(a == b, 1.0)
        .when(step == 0, F.greatest(alike(*fine), alike(*coarse)))
        .when(step == 1, alike(fine[0], coarse[1]))
        .when(step == -1, alike(coarse[0], fine[1]))
        .otherwise(0.0)
    )


def version_report(df: DataFrame) -> DataFrame:
    """For every text (doc_id, text, edited, next_id) its fingerprint and that
    of its edited version, and how much its own is like that one and like the
    fingerprint of the text ``next_id``. Null texts count as empty; a
    ``next_id`` that is missing leaves ``near_next`` null."""
    work = Workspace(df.sparkSession, "fingerprints")
    rows = work.save(
        df.select(
            "doc_id",
            "next_id",
            F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("n_chars"),
            F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("fingerprint"),
            fingerprint(F.col("edited")).alias("edited_fingerprint"),
        ),
        "rows",
    )
    # ids that occur more than once are compared with one of their rows
    others = rows.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    return rows.join(others, "next_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        F.when(F.col("next_fingerprint").isNotNull(), likeness(F.col("fingerprint"), F.col("next_fingerprint"))).alias("near_next"),
    )
