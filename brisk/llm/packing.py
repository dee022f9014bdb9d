"""Packing tokenised documents into training sequences of one length.

Which lengths share a sequence is decided on the histogram of lengths alone,
which has at most as many rows as a sequence has tokens, however large the
corpus. Pieces longer than a third of a sequence fit at most twice, so they are
matched greedily, the longest with the longest partner that fits. Shorter ones
then go where the remaining gap is tightest. The plan says for every length
which ranks go to which sequences, and a join applies it to the pieces.
"""

from __future__ import annotations

import json
import os
import weakref
from array import array
from bisect import insort
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brisk.llm.workspace import Workspace
from brisk.session import table_path

#: Encoded chunks that a worker remembers.
REMEMBERED = 1 << 19
#: How byte-level tokenizer files of this kind split a text into words.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PLAN = "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, at long"


class SpaceTokenizer:
    """Token ids by a byte-level BPE tokenizer file that starts a word at the
    space before it, so texts can be encoded from space to space and repeated
    chunks looked up. Texts with white space at either end of such a chunk are
    encoded in one go. The file's vocabulary is handed to tiktoken, which gives
    the same ids in less time."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # the file writes bytes that are no printable character as U+0100 and on
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.library = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        # a weak reference, so that the memory goes with the tokenizer, at the end of a task
        self.chunk = lru_cache(REMEMBERED)(partial(SpaceTokenizer._chunk, weakref.proxy(self)))

    def _encode(self, text: str) -> bytes:
        ids = self.library.encode(text, allowed_special="all") if "<|" in text else self.library.encode_ordinary(text)
        return array("I", ids).tobytes()

    def _chunk(self, chunk: str) -> bytes | None:
        return None if not chunk or chunk[0].isspace() or chunk[-1].isspace() else self._encode(" " + chunk)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        first, *rest = text.split(" ")
        chunks = list(map(self.chunk, rest))
        if None in chunks or first[-1:].isspace() or (rest and not first):
            return self._encode(text)
        return b"".join([self._encode(first), *chunks])


def _pieces(path: str, capacity: int, end: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, mark = SpaceTokenizer(path), np.uint32(end).tobytes()
        for batch in batches:
            column, at = batch.column("text"), 0
            while at < batch.num_rows:  # so many texts at a time that the ids stay small
                source, piece, start, ids, size = [], [], [], [], 0
                while at < batch.num_rows and size < 1 << 24:
                    data = tokenizer.encode(column[at].as_py()) + mark
                    first = (len(data) // 4 - 1) % capacity + 1
                    cuts = [0, *range(first, len(data) // 4 + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        source.append(at)
                        piece.append(k)
                        start.append(a)
                        ids.append(data[4 * a : 4 * b])
                    size, at = size + len(data), at + 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").take(pa.array(source)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(ids, pa.binary())],
                    names=["row", "piece", "start", "ids"],
                )

    return task


def token_pieces(
    df: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Rows (row, piece, start, length, ids): the token ids of every text, with
    the id ``end`` after its last, cut into pieces of ``capacity`` tokens if
    there are more; the first piece takes the odd remainder. ``ids`` holds
    little-endian unsigned 32-bit numbers. A null text counts as empty and
    gives the end id alone."""
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in carry or df.columns]).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    kind = rows.schema["row"].dataType.simpleString()
    out = rows.mapInArrow(_pieces(tokenizer, capacity, end), f"row {kind}, piece int, start long, ids binary")
    return out.withColumn("length", (F.octet_length("ids") / 4).cast("long"))


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first rank, last rank, per sequence, first sequence, at):
    pieces of that length with ranks from first to last go to successive
    sequences, so many to each, the first of them at offset ``at``."""
    left = {length: n for length, n in histogram.items() if n}
    used: dict[int, int] = dict.fromkeys(left, 0)
    plan, gaps, sequences = [], [], 0  # gaps: (room, first sequence, count), sorted

    def place(length: int, count: int, each: int, sequence: int, at: int) -> None:
        plan.append((length, used[length], used[length] + count - 1, each, sequence, at))
        used[length] += count
        left[length] -= count

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        if not left[longest]:
            large.pop()
            continue
        partner = next((x for x in reversed(large) if x + longest <= capacity and left[x] > (x == longest)), None)
        count = left[longest]
        if partner is not None:
            count = count // 2 if partner == longest else min(count, left[partner])
        place(longest, count, 1, sequences, 0)
        if partner is not None:
            place(partner, count, 1, sequences, longest)
        if room := capacity - longest - (partner or 0):
            insort(gaps, (room, sequences, count))
        sequences += count

    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            i = next((i for i, gap in enumerate(gaps) if gap[0] >= length), None)
            if i is None:  # open as many new sequences as this length fills
                count = -(-left[length] // (capacity // length))
                insort(gaps, (capacity, sequences, count))
                sequences += count
                continue
            room, first, count = gaps.pop(i)
            each = min(room // length, left[length])
            full = min(count, left[length] // each)
            place(length, full * each, each, first, capacity - room)
            if room > each * length:
                insort(gaps, (room - each * length, first, full))
            if count > full:
                insort(gaps, (room, first + full, count - full))
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` (with a column ``length`` of 1 to ``capacity``) with the
    ``sequence_id`` each goes to and its ``offset`` there, gapless from 0.
    The other columns must not bear these names or start with an underscore."""
    spark = pieces.sparkSession
    work = Workspace(spark, "packing")
    rows = work.save(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    # ranks within a length are counted in buckets, so that a length that very
    # many pieces share is spread over tasks; buckets grow as the root of the rows
    buckets = int(rows.count() ** 0.5 / 4) + 1
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64("_row"), F.lit(buckets)))
    counts = work.save(rows.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("n")), "counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(packing_plan(histogram, capacity), _PLAN)
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_bucket").orderBy("_row")
    ranked = rows.withColumn("_nth", F.row_number().over(within) - 1).join(starts, ["length", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_start") + F.col("_nth")).alias("r")
    fits = F.expr("r.length = p.length AND r._rank BETWEEN p.first_rank AND p.last_rank")
    nth = F.col("_rank") - F.col("p.first_rank")
    return ranked.join(F.broadcast(plan.alias("p")), fits).select(
        *[F.col(f"r.`{c}`") for c in pieces.columns],
        (F.col("p.first_sequence") + F.floor(nth / F.col("p.per_sequence"))).alias("sequence_id"),
        (F.col("p.at") + nth % F.col("p.per_sequence") * F.col("r.length")).alias("offset"),
    )


def packed_documents(df: DataFrame, tokenizer: str | None = None, capacity: int = 2048) -> DataFrame:
    """Where every piece of every document of ``df`` (doc_id, text) goes."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(df, path, capacity, carry=["doc_id"]).select(
        "row.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(pieces, capacity)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed_documents(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
