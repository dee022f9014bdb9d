"""Removal of long byte strings that occur more than once in a corpus.

The question is which positions start a ``length``-byte string that also
starts somewhere else. It is answered by hashes of long strings at positions
selected by content: positions are grouped by the hash of the first half of
their string, positions alone in their group drop out, and the rest are grouped
by the hashes of both halves.

Hashing a string at every byte of a corpus would multiply its size, so only
selected positions are looked at first. The smallest hashed 8-gram in a window of w bytes
depends only on those bytes, so equal strings select equal positions. All
starts that select the same position form a run, and every string starting in
the run contains the ``length - w + 1`` bytes from the selected position on,
the run's core. Per run:

* core unique: no start in it repeats;
* core repeated and the bytes around it equal in another run: every start
  repeats;
* otherwise the run is open, and is looked at again with a narrower window,
  beside one run of every distinct surrounding it could repeat. The last
  window is one byte wide, where a run is a single start.

Groups are counted with partial aggregates and joined back, so a passage that
a third of all documents share never meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.llm.workspace import Workspace
from brisk.session import table_path

#: Window widths, from the first look at whole texts to single starts.
WINDOWS = (160, 16, 1)
_GRAM = 8
_STEP = 1 << 15
_PART = 1 << 22  # bytes of text that a task hands on at a time
_KEY = ["id", "text_hash", "base"]
_RUNS = "id long, text_hash long, base long, open boolean, lo long, hi long, head long, tail long, around long"


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of a string or binary column, and each value's bounds."""
    column = column.cast(pa.large_binary()) if not pa.types.is_string(column.type) else column.cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), bounds


def _selected(data: np.ndarray, window: int) -> np.ndarray:
    """For each start, the position of the smallest hashed 8-gram among the
    next ``window`` positions, the first of equal ones."""
    count = len(data) - _GRAM + 1
    grams = np.zeros(count, np.uint64)
    for i in range(_GRAM):
        grams = (grams << np.uint64(8)) | data[i : i + count]
    grams *= np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(32)
    grams *= np.uint64(0xD6E8FEB86659FD93)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(count, dtype=np.uint64)
    reach = 1
    while reach * 2 <= window:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < window:
        least = np.minimum(least[: len(least) - window + reach], least[window - reach :])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _runs(data: np.ndarray, bounds: np.ndarray, length: int, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of starts with one selected position, in slices of the data:
    (value, first start, last start, selected position)."""
    last = bounds[1:] - length  # last start of each value
    for begin in range(int(bounds[0]), int(bounds[-1]) - length + 1, _STEP):
        end = min(begin + _STEP, int(bounds[-1]) - length + 1)
        if window == 1:
            lo = pick = np.arange(begin, end)
        else:
            pick = _selected(data[begin : end + window + _GRAM - 2], window)[: end - begin] + begin
            cuts = bounds[np.searchsorted(bounds, begin + 1) : np.searchsorted(bounds, end)]
            lo = np.union1d(np.flatnonzero(np.diff(pick)) + begin + 1, np.append(cuts, begin))
            pick = pick[lo - begin]
        hi = np.append(lo[1:] - 1, end - 1)
        value = np.searchsorted(bounds, lo, side="right") - 1
        hi = np.minimum(hi, last[value])
        fits = lo <= hi
        yield value[fits], lo[fits], hi[fits], pick[fits]


def _split(length: int, window: int):
    """Spark task: rows (id, text_hash, base, open, data) to runs with names
    of the core's halves and of the bytes around the core."""
    core = length - window + 1
    half = (core + 1) // 2
    name = xxhash.xxh3_64_intdigest

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("data")
            data, bounds = _bytes(column)
            if not len(data):
                continue
            view = memoryview(data)
            for value, lo, hi, pick in _runs(data, bounds, length, window):
                names = np.array(
                    [
                        (
                            name(view[p : p + half]),
                            name(view[p + half : p + core]),
                            name(view[p + core : h + length], name(view[l:p], p - l)) if window > 1 else 0,
                        )
                        for p, l, h in zip(pick.tolist(), lo.tolist(), hi.tolist(), strict=True)
                    ],
                    dtype=np.uint64,
                ).reshape(-1, 3)
                at = pa.array(value)
                base = batch.column("base").take(at)
                start = bounds[value] - base.to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(at),
                        batch.column("text_hash").take(at),
                        base,
                        batch.column("open").take(at),
                        pa.array(lo - start),
                        pa.array(hi - start),
                        *(pa.array(names[:, i].astype(np.int64)) for i in range(3)),
                    ],
                    names=["id", "text_hash", "base", "open", "lo", "hi", "head", "tail", "around"],
                )

    return task


def _ranked(work: Workspace, runs: DataFrame, name: str, *pair: str) -> DataFrame:
    """Rank runs by ``pair`` and keep those that share their rank with another
    run and of which at least one is still open. ``same`` tells that the bytes
    around all of them are equal. The ranks are written first: Spark splits the
    partition of a rank that very many runs share only if both sides of the
    join are read as they are."""
    ranks = (
        runs.groupBy(*pair)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max("open").alias("any_open"),
            F.min(F.xxhash64("id", "text_hash", "lo")).alias("next_rank"),
            (F.min("around") == F.max("around")).alias("same"),
        )
        .where("n > 1 and any_open")
        .select(*pair, "next_rank", "same")
    )
    kept = runs.drop("same").join(work.save(ranks, f"{name}_ranks"), list(pair))
    kept = work.save(kept.drop("rank").withColumnRenamed("next_rank", "rank"), name)
    work.drop(f"{name}_ranks")
    return kept


def _cut(length: int):
    """Spark task: the bytes that the strings of each listed run cover."""
    kind = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("base", pa.int64()), ("open", pa.bool_()), ("data", pa.binary())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for i in range(batch.num_rows):
                data = batch.column("data")[i].as_buffer()
                key, text_hash, base = (batch.column(n)[i].as_py() for n in _KEY)
                for run in batch.column("runs")[i]:
                    lo, hi = run["lo"].as_py(), run["hi"].as_py()
                    rows.append((key, text_hash, lo, run["open"].as_py(), data[lo - base : hi - base + length].to_pybytes()))
                    size += len(rows[-1][-1])
                    if size > _PART:  # a text can have very many runs
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)

    return task


def _keyed(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with the key (id, text_hash), under which only equal rows meet."""
    return df.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"),
        F.xxhash64(F.col(id_col), F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
        F.col(text_col).alias("data"),
        F.struct(*[F.col(f"`{c}`") for c in df.columns if c != text_col]).alias("row"),
    )


def repeated_starts(work: Workspace, texts: DataFrame, length: int) -> DataFrame:
    """Runs (id, text_hash, lo, hi) of starts of repeated ``length``-byte
    strings in ``texts`` (id, text_hash, data)."""
    source = texts.select("id", "text_hash", F.lit(0).cast("long").alias("base"), F.lit(True).alias("open"), "data")
    found = None
    for level, window in enumerate(WINDOWS):
        runs = work.save(source.mapInArrow(_split(length, window), _RUNS), f"runs{level}")
        half = _ranked(work, runs, f"half{level}", "head")
        work.drop(f"runs{level}")
        full = _ranked(work, half, f"full{level}", "rank", "tail")
        work.drop(f"half{level}")
        mixed = full.where(~F.col("same"))
        classes = mixed.groupBy("rank", "around").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct(*_KEY, "lo", "hi", "open")).alias("run")
        )
        classes = work.save(classes, f"classes{level}")
        repeated = classes.where("n > 1").select("rank", "around")
        whole = full.where("same and open").unionByName(
            mixed.where("open").join(repeated, ["rank", "around"], "left_semi").select(*full.columns)
        )
        whole = work.save(whole.select("id", "text_hash", "lo", "hi"), f"found{level}")
        found = whole if found is None else found.unionByName(whole)
        if window > 1:
            rest = classes.select(
                *[F.col(f"run.{c}").alias(c) for c in _KEY],
                F.struct("run.lo", "run.hi", (F.col("run.open") & (F.col("n") == 1)).alias("open")).alias("run"),
            )
            lists = rest.groupBy(*_KEY).agg(F.collect_list("run").alias("runs"))
            cut = source.select(*_KEY, "data").join(lists, _KEY).mapInArrow(
                _cut(length), "id long, text_hash long, base long, open boolean, data binary"
            )
            source = work.save(cut, f"cut{level}")
            if level:
                work.drop(f"cut{level - 1}")
        work.drop(f"full{level}", f"classes{level}")
    return found


def _kept(length: int, whole_characters: bool):
    """Spark task: each text without the bytes that its listed starts cover."""
    spans_kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def without(text: bytes, merged: list[list[int]]) -> bytes:
        edges = [0, *(x for span in merged for x in span), len(text)]
        text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        return text.decode("utf-8", "ignore").encode() if whole_characters else text

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                kept, spans, size, begin = [], [], 0, at
                while at < batch.num_rows and size < _PART:
                    data, runs = batch.column("data")[at], batch.column("runs")[at]
                    merged: list[list[int]] = []
                    for run in sorted((r["lo"], r["hi"] + length) for r in runs.as_py() or ()):
                        if merged and run[0] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], run[1])
                        else:
                            merged.append(list(run))
                    text = data.as_buffer().to_pybytes() if data.is_valid else None
                    kept.append(without(text, merged) if merged else text)
                    spans.append([{"start": a, "stop": b} for a, b in merged])
                    size, at = size + len(text or b""), at + 1
                row = batch.column("row").slice(begin, at - begin)
                yield pa.RecordBatch.from_arrays([row, pa.array(kept, pa.binary()), pa.array(spans, spans_kind)], names=["row", "kept", "spans"])

    return task


def remove_repeats(
    df: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text", whole_characters: bool = False
) -> DataFrame:
    """Each row of ``df`` as a struct ``row`` of its other columns, with
    ``kept`` (binary: the UTF-8 bytes of its text without every byte that lies
    in a ``length``-byte string starting at two or more places of the corpus)
    and ``spans`` (the removed byte ranges).

    Every occurrence is removed, the first included, and overlapping ones
    count; strings never cross from one row to another. A null text repeats
    nothing and stays null, texts shorter than ``length`` stay whole, and
    repeated rows are repeats of each other. With ``whole_characters`` a
    character of which some bytes are removed goes altogether, so that ``kept``
    is valid UTF-8.
    """
    work = Workspace(df.sparkSession, "repeats")
    texts = _keyed(df, id_col, text_col)
    found = repeated_starts(work, texts.select("id", "text_hash", F.coalesce("data", F.lit("")).alias("data")), length)
    lists = found.groupBy("id", "text_hash").agg(F.collect_set(F.struct("lo", "hi")).alias("runs"))
    joined = texts.join(lists, ["id", "text_hash"], "left").select("row", "data", "runs")
    row = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(_kept(length, whole_characters), f"row {row}, kept binary, spans array<struct<start: bigint, stop: bigint>>")


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 400-byte strings leaves of every document:
    its size, the bytes and spans removed, and the SHA-256 of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    kept = F.coalesce("kept", F.lit(b""))
    return remove_repeats(docs).select(
        "row.doc_id",
        (F.octet_length(kept) + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
