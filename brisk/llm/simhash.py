"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set where over half of the hashes of a text's word
shingles have it, so texts that share most shingles differ in few bits.
Fingerprints are linked when at most ``distance`` bits differ. The 64 bits are
cut into ``distance + 2`` blocks: two linked fingerprints agree on at least two
whole blocks, so joining on every pair of blocks finds all of them, and the
bits that differ are counted afterwards.

Equal fingerprints count as one. Where very many different fingerprints share
their blocks, pairing them would grow with the square of their number; there
each fingerprint is listed under every value half the distance away instead,
and fingerprints listed under one value are linked. That finds the same groups
with a fixed number of rows per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.llm.components import components
from brisk.llm.workspace import Workspace
from brisk.session import table_path

#: Fingerprints that share two blocks are compared pair by pair up to this
#: many, and through the values between them beyond.
PAIRED = 48
_SLICE = 1 << 16


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """The fingerprint of one text as a signed 64-bit number (0 without words).

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    a text with fewer words than a shingle counts as one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total, bits = len(words) - size + 1, np.zeros(64, np.int64)
    for start in range(0, total, _SLICE):
        part = words[start : start + _SLICE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
        bits += np.add.reduce(np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64), axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > total).view(np.int64)[0])


def _fingerprints(shingle: int):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_buffer().to_pybytes(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_no"), batch.column("row"), pa.array(prints, pa.int64())],
                names=["row_no", "row", "fingerprint"],
            )

    return task


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct 64-bit values ``a`` in
    ``prints`` that differ in at most ``distance`` bits, and no others."""
    edges = [round(i * 64 / (distance + 2)) for i in range(distance + 3)]
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = prints.select(
        "a",
        F.posexplode(F.array(*[F.col("a").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("mask", "block"),
    )
    sizes = keys.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keys.join(sizes, ["mask", "block"])

    few = shared.where(F.col("n") <= PAIRED).select("mask", "block", "a")
    pairs = few.join(few.withColumnRenamed("a", "b"), ["mask", "block"]).where("a < b")
    pairs = pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b")

    # values up to half the distance away, the nearer half marked as such
    many = shared.where(F.col("n") > PAIRED).select("a").distinct()
    near, far = distance // 2, (distance + 1) // 2
    flips = [(sum(1 << b for b in bits), r <= near) for r in range(far + 1) for bits in combinations(range(64), r)]
    flips = [(m - (1 << 64) if m >> 63 else m, inner) for m, inner in flips]
    listed = many.select("a", F.explode(F.array(*[F.struct(F.lit(m).cast("long").alias("flip"), F.lit(i).alias("inner")) for m, i in flips])).alias("f"))
    listed = listed.groupBy(F.col("a").bitwiseXOR(F.col("f.flip")).alias("value")).agg(
        F.collect_list("a").alias("all"), F.min(F.when(F.col("f.inner"), F.col("a"))).alias("b")
    )
    between = listed.where("b is not null and size(all) > 1").select(F.explode("all").alias("a"), "b").where("a <> b")
    return pairs.unionByName(between)


def near_duplicates(
    df: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Rows (row_no, row, fingerprint, component_id): every row of ``df`` as a
    struct of its columns (or those in ``carry``), its fingerprint, and the
    smallest id that links lead to, its own included.

    A null text counts as empty. Texts without words have fingerprint 0 and
    are linked like any others. A null id never becomes a component's id
    unless all ids of the component are null."""
    work = Workspace(df.sparkSession, "simhash")
    rows = df.select(
        F.monotonically_increasing_id().alias("row_no"),
        F.struct(*[F.col(f"`{c}`") for c in carry or df.columns]).alias("row"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    kind = rows.schema["row"].dataType.simpleString()
    prints = work.save(rows.mapInArrow(_fingerprints(shingle), f"row_no long, row {kind}, fingerprint long"), "prints")
    classes = work.save(prints.groupBy("fingerprint").agg(F.min(f"row.{id_col}").alias("least")), "classes")
    groups = components(work, work.save(close_links(classes.select(F.col("fingerprint").alias("a")), distance), "close"))
    work.drop("close")
    labelled = classes.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    labels = work.save(labelled.join(ids, "component").select("fingerprint", "component", "component_id"), "labels")
    return prints.join(labels, "fingerprint").select("row_no", "row", "fingerprint", "component", "component_id")


def keep_one(groups: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Of each component in the result of :func:`near_duplicates` the row with
    the smallest id, the first such row where ids repeat; null ids come last."""
    first = groups.groupBy("component").agg(
        F.min(F.struct(F.col(f"row.{id_col}").isNull().alias("no_id"), F.col(f"row.{id_col}").alias("id"), "row_no")).alias("first")
    )
    return groups.join(first.select(F.col("first.row_no").alias("row_no")), "row_no", "left_semi").select("row.*")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word
    shingles, at most two differing bits."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return near_duplicates(docs, carry=["doc_id"]).select(
        "row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
