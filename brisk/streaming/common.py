"""Stream sources, the per-batch upsert sink, and reading the current table."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from brisk.operators.aggregate import latest_per_key
from brisk.session import scratch_path

BATCH = "_batch"


def file_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet file stream over a folder (new files are new input), or over a
    single file named by ``path``."""
    source = path
    if path.endswith(".parquet") and os.path.isfile(path):
        head, name = os.path.split(path)
        source = f"{head}/{{{name}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def work_folders(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    """(output, checkpoint) folders: under ``work_dir`` when given, so a rerun
    resumes from saved progress, else fresh ones in the checkpoint root."""
    base = work_dir or scratch_path(spark, name)
    return f"{base.rstrip('/')}/table", f"{base.rstrip('/')}/checkpoint"


def run_upserts(
    updates: DataFrame,
    output: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
):
    """Start the streaming aggregation ``updates`` in update mode, or, with
    ``reduce``, a stream without state of which each micro-batch is reduced by
    itself.

    Every micro-batch's changed rows are written to their own folder
    ``_batch=<id>``, replacing it, so a batch replayed after a failure writes
    the same rows again instead of appending duplicates. With
    ``available_now`` the query processes everything present and stops.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = reduce(batch) if reduce else batch
        rows.write.mode("overwrite").parquet(f"{output}/{BATCH}={batch_id}")

    writer = (
        updates.writeStream.outputMode("append" if reduce else "update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _snapshot_root(output: str) -> str:
    return f"{output.rstrip('/')}_snapshots"


def _latest_snapshot(spark: SparkSession, output: str) -> int | None:
    try:
        snaps = spark.read.parquet(_snapshot_root(output))
    except AnalysisException:
        return None
    row = snaps.select("upto").distinct().agg(F.max("upto")).collect()[0][0]
    return None if row is None else int(row)


def written(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The newest snapshot's rows (if there is one) and those of the batches
    written after it, each with the number of its batch."""
    upto = _latest_snapshot(spark, output)
    parts = []
    if upto is not None:
        snap = spark.read.parquet(_snapshot_root(output)).where(F.col("upto") == upto)
        parts.append(snap.withColumn(BATCH, F.lit(upto)).drop("upto"))
    try:
        batches = spark.read.parquet(output)
        if upto is not None:
            batches = batches.where(F.col(BATCH) > upto)
        parts.append(batches)
    except AnalysisException:
        pass
    if not parts:
        return spark.createDataFrame([], f"{schema}, {BATCH} int")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    return rows


def current(
    spark: SparkSession, output: str, keys: Sequence[str], values: Sequence[str], schema: str,
    order: Sequence[str] = (BATCH,),
) -> DataFrame:
    """The table as of the last batch: each key's row from its latest batch, or
    the greatest in ``order`` over all batches.

    Reads the newest snapshot (if any) and only the batches written after it,
    so the work does not grow with the number of batches once snapshots are
    taken (see :func:`compact`)."""
    rows = written(spark, output, schema)
    return latest_per_key(rows, keys, order, [v for v in values if v not in order]).select(*keys, *values)


def compact(
    spark: SparkSession, output: str, keys: Sequence[str], values: Sequence[str], schema: str,
    order: Sequence[str] = (BATCH,), merge: Callable[[DataFrame], DataFrame] | None = None,
) -> int | None:
    """Write the current table as a snapshot covering every batch so far
    (``<output>_snapshots/upto=<batch>``); nothing is deleted. Returns the
    batch id covered, or None when there is nothing to compact. ``merge`` makes
    the table from all written rows where these add up instead of replacing
    each other."""
    try:
        last = spark.read.parquet(output).agg(F.max(BATCH)).collect()[0][0]
    except AnalysisException:
        return None
    if last is None or last == _latest_snapshot(spark, output):
        return None
    table = merge(written(spark, output, schema)) if merge else current(spark, output, keys, values, schema, order)
    table.write.mode("overwrite").parquet(f"{_snapshot_root(output)}/upto={int(last)}")
    return int(last)


def run_to_end(
    updates: DataFrame, output: str, checkpoint: str, reduce: Callable[[DataFrame], DataFrame] | None = None
) -> None:
    """Process all input available now, then return."""
    query = run_upserts(updates, output, checkpoint, available_now=True, reduce=reduce)
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc

