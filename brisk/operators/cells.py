"""A one-version wide-column table held as a cell DataFrame.

A cell is ``(row_key, family, qualifier)``; its current value is the write
with the greatest ``(ts, seq)``. Gets, puts and scans are bulk operations over
DataFrames instead of single-row calls, so they partition like any other
aggregate: the put is a union plus a max-by per cell, which is associative,
commutative and idempotent (replaying writes, or applying them in another
order, gives the same table).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from brisk.functions.numbers import plain_double_text
from brisk.operators.aggregate import latest_per_key

CELL = ["row_key", "family", "qualifier"]
CELL_COLUMNS = [*CELL, "ts", "seq", "value"]


def _as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return plain_double_text(F.col(name))
    return F.col(name).cast("string")


def bulk_load(
    df: DataFrame, key: str, families: Sequence[str], ts: Column | None = None
) -> DataFrame:
    """One cell per row and non-NULL column of ``families``: the row key is the
    ``key`` column as text, the family the column name, the qualifier empty,
    the value the number as text. All cells of one load share ``ts``
    (default: the query's start time in epoch milliseconds)."""
    stamp = ts if ts is not None else F.unix_millis(F.current_timestamp())
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("family"), _as_text(df, f).alias("value")) for f in families])
    ).alias("cell")
    return (
        df.select(F.col(key).cast("string").alias("row_key"), pairs)
        .where(F.col("cell.value").isNotNull())
        .select(
            "row_key",
            F.col("cell.family").alias("family"),
            F.lit("").alias("qualifier"),
            F.col("cell.value").alias("value"),
            stamp.cast("bigint").alias("ts"),
        )
    )


def current_cells(writes: DataFrame) -> DataFrame:
    """The current version of every cell written in ``writes``."""
    return latest_per_key(writes, CELL, ["ts", "seq"], ["value"])


def put(table: DataFrame, puts: DataFrame) -> DataFrame:
    """Upsert ``puts`` into ``table``, cell by cell: new keys create rows, other
    cells keep their values and timestamps, and an older write loses. Bulk-loaded
    cells have no ``seq``; it then counts as NULL, below every write's."""
    both = [df if "seq" in df.columns else df.withColumn("seq", F.lit(None).cast("bigint")) for df in (table, puts)]
    return current_cells(both[0].select(*CELL_COLUMNS).unionByName(both[1].select(*CELL_COLUMNS)))


def families(cells: DataFrame) -> DataFrame:
    """Each family with its number of distinct cells."""
    return cells.groupBy("family").agg(F.count_distinct("row_key", "qualifier").alias("cells"))


def row_count(cells: DataFrame) -> DataFrame:
    """Number of distinct row keys (rows, not cells or writes)."""
    return cells.agg(F.count_distinct("row_key").alias("row_keys"))


def _restrict(df: DataFrame, col: str, values: Sequence[str] | DataFrame) -> DataFrame:
    if isinstance(values, DataFrame):
        return df.join(values.select(F.col(values.columns[0]).alias(col)).distinct(), col, "left_semi")
    return df.where(F.col(col).isin(list(dict.fromkeys(values))))


def get(
    cells: DataFrame,
    keys: Sequence[str] | DataFrame,
    families_: Sequence[str] | DataFrame | None = None,
) -> DataFrame:
    """Current cells of the given row keys (and families), with timestamps.

    A short list becomes an ``IN`` filter pushed into the scan; a DataFrame of
    keys becomes a semi-join, which Spark broadcasts only when it is small.
    Unknown keys give no rows and repeated keys change nothing.
    """
    hit = _restrict(cells, "row_key", keys)
    if families_ is not None:
        hit = _restrict(hit, "family", families_)
    return current_cells(hit).select(*CELL, "ts", "value")


def write_table(cells: DataFrame, path: str, files: int | None = None) -> None:
    """Write a cell table laid out for key lookups: range-partitioned and
    sorted by row key, with a Parquet bloom filter on ``row_key``, so a get's
    pushed ``IN`` filter skips files and row groups by their statistics."""
    n = files or int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        cells.repartitionByRange(n, "row_key")
        .sortWithinPartitions(*CELL)
        .write.mode("overwrite")
        .option("parquet.bloom.filter.enabled#row_key", "true")
        .parquet(path)
    )
