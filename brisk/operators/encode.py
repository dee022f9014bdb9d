"""Dense integer codes for values: hash-bucketed indexes for very many values
and byte-ordered category codes for few."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Category dictionaries up to this many entries are broadcast to the join.
BROADCAST_CODES = 100_000


def dense_index(values: DataFrame, col: str, index_col: str = "index", buckets: int | None = None) -> DataFrame:
    """Map every distinct non-NULL value of ``col`` to a distinct int in 0..n-1.

    Values are spread over ``buckets`` by a hash, numbered by sort order inside
    each bucket, and shifted by the sizes of the buckets before them. Every
    step is deterministic, so recomputing any part after a lost executor
    yields the same mapping, and no single task ever sees more than one
    bucket of values. Only the per-bucket sizes (``buckets`` rows) are
    broadcast.
    """
    spark = values.sparkSession
    p = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    bucketed = distinct.withColumn("_bucket", F.pmod(F.xxhash64(col), F.lit(p)))
    ranked = bucketed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(col))
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return ranked.join(F.broadcast(offsets), "_bucket").select(
        col, (F.col("_offset") + F.col("_rank") - 1).cast("int").alias(index_col)
    )


def category_codes(df: DataFrame, col: str, code_col: str = "code") -> tuple[DataFrame, int]:
    """Codes 0..n-1 for the distinct non-NULL values of ``col`` in ascending
    byte order, and n. Meant for category columns with few values."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    codes = distinct.select(
        col, (F.dense_rank().over(Window.orderBy(col)) - 1).cast("int").alias(code_col)
    )
    n = codes.count()
    return codes, n


def nominal(col: Column | str, name: str, num_values: int) -> Column:
    """Mark a coded column as an unordered category with ``num_values`` values,
    so tree learners split it by value sets rather than thresholds."""
    c = F.col(col) if isinstance(col, str) else col
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_values), "name": name}}
    return c.alias(name, metadata=meta)


def encode_categories(
    df: DataFrame, cols: Sequence[str], suffix: str = "_code"
) -> tuple[DataFrame, dict[str, int]]:
    """Replace each text column by its byte-ordered code (NULL stays NULL),
    marked as a nominal attribute. Returns the frame and each column's arity."""
    arities: dict[str, int] = {}
    out = df
    for c in cols:
        codes, n = category_codes(df, c, "_code")
        arities[c] = n
        lookup = F.broadcast(codes) if n <= BROADCAST_CODES else codes
        out = out.join(lookup, c, "left").withColumn(c + suffix, nominal("_code", c + suffix, n)).drop("_code")
    return out, arities
