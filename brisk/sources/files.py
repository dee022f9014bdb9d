"""Delimited-text sources and report / text-line sinks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str = ",",
    header: bool = False,
    null_value: str | None = None,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Typed read of delimited text with a declared schema.

    With ``header=True`` the header's names are checked against the schema
    (``enforceSchema=False``), so a file whose columns come in another order
    fails instead of being read under the wrong names.
    """
    reader = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("mode", mode)
        .option("escape", '"')
    )
    if header:
        reader = reader.option("enforceSchema", "false")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Quote-aware CSV with a header line. Without a schema every column is a
    string named by the header; with one, the header's names are checked
    against it."""
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("inferSchema", "false")
    )
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: str, multi_line: bool = True) -> DataFrame:
    """CSV files with the columns and types of ``schema``, in that order.

    Header lines, in which every field equals its column's name, are dropped
    wherever they stand. Empty fields are NULL; all other text is kept as it
    is, line breaks within quotes included. For their sake a file is read by
    one task. Without such line breaks, set ``multi_line`` to false: Spark then
    splits a large file over many tasks.
    """
    kinds = StructType.fromDDL(schema)
    rows = (
        spark.read.schema(StructType([StructField(f.name, StringType()) for f in kinds]))
        .option("escape", '"')
        .option("multiLine", str(multi_line).lower())
        .option("lineSep", "\n")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    header = reduce(and_, [F.col(f.name).eqNullSafe(F.lit(f.name)) for f in kinds])
    return rows.where(~header).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in kinds])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a column ``value``."""
    return spark.read.text(path)


def drop_header_rows(df: DataFrame, columns: Sequence[str], token: str | None = None) -> DataFrame:
    """Drop repeated header lines: rows where one of ``columns`` equals the
    header token (its own column name unless ``token`` is given)."""
    cond = None
    for c in columns:
        hit = F.col(c).eqNullSafe(F.lit(token if token is not None else c))
        cond = hit if cond is None else (cond | hit)
    return df.where(~cond) if cond is not None else df


def drop_missing(df: DataFrame, cols: Sequence[str], sentinel: str | None = None) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL or, when given, equals the
    text ``sentinel`` (such as ``NA``)."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull()
        if sentinel is not None:
            ok = ok & (F.col(c).cast("string") != F.lit(sentinel))
        cond = ok if cond is None else cond & ok
    return df.where(cond) if cond is not None else df


def sql_view(df: DataFrame, name: str, query: str, **args) -> DataFrame:
    """Name ``df`` as a temporary view and run ``query`` over it, with named
    parameters (``:name``) bound from ``args``."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query, args=args or None)


def write_report(
    df: DataFrame, path: str, order_by: Sequence[str | Column], header: bool = True, sep: str = "\t"
) -> None:
    """Write a small aggregate as one key-ordered, tab-separated file.

    Only for results whose size is bounded by the number of keys (a report),
    never for row-level data: everything goes through one writer task.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order_by)
        .write.mode("overwrite")
        .option("sep", sep)
        .option("header", str(header).lower())
        .csv(path)
    )


def write_lines(df: DataFrame, line: Column, path: str) -> None:
    """Write one text line per row, in parallel, replacing earlier output."""
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def tuple_line(*cols: str) -> Column:
    """``(a,b)``: the text form of a tuple of columns."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")"))
