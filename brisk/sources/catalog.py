"""Catalog registration of file-backed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)


def check_columns(spark: SparkSession, path: str, ddl: str, fmt: str = "parquet") -> None:
    """Fail unless the file's column names and types equal the declared ones,
    in the same order."""
    declared = StructType.fromDDL(ddl)
    found = spark.read.format(fmt).load(path).schema
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    have = [(f.name, f.dataType.simpleString()) for f in found.fields]
    if want != have:
        raise ValueError(f"columns of {path} are {have}, expected {want}")


def register_table(
    spark: SparkSession,
    name: str,
    ddl: str,
    location: str,
    comment: str,
    fmt: str = "parquet",
) -> DataFrame:
    """``CREATE TABLE IF NOT EXISTS`` an external table over ``location`` with
    the declared columns and a comment, then read it back.

    A table that exists under the name is never changed. If it lies over other
    files, a warning is logged and the files at ``location`` are returned as
    they are, so the result always holds what was asked for.
    """
    check_columns(spark, location, ddl, fmt)
    if spark.catalog.tableExists(name):
        described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        current = next((r.data_type for r in described if r.col_name == "Location"), "")
        wanted = location if ":/" in location else f"file:{location}"
        if current.replace(":///", ":/").rstrip("/") != wanted.replace(":///", ":/").rstrip("/"):
            log.warning("table %s lies over %s; reading %s without it", name, current, location)
            return spark.read.format(fmt).schema(ddl).load(location)
        return spark.table(name)
    quoted = comment.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {fmt} "
        f"COMMENT '{quoted}' LOCATION '{location}'"
    )
    return spark.table(name)
