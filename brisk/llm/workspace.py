"""Intermediate tables of operators that need several Spark jobs.

A step's result is written as Parquet to the shared checkpoint folder and read
back, which cuts its lineage: an executor lost later costs only the step at
hand. Tables that no later step reads are removed by :meth:`Workspace.drop`;
those that a returned DataFrame still reads stay in the checkpoint folder.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from brisk.session import scratch_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_cleanup(spark: SparkSession):
    """Let Spark delete each job's shuffle files as soon as the job is over."""
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP, before)


class Workspace:
    """Tables made by one run of one operator, under a folder of its own."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self._made: list[str] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return it as read back."""
        path = f"{self.root}/{name}"
        with _shuffle_cleanup(self.spark):
            df.write.option("compression", "zstd").parquet(path)
        self._made.append(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this workspace wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for name in names:
            self._made.remove(name)
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
