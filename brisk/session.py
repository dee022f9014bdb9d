"""Session construction and lineage / scratch-folder helpers."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def get_session(
    app_name: str = "brisk",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with adaptive execution and skew handling on.

    On a cluster leave ``master`` unset so the launcher decides. The number of
    shuffle partitions should be sized so that one partition of the largest
    shuffle fits an executor core's memory (roughly 128-256 MB each); AQE then
    coalesces small ones at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        # streaming state on disk instead of in memory; it can hold every word seen
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # let Spark remove checkpoint files of levels that are no longer referenced
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when the session runs in local mode and nothing is configured is a
    machine-local temporary folder created; on a cluster an unset setting is
    an error, because a machine-local folder would not survive the loss of
    the machine.
    """
    configured = spark.conf.get(_CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{_CHECKPOINT_CONF} is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running iterative jobs"
        )
    folder = tempfile.mkdtemp(prefix="brisk-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    log.warning("no %s configured; using local folder %s", _CHECKPOINT_CONF, folder)
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if spark.sparkContext.getCheckpointDir():
        return
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used between iterations of loops (graph traversal) so that plans do not
    grow with the number of iterations and a lost executor only recomputes
    the last step.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written_step(df: DataFrame) -> DataFrame:
    """``df`` written to a fresh folder under the checkpoint root and read back.

    Like :func:`cut_lineage`, but Spark then knows the result's real size. A
    checkpoint keeps the estimate of the plan it came from, and where a loop
    joins its state with itself, these estimates multiply each round until
    planning alone takes minutes."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/brisk-{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
