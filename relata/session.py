"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this library assumes: ANSI arithmetic, adaptive
# execution with skew-join splitting, UTC as the session time zone, and the
# RocksDB state store, which keeps large streaming state off the JVM heap.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "relata",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or return a session with the library's defaults.

    On a cluster, leave ``master`` unset so the launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only
    when that setting is absent in a local session (a test, a laptop) is a
    fresh temporary folder made and registered; a cluster session without
    the setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach; "
                               "a machine-local folder would lose checkpoints with its executor")
        configured = tempfile.mkdtemp(prefix="relata-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of one job under the shared folder.

    ``run`` defaults to a fresh id, so repeated runs never collide; pass a
    fixed value when a rerun must find the output of the earlier run.
    """
    return f"{shared_dir(spark)}/relata/{job}/{run or uuid.uuid4().hex}"


def sizing_conf(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                min_partitions: int = 8) -> dict[str, str]:
    """Partition settings that keep each task near ``partition_bytes``.

    Scans split files at ``partition_bytes``; shuffles start with enough
    partitions for the whole input at that size (the largest a shuffle in
    these jobs carries, since every join side and aggregate input is a
    projection of the scanned tables), and adaptive execution coalesces the
    small ones and splits skewed ones.  Pass the result as ``conf`` to
    :func:`build_session` or set it on a running session.
    """
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }
