"""Session settings and the shared working folder of a session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming window state lives in RocksDB (off the JVM heap, spilling to local disk),
    # and each checkpoint uploads only the changes of its batch.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "rillet", **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_RUN_ID = uuid.uuid4().hex[:12]


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of this session.

    Uses the folder the cluster names in ``spark.checkpoint.dir``.  Only a
    local session without one gets a private temporary folder; a cluster
    session without one is an error, because a machine-local folder does not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillet-ckpt-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def workspace(spark: SparkSession, *parts: str) -> str:
    """A folder for tables this process writes, under the checkpoint folder.

    The folder is unique to this process, so jobs may replace what they wrote
    there earlier in the same run without touching anything else.
    """
    base = checkpoint_dir(spark).rstrip("/") + f"/rillet-{_RUN_ID}"
    return "/".join([base, *parts]) if parts else base


def output(spark: SparkSession, out: str | None, *parts: str) -> tuple[str, str]:
    """Where a job writes, and with which save mode.

    A path the caller names is never replaced: writing to it fails if it exists.
    Without one the job writes to its own folder of this process's workspace,
    which it may replace when run again.
    """
    if out:
        return out, "errorifexists"
    return workspace(spark, *parts), "overwrite"
