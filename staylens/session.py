"""Session construction and shared work folders.

Jobs that write intermediate tables, models or streaming checkpoints need a
folder every executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; this module reads it from the session and only makes
a private folder when the session runs in local mode and names none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job in this library relies on.  Adaptive execution
# coalesces small shuffle partitions, splits skewed join partitions (one
# listing can hold a tenth of all reviews) and turns joins into broadcasts
# when a side turns out small at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle output is coalesced to partitions of about 128 MB by size,
    # not by the number of cores, so a large cluster does not get thousands
    # of tiny tasks and a small one does not get oversized partitions.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (visit counts per guest and district) grows with the
    # data; RocksDB keeps it on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "staylens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    ``master`` and ``shuffle_partitions`` are left to the cluster's defaults
    when not given.  Size shuffle partitions so that one partition of the
    largest shuffle (the reviews join) stays around 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on
    the context).  In local mode, when neither is set, a private folder is
    made and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # The context appends a random sub-folder; its parent is the root.
        return os.path.dirname(current.rstrip("/"))
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder")
        configured = tempfile.mkdtemp(prefix="staylens-")
    sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the shared root, one per call."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
