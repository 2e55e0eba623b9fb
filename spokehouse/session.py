"""Session settings and shared locations.

The warehouse relies on adaptive query execution: it turns joins against small
dimension tables into broadcast joins once their real size is known, splits
skewed join partitions (one guest customer holds a large share of all sales
lines) and coalesces small shuffle partitions.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for; applied only where the session has not
# chosen otherwise.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # streaming state (per customer, per order and day) lives on local disk, not the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "spokehouse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the warehouse expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``,
    which must be set.  A local session without one gets a folder under its
    warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder beside the checkpoints for one run of a writing job.

    ``spark.spokehouse.root`` overrides the base folder.
    """
    base = spark.conf.get("spark.spokehouse.root", None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/{purpose}/{uuid.uuid4().hex}"


def source_root(spark: SparkSession, purpose: str, source: str) -> str:
    """The folder where jobs over the tables of ``source`` keep what they publish.

    It is the same for every call, so deliveries and streams go on where they
    stopped.  It lies under ``spark.spokehouse.root``, or beside the session's
    checkpoints when that is unset.
    """
    base = spark.conf.get("spark.spokehouse.root", None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/{purpose}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for use with local file APIs."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
