"""Spark session settings and the shared work folder.

Jobs that write channels, checkpoints or result tables put them under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from the
session.  Only a local session without that setting gets a fresh temporary
folder, as in tests; on a cluster a missing setting is an error, because a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

# Settings a session for these jobs should have: UTC clock, adaptive
# execution with skew handling, Arrow transfer for pandas functions, and
# streaming state kept in RocksDB (on local disk, not the JVM heap).  JSON
# objects may repeat a name; the last value counts.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition sizing for an input of ``input_bytes`` on ``total_cores`` cores.

    Scans read splits of ``target_partition_bytes``.  Shuffles start with
    one partition per split of input, at least two and at most ten waves of
    tasks (more reducers would only multiply shuffle blocks; the jobs here
    shuffle a few narrow columns, far less than their input), and adaptive
    execution coalesces small partitions and splits skewed ones.  For 100 TB
    on 1,000 executors of 8 cores this gives 80,000 initial shuffle
    partitions.
    """
    splits = -(-input_bytes // target_partition_bytes)
    partitions = min(max(2 * total_cores, splits), 10 * total_cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(target_partition_bytes // 4),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "streamtally",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local session without one gets a new temporary folder; elsewhere this
    raises, since work files must live in storage every executor shares.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="streamtally-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "streamtally", job, uuid.uuid4().hex[:12])
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Jobs that run Python on executors (pandas functions, sinks, stream
    clients) need ``streamtally`` there.  An installed package already is;
    otherwise the package is zipped once per application and added with
    ``addPyFile``, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc.applicationId in _SHIPPED:
            return
        package = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="streamtally-package-")
        archive = shutil.make_archive(os.path.join(staging, "streamtally"), "zip",
                                      root_dir=os.path.dirname(package), base_dir=os.path.basename(package))
        sc.addPyFile(archive)
        _SHIPPED.add(sc.applicationId)
