"""Session helpers: building a session and finding shared scratch space.

Jobs that write intermediate or output tables put them under the session's
checkpoint directory, which on a cluster is a shared, fault-tolerant folder
(HDFS, object storage). A machine-local temporary folder is used only when
the session runs in local mode and no checkpoint directory is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SCRATCH_SUBDIR = "shopfloor"


# State store that keeps streaming state on local disk instead of the JVM
# heap, for de-duplication and aggregation state that outgrows memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# All stores of an executor share one bounded buffer outside its heap.
_DISK_STATE = {STATE_STORE: ROCKSDB_STATE_STORE, "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true"}


def build_session(
    app_name: str = "shopfloor",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    rocksdb_state: bool = False,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution stays on so that shuffle partitions coalesce, skewed
    join partitions split and rebalanced writes even out at run time.
    ``rocksdb_state`` keeps the state of every stream in RocksDB, not only
    that of the streams whose state grows with their keys.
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
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf[STATE_STORE] = ROCKSDB_STATE_STORE
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting one only if unset.

    The cluster names its shared folder in ``spark.checkpoint.dir``. When
    neither that setting nor ``SparkContext.setCheckpointDir`` has named one,
    a local session gets a fresh temporary folder; a cluster session raises,
    because a machine-local folder would not survive the loss of a node.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for "
                "checkpoints and intermediate tables"
            )
        configured = tempfile.mkdtemp(prefix="shopfloor-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint directory.

    The folder is not created; writers create it. Each call returns a new
    path, so concurrent or repeated runs never collide.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{_SCRATCH_SUBDIR}/{label}-{uuid.uuid4().hex[:12]}"


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run.

    Uses the Hadoop filesystem of the path, so it works on local disks, HDFS
    and object stores alike. Callers pass only paths they obtained from
    ``scratch_path``.
    """
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on its filesystem."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``; none if it does not exist."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Give a folder its final name in one step; an existing target is refused."""
    hadoop_path, fs = _hadoop_path(spark, src)
    target, _ = _hadoop_path(spark, dst)
    if fs.exists(target) or not fs.rename(hadoop_path, target):
        raise RuntimeError(f"could not rename {src} to {dst}")


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, as state that grows with its keys outgrows the heap.

    A state store that the session itself names is kept. A stream that
    restarts goes on with the store of its checkpoint.
    """
    named = {key: spark.conf.get(key, None) for key in _DISK_STATE}
    chosen = {} if named[STATE_STORE] else {k: v for k, v in _DISK_STATE.items() if named[k] is None}
    for key, value in chosen.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in chosen:
            spark.conf.unset(key)


def same_location(a: str, b: str) -> bool:
    """True when two folder paths name the same place or one contains the other."""

    def norm(p: str) -> str:
        if p.startswith("file:"):
            p = p[len("file:"):]
            while p.startswith("//"):
                p = p[1:]
        return os.path.normpath(p) if "://" not in p else p.rstrip("/")

    na, nb = norm(a), norm(b)
    return na == nb or na.startswith(nb.rstrip("/") + "/") or nb.startswith(na.rstrip("/") + "/")


def mark_done(spark: SparkSession, path: str) -> None:
    """Create an empty file, as a sign that what came before it is complete."""
    hadoop_path, fs = _hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()
