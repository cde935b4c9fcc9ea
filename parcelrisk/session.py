"""Spark session defaults and the shared work folder.

Derived tables that several jobs reuse (the order table, the model bundle,
stream outputs) are written under the folder named by ``spark.checkpoint.dir``,
which on a cluster is shared storage. Only when the session names no such
folder (local runs, tests) does the library create a local one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

_LOCAL_WORK_DIRS: dict[int, str] = {}


def local_session(app_name: str = "parcelrisk", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """Build a single-machine session with the settings the library expects."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """Folder for derived tables: the session's checkpoint folder, created locally only if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    key = id(spark.sparkContext)
    if key not in _LOCAL_WORK_DIRS:
        folder = tempfile.mkdtemp(prefix="parcelrisk-")
        spark.sparkContext.setCheckpointDir(folder)
        _LOCAL_WORK_DIRS[key] = folder
    return _LOCAL_WORK_DIRS[key]


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared work folder, row for row in the same partitions."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def _is_local(path: str) -> bool:
    scheme = urlparse(path).scheme
    return scheme in ("", "file")


def _local_path(path: str) -> str:
    return urlparse(path).path if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on the local disk or on the cluster's file system."""
    if _is_local(path):
        return os.path.exists(_local_path(path))
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def fingerprint(spark: SparkSession, paths: list[str], *params: object) -> str:
    """Short stable digest of the files behind ``paths`` (names, sizes, times) and of ``params``.

    A derived table keyed by this digest is rebuilt when an input file is replaced, on any file system.
    """
    digest = hashlib.sha1()
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found, files = fs.listFiles(folder, True), []
        while found.hasNext():
            file = found.next()
            files.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
        digest.update("\n".join(sorted(files)).encode())
    for value in params:
        digest.update(repr(value).encode())
    return digest.hexdigest()[:16]


def derived_path(spark: SparkSession, kind: str, key: str) -> str:
    """Location under the work folder for a derived table of the given kind and key."""
    return f"{work_dir(spark)}/parcelrisk/{kind}-{key}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker exists)."""
    return path_exists(spark, f"{path}/_SUCCESS")
