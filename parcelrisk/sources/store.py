"""Versioned table folders.

A job that "replaces" a table writes a new version folder beside the earlier
ones instead of deleting them, and readers take the newest complete version.
A half-written version (no success marker, e.g. after a lost driver) is never
read, so a rerun simply writes another version.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from parcelrisk.session import _is_local, _local_path, is_complete

_PREFIX = "version-"


def list_children(spark: SparkSession, location: str) -> list[str]:
    """Names of the entries directly under ``location`` (empty when it does not exist)."""
    if _is_local(location):
        local = _local_path(location)
        return sorted(os.listdir(local)) if os.path.isdir(local) else []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def new_version_path(location: str) -> str:
    """A fresh, time-ordered version folder under ``location``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{location.rstrip('/')}/{_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, location: str, marker: str = "") -> str | None:
    """Path of the newest complete version under ``location``, or None.

    A version is complete when the Spark write of ``marker`` (a part written
    last, relative to the version folder; by default the folder itself) finished.
    """
    versions = [name for name in list_children(spark, location) if name.startswith(_PREFIX)]
    for name in reversed(versions):
        path = f"{location.rstrip('/')}/{name}"
        if is_complete(spark, f"{path}/{marker}" if marker else path):
            return path
    return None


def write_version(df: DataFrame, location: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as a new version of the table at ``location``; return the version path."""
    path = new_version_path(location)
    df.write.mode("errorifexists").options(**options).format(fmt).save(path)
    return path
