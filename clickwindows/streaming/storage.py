"""Small file-system helpers for streaming jobs, through Hadoop's FileSystem
so they work on any store the cluster mounts (HDFS, object stores, local)."""

from __future__ import annotations

import re
import time

from pyspark.sql import SparkSession

_BATCH = re.compile(r"^batch_id=(\d+)$")
_RUN = re.compile(r"^run-(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder the caller wrote itself."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)


def _names(spark: SparkSession, folder: str) -> list[str]:
    hpath, fs = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids with a completed output folder (``batch_id=<n>/_SUCCESS``)."""
    ids = []
    for name in _names(spark, folder):
        m = _BATCH.match(name)
        if m and exists(spark, f"{folder}/{name}/_SUCCESS"):
            ids.append(int(m.group(1)))
    return sorted(ids)


def run_id(spark: SparkSession, checkpoint: str) -> int:
    """The run id tied to a checkpoint, created on its first start.

    A new checkpoint (a replay) gets a later id, so its records supersede
    those of earlier runs; a restart on the same checkpoint keeps its id, so
    a re-run batch overwrites its own output.
    """
    for name in _names(spark, checkpoint):
        m = _RUN.match(name)
        if m:
            return int(m.group(1))
    rid = time.time_ns() // 1000
    hpath, fs = _fs(spark, f"{checkpoint}/run-{rid}")
    fs.mkdirs(hpath.getParent())
    fs.createNewFile(hpath)
    return rid
