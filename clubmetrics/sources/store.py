"""Versioned folders on the cluster file system: each write is a new numbered version, and readers
take the newest version whose write completed (Spark's committer writes _SUCCESS last).

This gives an atomic replace without ever overwriting or deleting the data being read: a job
that stops mid-write leaves an unfinished version that readers skip, and a restart writes the
next number.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v-(\d{6,})(-[0-9a-f]+)?$")
SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under path; empty when path does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def complete_from(spark: SparkSession, written: str, path: str) -> str:
    """Move the folder written, which may be missing for want of rows, to path and mark it as complete."""
    fs, target = _fs(spark, path)
    source = _fs(spark, written)[1]
    moved = fs.rename(source, target) if fs.exists(source) else fs.mkdirs(target)
    if not moved:
        raise OSError(f"cannot move {written} to {path}")
    fs.create(_fs(spark, f"{path}/{SUCCESS_MARKER}")[1], False).close()
    return path


def versions(spark: SparkSession, root: str) -> list[tuple[int, str, bool]]:
    """(number, path, complete) per version under root, oldest first."""
    out = []
    for name in list_dir(spark, root):
        m = _VERSION.match(name)
        if m:
            path = f"{root.rstrip('/')}/{name}"
            out.append((int(m.group(1)), path, path_exists(spark, f"{path}/{SUCCESS_MARKER}")))
    return sorted(out)


def latest_complete(spark: SparkSession, root: str) -> str | None:
    names = sorted((int(m.group(1)), name) for name in list_dir(spark, root) if (m := _VERSION.match(name)))
    paths = (f"{root.rstrip('/')}/{name}" for _, name in reversed(names))
    return next((path for path in paths if path_exists(spark, f"{path}/{SUCCESS_MARKER}")), None)


def next_version_path(spark: SparkSession, root: str) -> str:
    """A new version's path. Its name ends in a random part, so two runs at once that count the same
    versions still write to folders of their own."""
    existing = versions(spark, root)
    n = existing[-1][0] + 1 if existing else 1
    return f"{root.rstrip('/')}/v-{n:06d}-{uuid.uuid4().hex}"


def publish_parquet(
    df: DataFrame, root: str, partition_by: str | None = None
) -> str:
    """Write df as the next version under root; returns the version's path."""
    path = next_version_path(df.sparkSession, root)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return path
