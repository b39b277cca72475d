"""Where jobs put the files they write: under the cluster's shared checkpoint folder.

The folder comes from the session (spark.checkpoint.dir, or the SparkContext's checkpoint
directory). Reports have a fixed place there, where each export becomes the newest version; other
files go to a fresh, uniquely named subfolder per run, so runs never touch each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path (not yet created) for one run of the named job."""
    return f"{shared_root(spark)}/clubmetrics/{name}-{uuid.uuid4().hex}"


def report_folder(spark: SparkSession, name: str) -> str:
    """Where every run of the named report publishes it (csv_export.current_csv finds the newest)."""
    return f"{shared_root(spark)}/clubmetrics/reports/{name}"
