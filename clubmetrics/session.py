"""Session settings the jobs are designed for.

Adaptive execution re-plans at runtime: it broadcasts a join side that turns out small, splits a
skewed join partition (a shared store card can carry a large share of all sale lines, and NULL
join keys all hash to one partition), and coalesces small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.files.maxPartitionBytes": "256MB",
    "spark.sql.parquet.filterPushdown": "true",
}

#: Sale lines that one task of a join or an aggregation should meet at most.
LINES_PER_TASK = 1_000_000
LEAST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
LEAST_SPLITS = "spark.sql.files.minPartitionNum"


def deal_out_lines(spark: SparkSession, lines: int) -> None:
    """Raise the session's numbers of shuffle partitions and of file splits where so many sale lines need more of them.

    With a fixed number, each task sorts and groups a share of the lines that grows with the tables, and so does its memory.
    A higher number that the session already has stays. Adaptive execution still merges partitions of small tables, but not those
    of the lines, which are short and would come together by the million. The same holds for splits of files, which else
    have a fixed size in bytes: one can hold many million short rows, which its task groups before any shuffle."""
    needed = -(-lines // LINES_PER_TASK)
    if needed > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", str(needed))
    if needed > int(spark.conf.get(LEAST_PARTITIONS, None) or 1):
        spark.conf.set(LEAST_PARTITIONS, str(needed))
    if needed > int(spark.conf.get(LEAST_SPLITS, None) or spark.sparkContext.defaultParallelism):
        spark.conf.set(LEAST_SPLITS, str(needed))


def builder(app_name: str = "clubmetrics") -> SparkSession.Builder:
    """A session builder with the recommended settings; add master and cluster options."""
    b = SparkSession.builder.appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b
