"""Sharding by jump consistent hashing.

A row's shard follows from its key and the number of shards alone. No table of ring positions is
kept, and when one shard is appended, rows move only into the new one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from llm.storage import table, whole_rows

#: Each shard numbers its rows in this many parts, so that no task sorts a whole shard.
PARTS = 512


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to shards - 1) of each 64-bit key."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), np.int64)
    jump = np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        share = (1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        jump[moving] = ((shard[moving] + 1) * share).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def _shard_of(shards: int):
    @pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards).astype(np.int32))

    return place


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """rows as a struct column `row`, with `shard`, `grown_shard` and `slot`.

    `grown_shard` is the shard once one more is appended; `slot` numbers the rows of a shard from 0
    without gaps. Rows of the same key, null keys included, share a shard, in an order that follows from their columns.
    """
    plain = [F.col(f"`{f.name}`") for f in rows.schema if f.dataType.typeName() not in ("map", "variant")]
    hashed = rows.select(
        whole_rows(rows).alias("row"),
        F.xxhash64(F.col(key).cast("string")).alias("hash"),
        F.xxhash64(*plain).alias("tie"),
    )
    placed = hashed.withColumn("shard", _shard_of(shards)("hash")).withColumn("part", F.pmod("hash", F.lit(PARTS)))
    sizes = placed.groupBy("shard", "part").count()
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("hash", "tie"))
    # starts has at most shards * PARTS rows, whatever the number of rows
    numbered = placed.withColumn("place", within).join(F.broadcast(starts), ["shard", "part"])
    return numbered.select(
        "row", "shard", _shard_of(shards + 1)("hash").alias("grown_shard"), (F.col("start") + F.col("place") - 1).alias("slot")
    )


def write_shards(rows: DataFrame, path: str, shards: int, key: str = "doc_id") -> None:
    """Write one folder per shard (shard=0, shard=1, ...), large shards as several files."""
    placed = assign_shards(rows, shards, key).select("row.*", F.col("shard").alias("_shard"))
    placed.hint("rebalance", "_shard").write.partitionBy("_shard").parquet(path)


def shard_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, with its stored size and checksum.

    A null text takes no bytes beyond the row's 8 and has a null checksum.
    """
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    )
    placed = assign_shards(docs, shards)
    return placed.select("row.*", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
