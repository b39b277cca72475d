"""Prepare a training corpus: from raw documents to deduplicated, decontaminated, mixed shards.

Every stage takes all rows that the one before it kept and returns documents with their columns; the last adds
each row's shard and its slot there. `run` writes each stage's result to the session's shared folder.

Documents may have more columns, which stay with them. Ids may be null or repeated: rows that differ in their text are documents of
their own. Tables may be empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from llm.contamination import drop_contaminated
from llm.language_id import keep_identified
from llm.mixing import mix_documents
from llm.near_duplicates import drop_near_duplicates
from llm.sharding import assign_shards
from llm.storage import stored, table

SHARDS = 24


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share."""
    return mix_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a shard and a slot in it; they replace columns of these names."""
    kept = [f"row.`{c}`" for c in docs.columns if c.lower() not in ("shard", "slot")]
    return assign_shards(docs, SHARDS).select(*kept, "shard", "slot")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
