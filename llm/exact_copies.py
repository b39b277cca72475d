"""Exact copies of documents, found by digest with the most frequent digests handled apart.

Texts are equal when they are identical once every run of ASCII white space is one space. A Misra-Gries
pass over the digests names all that may hold more than one row in FREQUENT. Those are counted exactly, and the row that
stays of each, a table of at most FREQUENT rows, is broadcast: their copies are settled where they
are read. Only the other digests, none of them on many rows, are shuffled. All of it is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.storage import stored, table, whole_rows

#: A digest on more than one row in so many is settled without a shuffle.
FREQUENT = 4096


def text_digest(text: Column) -> Column:
    """SHA-256, in lowercase hex, of a text with each run of white space as one space; null is the empty text."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256)


def _first(*order: str) -> Column:
    """What the first row of a group is found by; null ids come last."""
    return F.struct(F.col("id").isNull().alias("unnamed"), "id", *order)


def frequent_winners(rows: DataFrame, *order: str) -> DataFrame:
    """(digest, first, rows) of digests that many of the rows (id, digest) hold: at most FREQUENT of them.

    first is the row that stays: the one with the smallest id and then the smallest `order` columns.
    """
    candidates = rows.freqItems(["digest"], 1 / FREQUENT).select(F.explode("digest_freqItems").alias("digest"))
    held = rows.join(F.broadcast(candidates), "digest")
    counted = held.groupBy("digest").agg(F.min(_first(*order)).alias("first"), F.count("*").alias("rows"))
    return stored(counted.where("rows > 1"), "frequent")


def label_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, keep_id, group_size, kept, digest) for every row of docs.

    Of equal texts the row with the smallest id stays, and keep_id is its id. A null id is larger than any
    other. Of rows that also repeat the id, one stays. Null texts are equal to empty ones.
    """
    hashed = docs.select(F.col(key).alias("id"), text_digest(F.col(text)).alias("digest"))
    rows = stored(hashed.withColumn("row", F.monotonically_increasing_id()), "digests")
    winners = frequent_winners(rows, "row")
    settled = rows.join(F.broadcast(winners), "digest").select("id", "row", "digest", "first", "rows")
    same = Window.partitionBy("digest")
    others = rows.join(F.broadcast(winners), "digest", "left_anti")
    others = others.select("id", "row", "digest", F.min(_first("row")).over(same).alias("first"), F.count("*").over(same).alias("rows"))
    return settled.unionAll(others).select(
        "id",
        F.col("first.id").alias("keep_id"),
        F.col("rows").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        "digest",
    )


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with one row of each text, the one with the smallest id; null ids come last.

    Copies of a frequent text are dropped where they are read, so that only rows that may stay are shuffled.
    """
    rows = docs.select(whole_rows(docs).alias("whole"), F.col(key).alias("id"), text_digest(F.col(text)).alias("digest"))
    winners = frequent_winners(rows.select("id", "digest")).select("digest", "first")
    met = rows.join(F.broadcast(winners), "digest", "left")
    left = met.where(F.col("first").isNull() | F.col("id").eqNullSafe(F.col("first.id")))
    place = F.row_number().over(Window.partitionBy("digest").orderBy(F.asc_nulls_last("id")))
    return left.withColumn("place", place).where("place = 1").select("whole.*")


def copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its text's digest, how many rows share the text, and which of them stays."""
    return label_copies(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )
