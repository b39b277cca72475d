"""A month-partitioned sale-line store filled incrementally by load-time watermark.

Each ingest run appends the lines loaded in [watermark, upto) as one commit folder
(commit=<upto>_<attempt>), partitioned by sale month. The watermark is the largest `upto` of
the complete commits (those with _SUCCESS), so lines and watermark are recorded together in one
atomic step: a run stopped mid-write leaves no complete commit and the store reads as before; a
rerun of a window that already committed finds the watermark past it and adds nothing.

Several windows are written in one pass over the lines, into a folder that readers ignore. Each window's lines then move to
their commit folder, oldest first, and get their _SUCCESS.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from . import store

COMMIT = "commit"
_FMT = "%Y%m%dT%H%M%S%f"


def sale_month_key(date_key) -> F.Column:
    """Partition label of a line: its date key without the day (yyyymm for yyyymmdd keys)."""
    return F.floor(F.col(date_key) / 100).cast("int")


class FactStore:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _commits(self, spark: SparkSession) -> dict[dt.datetime, str]:
        """upto -> chosen complete commit value."""
        out: dict[dt.datetime, str] = {}
        for name in sorted(store.list_dir(spark, self.root)):
            if not name.startswith(f"{COMMIT}="):
                continue
            if not store.path_exists(spark, f"{self.root}/{name}/{store.SUCCESS_MARKER}"):
                continue
            value = name.split("=", 1)[1]
            upto = dt.datetime.strptime(value.split("_", 1)[0], _FMT)
            out.setdefault(upto, value)
        return out

    def watermark(self, spark: SparkSession) -> dt.datetime | None:
        commits = self._commits(spark)
        return max(commits) if commits else None

    def ingest(self, fact: DataFrame, upto: dt.datetime) -> str | None:
        """Append fact lines loaded at or after the watermark and before upto.

        Returns the commit folder, or None when the window is already stored."""
        spark = fact.sparkSession
        mark = self.watermark(spark)
        if mark is not None and upto <= mark:
            return None
        loaded = F.col("etl_loaded_at")
        new = fact.where(loaded < F.lit(upto).cast("timestamp_ntz"))
        if mark is not None:
            new = new.where(loaded >= F.lit(mark).cast("timestamp_ntz"))
        folder = f"{self.root}/{COMMIT}={upto.strftime(_FMT)}_{uuid.uuid4().hex}"
        (
            new.select(*S.FACT_SALES.names)
            .withColumn("sale_month", sale_month_key("dim_date_key"))
            # lines of a month meet in few files; adaptive execution splits a large month
            .hint("rebalance", "sale_month")
            .write.mode("errorifexists")
            .partitionBy("sale_month")
            .parquet(folder)
        )
        return folder

    def ingest_all(self, fact: DataFrame, uptos: Sequence[dt.datetime]) -> list[str]:
        """Append fact lines as one ingest per time of uptos would, reading the fact once.

        Returns the commit folders of the windows that were not stored yet."""
        spark = fact.sparkSession
        mark = self.watermark(spark)
        due = sorted(u for u in set(uptos) if mark is None or u > mark)
        if not due:
            return []
        loaded = F.col("etl_loaded_at")
        names = {u: f"{u.strftime(_FMT)}_{uuid.uuid4().hex}" for u in due}
        commit = F.lit(None).cast("string")
        for upto in reversed(due):
            commit = F.when(loaded < F.lit(upto).cast("timestamp_ntz"), names[upto]).otherwise(commit)
        new = fact if mark is None else fact.where(loaded >= F.lit(mark).cast("timestamp_ntz"))
        waiting = f"{self.root}/_waiting-{uuid.uuid4().hex}"
        (
            new.select(*S.FACT_SALES.names)
            .withColumns({COMMIT: commit, "sale_month": sale_month_key("dim_date_key")})
            .where(F.col(COMMIT).isNotNull())
            .hint("rebalance", COMMIT, "sale_month")
            .write.partitionBy(COMMIT, "sale_month")
            .parquet(waiting)
        )
        return [store.complete_from(spark, f"{waiting}/{COMMIT}={names[u]}", f"{self.root}/{COMMIT}={names[u]}") for u in due]

    def read(self, spark: SparkSession) -> DataFrame:
        """Every stored line (one complete commit per window), in the fact's columns."""
        commits = sorted(self._commits(spark).values())
        if not commits:
            return spark.createDataFrame([], S.FACT_SALES)
        schema = T.StructType(
            S.FACT_SALES.fields
            + [
                T.StructField(COMMIT, T.StringType()),
                T.StructField("sale_month", T.IntegerType()),
            ]
        )
        df = spark.read.schema(schema).option("basePath", self.root).parquet(self.root)
        return df.where(F.col(COMMIT).isin(commits)).select(*S.FACT_SALES.names)
