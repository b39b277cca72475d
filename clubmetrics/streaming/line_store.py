"""Restating stream aggregates: keep exact, restatable results while lines arrive as a stream.

Exact distinct counts cannot be kept as streaming aggregation state, and a late line must
restate its own month rather than the month it arrives in. So each micro-batch (foreachBatch)
1. reduces its lines to rows that can be merged later, such as one per member and month, and
   stores them partitioned by month;
2. recomputes just the months it touched from the stored rows (partition pruning reads only
   them) and publishes a new complete result version: the previous result with those months
   replaced.

Stored batches are merged as they add up: every MERGE_EVERY batches into one folder, as many of
those into a larger one, and so on. Which folders hold the rows of the first n batches follows
from n alone, so a batch looks into a few folders however long the stream has run, and each row
is rewritten only a few times.

Replays are safe: Structured Streaming re-runs an uncommitted batch id with the same input
files, a replay writes a second attempt folder, and readers use exactly one complete attempt
per folder, so no line is lost or counted twice. An attempt that stopped half-way has no
_SUCCESS marker and is never read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..sources import store

MERGE_EVERY = 10
#: Result versions of so many batches share a folder, which bounds what finding the latest one lists.
RESULTS_PER_FOLDER = 1000


def live_spans(batches: int, merge_every: int) -> list[tuple[int, int]]:
    """(level, span) of the folders that together hold the first `batches` batches, once each.

    Span s of a level holds batches s * merge_every^level up to the next span's first."""
    spans, level = [], 0
    while batches:
        batches, rest = divmod(batches, merge_every)
        spans += [(level, batches * merge_every + i) for i in range(rest)]
        level += 1
    return spans


class PublishedResults:
    """Complete results, one version per micro-batch; readers get the latest complete one."""

    def __init__(self, root: str, schema: T.StructType):
        self.root = root.rstrip("/")
        self.schema = schema

    def publish(self, result: DataFrame, batch_id: int) -> None:
        store.publish_parquet(result, f"{self.root}/{batch_id // RESULTS_PER_FOLDER:010d}")

    def current(self, spark: SparkSession) -> DataFrame:
        for folder in sorted(store.list_dir(spark, self.root), reverse=True):
            path = store.latest_complete(spark, f"{self.root}/{folder}")
            if path is not None:
                return spark.read.schema(self.schema).parquet(path)
        return spark.createDataFrame([], self.schema)


class RestatingAggregate:
    """foreachBatch handler keeping `compute(rows)` current per month of `month_column`.

    reduce: batch DataFrame -> rows with month_column (a DATE) and row_schema's columns.
    merge: such rows -> fewer rows with the same columns and the same results.
    compute: rows of some months, several batches' together -> result rows; result_month maps a
    result row to its month.
    """

    def __init__(
        self,
        root: str,
        reduce: Callable[[DataFrame], DataFrame],
        merge: Callable[[DataFrame], DataFrame],
        row_schema: T.StructType,
        month_column: str,
        compute: Callable[[DataFrame], DataFrame],
        result_schema: T.StructType,
        result_month: Column,
    ):
        self.rows_root = f"{root.rstrip('/')}/rows"
        self.results = PublishedResults(f"{root.rstrip('/')}/result", result_schema)
        self.reduce = reduce
        self.merge = merge
        self.stored_schema = T.StructType([*row_schema.fields, T.StructField(month_column, T.DateType())])
        self.month_column = month_column
        self.compute = compute
        self.result_month = result_month

    def _span_folder(self, level: int, span: int) -> str:
        return f"{self.rows_root}/level={level}/span={span}"

    def _write_span(self, rows: DataFrame, level: int, span: int) -> str:
        folder = f"{self._span_folder(level, span)}/attempt={uuid.uuid4().hex}"
        columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.stored_schema]
        # rows of a month meet in few files; adaptive execution splits a large month
        by_month = rows.select(*columns).hint("rebalance", self.month_column)
        # one task may read a whole file, so a large month gets several
        writer = by_month.write.mode("errorifexists").option("maxRecordsPerFile", session.LINES_PER_TASK)
        writer.partitionBy(self.month_column).parquet(folder)
        return folder

    def _read_spans(self, spark: SparkSession, spans: list[tuple[int, int]]) -> DataFrame:
        """Rows of one complete attempt per span; a span without any stops the stream."""
        paths = []
        for level, span in spans:
            folder = self._span_folder(level, span)
            attempts = (f"{folder}/{name}" for name in sorted(store.list_dir(spark, folder)))
            whole = next((a for a in attempts if store.path_exists(spark, f"{a}/{store.SUCCESS_MARKER}")), None)
            if whole is None:
                raise RuntimeError(f"{folder} holds no complete rows; were files removed, or is the checkpoint another one's?")
            paths.append(whole)
        rows = spark.read.schema(self.stored_schema).option("basePath", self.rows_root).parquet(*paths)
        return rows.select(*self.stored_schema.names)

    def _merge_full_spans(self, spark: SparkSession, batches: int) -> None:
        level = 0
        while batches % MERGE_EVERY == 0:
            parts = [(level, batches - MERGE_EVERY + i) for i in range(MERGE_EVERY)]
            level, batches = level + 1, batches // MERGE_EVERY
            self._write_span(self.merge(self._read_spans(spark, parts)), level, batches - 1)

    def _months_written(self, spark: SparkSession, folder: str) -> list[dt.date]:
        names = [name.partition("=") for name in store.list_dir(spark, folder)]
        return sorted(dt.date.fromisoformat(value) for column, _, value in names if column == self.month_column)

    def current(self, spark: SparkSession) -> DataFrame:
        return self.results.current(spark)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        months = self._months_written(spark, self._write_span(self.reduce(batch), 0, batch_id))
        self._merge_full_spans(spark, batch_id + 1)
        if not months:
            return
        rows = self._read_spans(spark, live_spans(batch_id + 1, MERGE_EVERY))
        fresh = self.compute(rows.where(F.col(self.month_column).isin(months)))
        kept = self.current(spark).where(~self.result_month.isin(months))
        self.results.publish(kept.unionByName(fresh.select(*self.results.schema.names)), batch_id)


def run_to_completion(query) -> None:
    """Wait for an available-now streaming query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
