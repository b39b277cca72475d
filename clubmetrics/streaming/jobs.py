"""Streaming jobs: sale lines (or customer records) arrive as a stream of files in load order.

Each job takes a streaming DataFrame, the static star tables and a state folder on the
cluster's shared file system (checkpoint, line store, published results), and returns a
started StreamingQuery; `*_until_caught_up` variants process everything available and return
the published result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import config as C
from .. import schemas as S
from ..operators import kpi as K
from ..operators import members as M
from ..operators import sales as L
from ..plans import quality as Q
from ..sources.tables import StarTables
from .line_store import PublishedResults, RestatingAggregate, run_to_completion

#: Member rows (see kpi.member_rows) without their month.
MEMBER_ROWS = T.StructType(
    [
        T.StructField("sales_country", T.StringType()),
        T.StructField("member_status", T.StringType()),
        T.StructField("age_bracket", T.StringType()),
        T.StructField("role", T.IntegerType()),
        T.StructField("member", T.StringType()),
        T.StructField("low_category", T.LongType()),
        T.StructField("high_category", T.LongType()),
        T.StructField("sales", S.MONEY_SUM),
        T.StructField("units", T.LongType()),
    ]
)


def read_fact_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Sale-line files under path as a stream, oldest file first."""
    return (
        spark.readStream.schema(S.FACT_SALES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def read_customer_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(S.DIM_CUSTOMER)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def monthly_kpi_aggregate(t: StarTables, root: str, label: str = C.MEMBER_LABEL) -> RestatingAggregate:
    keys = list(C.SEGMENT_KEY)

    def reduce(batch: DataFrame) -> DataFrame:
        lines = L.sales_lines(t, None, None, fact=batch).where(L.member_filter(label))
        return K.member_rows(L.label_member_lines(lines, L.line_month(), period=L.line_month()), keys)

    def merge(rows: DataFrame) -> DataFrame:
        return K.merge_member_rows(rows, keys)

    return RestatingAggregate(
        root,
        reduce,
        merge,
        MEMBER_ROWS,
        "period_start",
        lambda rows: K.kpis_from_members(merge(rows), keys),
        S.KPI_HISTORY,
        F.col("period_start"),
    )


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_monthly_kpi_stream(
    fact_stream: DataFrame, t: StarTables, root: str, available_now: bool = False
) -> StreamingQuery:
    """Keep the monthly member KPIs current; late lines restate their own month."""
    agg = monthly_kpi_aggregate(t, root)
    return _start(fact_stream, agg, f"{root}/checkpoint", available_now)


def monthly_kpi_until_caught_up(fact_stream: DataFrame, t: StarTables, root: str) -> DataFrame:
    run_to_completion(start_monthly_kpi_stream(fact_stream, t, root, available_now=True))
    return monthly_kpi_aggregate(t, root).current(fact_stream.sparkSession)


DAILY_TRANSACTIONS = T.StructType(
    [
        T.StructField("full_date", T.DateType()),
        T.StructField("sales_country", T.StringType()),
        T.StructField("sale_transaction", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("sales", S.MONEY_SUM),
    ]
)
DAILY_RESULT = T.StructType(
    [
        T.StructField("full_date", T.DateType()),
        T.StructField("sales_country", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("sum_sales_incl_gst", S.MONEY_SUM),
        T.StructField("sum_txns", T.LongType()),
    ]
)


def daily_transactions(lines: DataFrame) -> DataFrame:
    """One row per day, sale country and transaction, with its lines and NULL-skipping sales."""
    counted = lines.select(
        "full_date",
        "sales_country",
        "sale_transaction",
        F.lit(1).alias("lines"),
        F.col("sale_amount_incl_gst").alias("sales"),
    )
    return merge_daily_transactions(counted)


def merge_daily_transactions(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("full_date", "sales_country", "sale_transaction").agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales")
    )
    return merged.withColumn("period_start", F.trunc("full_date", "month"))


def daily_totals(transactions: DataFrame) -> DataFrame:
    """Per day and sale country: lines, sales (0 for none), and transactions with NULL as one."""
    return transactions.groupBy("full_date", "sales_country").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(S.MONEY_SUM).alias("sum_sales_incl_gst"),
        F.count(F.lit(1)).alias("sum_txns"),
    )


def daily_member_sales(lines: DataFrame) -> DataFrame:
    return daily_totals(daily_transactions(lines))


def daily_sales_aggregate(t: StarTables, root: str, label: str = C.MEMBER_LABEL) -> RestatingAggregate:
    def reduce(batch: DataFrame) -> DataFrame:
        return daily_transactions(L.sales_lines(t, None, None, fact=batch).where(L.member_filter(label)))

    return RestatingAggregate(
        root,
        reduce,
        merge_daily_transactions,
        DAILY_TRANSACTIONS,
        "period_start",
        lambda rows: daily_totals(merge_daily_transactions(rows)),
        DAILY_RESULT,
        F.trunc("full_date", "month"),
    )


def daily_member_sales_until_caught_up(
    fact_stream: DataFrame, t: StarTables, root: str
) -> DataFrame:
    """Daily member sales per sale country, current after all available lines."""
    agg = daily_sales_aggregate(t, root)
    run_to_completion(_start(fact_stream, agg, f"{root}/checkpoint", True))
    return agg.current(fact_stream.sparkSession)


LATE_RESULT = T.StructType(
    [
        T.StructField("sale_month", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("late_lines", T.LongType()),
        T.StructField("late_amount_incl_gst", S.MONEY_SUM),
    ]
)


def late_lines_until_caught_up(
    fact_stream: DataFrame, dates: DataFrame, root: str
) -> DataFrame:
    """Per sale month, total and late-arriving lines and value, as a stateful streaming
    aggregate (state: one row per month) joined to the static calendar."""
    dated = fact_stream.join(
        L.window_dates(dates, None, None).select("dim_date_key", "cal_month_start"),
        "dim_date_key",
        "inner",
    )
    closed = F.add_months("cal_month_start", 1).cast("timestamp_ntz")
    late = F.col("etl_loaded_at") >= closed
    agg = dated.groupBy(F.col("cal_month_start").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.sum(F.when(late, F.col("sale_amount_incl_gst"))).alias("late_amount_incl_gst"),
    )
    results = PublishedResults(f"{root}/result", LATE_RESULT)
    q = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(results.publish)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)
    cur = results.current(fact_stream.sparkSession)
    cur = cur.withColumn(
        "late_amount_incl_gst",
        F.coalesce(F.col("late_amount_incl_gst"), F.lit(0)).cast(S.MONEY_SUM),
    )
    return Q.with_late_share(cur)


def acquisition_counts_until_caught_up(
    customer_stream: DataFrame,
    root: str,
    start: dt.date = C.ACQUISITION_START,
    end: dt.date = C.ACQUISITION_END,
) -> DataFrame:
    """Running acquisition counts over a stream of customer records (every arrival counts)."""
    members = M.new_members(customer_stream, start, end)
    counts = M.count_acquisitions(members)
    results = PublishedResults(f"{root}/result", S.ACQUISITION)
    q = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(results.publish)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(q)
    return results.current(customer_stream.sparkSession)
