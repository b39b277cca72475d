"""Months in which a member segment's share of transactions departs from its own past.

Shares are compared rather than counts, so a season that all segments have in common flags none of them. Each segment
is one short series, a row per month, which is smoothed exponentially from its first month on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import load_star
from .windows import HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH, monthly_kpis_range

SMOOTHING = 0.3
SPREADS = 4.0
LEARNING_MONTHS = 6
SEGMENT = ["sales_country", "member_status", "age_bracket"]


def _step(state: Column, row: Column) -> Column:
    """The state after one more month: level and spread, and for every month those before it and its error."""
    error = F.log(row["txn_share"]) - state["level"]
    size = F.abs(error)
    first, second = state["level"].isNull(), state["spread"].isNull()
    before = F.struct(
        row["period_start"].alias("period_start"),
        row["txn_share"].alias("txn_share"),
        state["level"].alias("level"),
        state["spread"].alias("spread"),
        size.alias("error"),
    )
    return F.struct(
        F.when(first, F.log(row["txn_share"])).otherwise(state["level"] + SMOOTHING * error).alias("level"),
        F.when(first, None).when(second, size).otherwise(state["spread"] + SMOOTHING * (size - state["spread"])).alias("spread"),
        F.array_append(state["months"], before).alias("months"),
    )


def unusual_months(history: DataFrame) -> DataFrame:
    """Each history row's share of its month's transactions, the share to expect, and whether it is unusual.

    The first LEARNING_MONTHS rows of a segment only teach its level and spread."""
    # a row per segment and month: the windows stay small
    share = F.col("sum_txns") / F.sum("sum_txns").over(Window.partitionBy("period_start"))
    series = history.select("period_start", *SEGMENT, share.alias("txn_share")).groupBy(*SEGMENT)
    series = series.agg(F.array_sort(F.collect_list(F.struct("period_start", "txn_share"))).alias("rows"))
    month = "struct<period_start:date,txn_share:double,level:double,spread:double,error:double>"
    start = F.expr(f"named_struct('level', double(null), 'spread', double(null), 'months', cast(array() as array<{month}>))")
    folded = series.select(*SEGMENT, F.posexplode(F.aggregate("rows", start, _step)["months"]).alias("n", "m"))
    known = F.col("n") >= LEARNING_MONTHS
    return folded.select(
        "m.period_start",
        *SEGMENT,
        "m.txn_share",
        F.when(known, F.exp("m.level")).alias("expected_share"),
        F.when(known, F.col("m.error") > SPREADS * F.col("m.spread")).alias("unusual"),
    )


def unusual_kpi_months_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
) -> DataFrame:
    """Months in which a segment's share of transactions is unlike its own past."""
    return unusual_months(monthly_kpis_range(load_star(spark, source_dir), first_month, last_month))
