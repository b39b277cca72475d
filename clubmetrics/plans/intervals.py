"""95% intervals for the monthly KPI ratios, by a Poisson bootstrap over shoppers.

In every replicate each shopper counts as often as a Poisson number of mean 1 says. The ratios of all replicates
come from one pass: a block of shoppers draws its weights and hands on only their weighted sums, and the sums of a
segment's blocks add up. Blocks have a bounded size, so the largest segment is spread over many tasks, and each draws from
numbers seeded by its segment, so a rerun gives the same intervals.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from .. import workspace
from ..sources.tables import load_star
from .windows import HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH, monthly_lines

G = list(C.SEGMENT_KEY)
REPLICATES = 2_000
#: Shoppers per block, and how many of them draw their weights at once.
BLOCK, AT_ONCE = 20_000, 500
#: Each ratio as (numerator, denominator) among a shopper's totals.
RATIOS = {
    "mean_txn_sale_amount": ("sales", "txns"),
    "mean_member_rev": ("sales", "shoppers"),
    "mean_visit_freq": ("txns", "shoppers"),
    "mean_basket_size": ("units", "txns"),
    "pct_category_shopped_1plus": ("several", "shoppers"),
}
TOTALS = ["sales", "txns", "shoppers", "units", "several"]


def shopper_totals(lines: DataFrame) -> DataFrame:
    """Per segment and shopper: sales, distinct transactions, units, and 1 for two or more categories."""
    category = F.xxhash64("mkt_prod_category")
    receipts = lines.groupBy(*G, "customer_number", "sale_transaction").agg(
        F.sum("sale_amount_incl_gst").alias("_sales"),
        F.sum("sale_qty").alias("_units"),
        F.min(category).alias("_low"),
        F.max(category).alias("_high"),
    )
    return receipts.groupBy(*G, "customer_number").agg(
        F.coalesce(F.sum("_sales"), F.lit(0)).alias("sales"),
        F.count(F.lit(1)).alias("txns"),
        F.lit(1).alias("shoppers"),
        F.coalesce(F.sum("_units"), F.lit(0)).alias("units"),
        (F.min("_low") != F.max("_high")).cast("int").alias("several"),
    )


def _weighted_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """One block's TOTALS in every replicate."""
    rows = rows.sort_values("customer_number", na_position="first")
    totals = rows[TOTALS].to_numpy(np.float64).T
    draw = np.random.default_rng(int(rows["seed"].iloc[0]) & (2**64 - 1))
    sums = np.zeros((len(TOTALS), REPLICATES))
    for start in range(0, len(rows), AT_ONCE):
        part = totals[:, start : start + AT_ONCE]
        sums += part @ draw.poisson(1.0, (part.shape[1], REPLICATES)).astype(np.float64)
    first = rows.iloc[:1]
    return first[[*G, "block"]].assign(sums=[sums.ravel()])


def _bounds(blocks: pd.DataFrame) -> pd.DataFrame:
    """The 2.5 and 97.5 percent points of a segment's ratios; replicates without any shopper don't count."""
    sums = np.zeros(len(TOTALS) * REPLICATES)
    for block in blocks.sort_values("block")["sums"]:
        sums += block
    total = dict(zip(TOTALS, sums.reshape(len(TOTALS), REPLICATES), strict=True))
    held = total["shoppers"] > 0
    rows = []
    for kpi, (above, below) in RATIOS.items():
        low, high = np.quantile(total[above][held] / total[below][held], [0.025, 0.975], method="inverted_cdf")
        rows.append((*blocks[G].iloc[0], kpi, low, high))
    return pd.DataFrame(rows, columns=[*G, "kpi", "lower", "upper"])


def kpi_intervals(lines: DataFrame) -> DataFrame:
    """Every ratio of every segment with its 95% interval; NULL bounds for a single shopper."""
    spark = lines.sparkSession
    totals = shopper_totals(lines)
    path = workspace.run_folder(spark, "shopper_totals")
    totals.write.parquet(path)
    shoppers = spark.read.schema(totals.schema).parquet(path)

    segments = shoppers.groupBy(*G).agg(*[F.sum(c).alias(c) for c in TOTALS])
    # one row per segment and month
    sized = segments.where("shoppers > 1").select(*[F.col(g).alias(f"_{g}") for g in G], F.ceil(F.col("shoppers") / BLOCK).alias("_blocks"))
    same = F.lit(True)
    for g in G:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    dealt = shoppers.join(F.broadcast(sized), same).withColumn("block", F.pmod(F.xxhash64("customer_number"), "_blocks"))
    dealt = dealt.withColumn("seed", F.xxhash64(*G, "block"))
    columns = [*G, "block", "seed", "customer_number", *[F.col(c).cast("double").alias(c) for c in TOTALS]]
    key = "period_start date, sales_country string, member_status string, age_bracket string"
    blocks = dealt.select(*columns).groupBy(*G, "block").applyInPandas(_weighted_sums, f"{key}, block bigint, sums array<double>")
    bounds = blocks.groupBy(*G).applyInPandas(_bounds, f"{key}, kpi string, lower double, upper double")

    ratios = [
        F.struct(F.lit(kpi).alias("kpi"), (F.col(above).cast("double") / F.col(below)).alias("value"))
        for kpi, (above, below) in RATIOS.items()
    ]
    values = segments.select(*G, "shoppers", F.inline(F.array(*ratios)))
    named = bounds.select(*[F.col(g).alias(f"_{g}") for g in G], F.col("kpi").alias("_kpi"), "lower", "upper")
    return values.join(named, same & (F.col("kpi") == F.col("_kpi")), "left").select(*G, "kpi", "shoppers", "value", "lower", "upper")


def kpi_confidence_intervals_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
) -> DataFrame:
    """The monthly KPI ratios of every segment with their 95% intervals."""
    return kpi_intervals(monthly_lines(load_star(spark, source_dir), first_month, last_month))
