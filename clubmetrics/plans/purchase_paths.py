"""What members do after a purchase: how soon they return, and which product groups they buy next.

Both reports first reduce the sale lines to a member's purchase days, an aggregate that combines map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import workspace
from ..functions import columns as X
from ..sources.tables import load_star
from .windows import HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH, monthly_lines

LAUNCH = dt.date(2021, 5, 10)


def second_purchase_curve(lines: DataFrame, joined_from: dt.date, launch: dt.date, last_day: dt.date) -> DataFrame:
    """The share of new members not yet back so many days after their first purchase (Kaplan-Meier).

    A member who has not returned is observed until last_day. The member's two earliest purchase days are
    enough, and every later step works on one row per number of days."""
    bought = lines.where((F.col("sale_qty") > 0) & F.col("customer_number").isNotNull())
    days = bought.groupBy("customer_number", "full_date").agg(F.min("date_joined").alias("joined"))
    members = (
        days.groupBy("customer_number")
        .agg(F.min("joined").alias("joined"), F.array_sort(F.collect_set("full_date")).alias("days"))
        .where(F.col("joined") >= F.lit(joined_from))
    )
    second = F.get("days", F.lit(1))
    counted = (
        members.select(
            (F.col("joined") >= F.lit(launch)).alias("joined_since_launch"),
            F.date_diff(F.coalesce(second, F.lit(last_day)), F.get("days", F.lit(0))).alias("days"),
            second.isNotNull().alias("back"),
        )
        .groupBy("joined_since_launch", "days")
        .agg(F.count(F.lit(1)).alias("_left"), F.count_if("back").alias("returned"))
    )
    # one row per group and number of days in the reporting period
    later = Window.partitionBy("joined_since_launch").orderBy(F.desc("days"))
    at_risk = counted.withColumn("at_risk", F.sum("_left").over(later)).where("returned > 0")
    so_far = Window.partitionBy("joined_since_launch").orderBy("days")
    stay = F.collect_list(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return at_risk.select(
        "joined_since_launch",
        "days",
        "at_risk",
        "returned",
        F.aggregate(stay, F.lit(1.0), lambda product, share: product * share).alias("not_yet_returned"),
    )


def second_purchase_curve_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
    launch: dt.date = LAUNCH,
) -> DataFrame:
    """How soon members who joined before and since the launch buy a second time."""
    lines = monthly_lines(load_star(spark, source_dir), first_month, last_month)
    return second_purchase_curve(lines, first_month, launch, X.last_day_of_month(last_month))


def purchase_sequences(lines: DataFrame, least_percent: int = 1) -> DataFrame:
    """Sequences of product groups, each bought on a later day than the one before, that
    least_percent of all members with purchases have.

    Sequences grow by one group a round. Of a sequence a member has, only the earliest day it can end on matters: the
    member has a longer one if the next group was bought after that day. Sequences that too few members have are left
    there, as no longer one can have more. Each round follows the frequent sequences anew through the members' purchases:
    these are stored with all of a member in one row, so only the counts of sequences are shuffled."""
    spark = lines.sparkSession
    folder = workspace.run_folder(spark, "purchase_sequences")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    bought = lines.where("sale_qty > 0 and product_group is not null and customer_number is not null")
    # the only shuffle of purchases: a member's stay together from here on
    members = bought.groupBy("customer_number").agg(F.collect_set(F.struct("product_group", "full_date")).alias("bought"))
    purchases = members.select("customer_number", F.inline("bought"))
    groups = purchases.groupBy("customer_number", "product_group").agg(F.array_sort(F.collect_list("full_date")).alias("days"))
    history = groups.groupBy("customer_number").agg(F.collect_list(F.struct("product_group", "days")).alias("groups"))
    history = kept(history.select("groups"), "members")
    least = least_percent * history.count()

    def frequent(sequences: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """(the members' sequences, members per sequence) of those that enough members have."""
        counts = sequences.groupBy("sequence").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") * 100 >= least)
        counts = kept(counts, name)
        # small however many members there are, as each of these sequences takes its share of them
        return sequences.join(F.broadcast(counts.select("sequence")), "sequence", "left_semi"), counts

    first = history.select("groups", F.explode("groups").alias("next"))
    first = first.select("groups", F.array("next.product_group").alias("sequence"), F.get("next.days", F.lit(0)).alias("last"))
    having, before = frequent(first, "length-1")
    reports, length = [], 1
    while not before.isEmpty():
        length += 1
        later = having.select("groups", "sequence", "last", F.explode("groups").alias("next"))
        longer = later.where(F.try_element_at("next.days", F.lit(-1)) > F.col("last")).select(
            "groups",
            F.array_append("sequence", F.col("next.product_group")).alias("sequence"),
            # the first day after the sequence's end on which the group was bought
            F.get(F.filter("next.days", lambda day: day > F.col("last")), F.lit(0)).alias("last"),
        )
        having, counts = frequent(longer, f"length-{length}")
        pairs = counts.select(F.slice("sequence", 1, length - 1).alias("bought_before"), F.element_at("sequence", -1).alias("bought_next"), "members")
        starts = before.select(F.col("sequence").alias("bought_before"), F.col("members").alias("_before"))
        reports.append(pairs.join(starts, "bought_before"))
        before = counts
    columns = ["bought_before", "bought_next", "members", (F.col("members") / F.col("_before")).alias("chance")]
    if not reports:
        return spark.createDataFrame([], "bought_before array<string>, bought_next string, members bigint, chance double")
    whole = reports[0]
    for report in reports[1:]:
        whole = whole.unionAll(report)
    return whole.select(*columns)


def purchase_sequences_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
) -> DataFrame:
    """Which product groups members buy after which others."""
    return purchase_sequences(monthly_lines(load_star(spark, source_dir), first_month, last_month))
