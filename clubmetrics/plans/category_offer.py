"""The product category each member is most likely to add next.

Members are told apart by the categories they bought in the year before. How many members with the same
categories went on to buy one they lacked, in quarters whose outcome is known, gives each offer its chance.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from ..sources.tables import StarTables, load_star
from .windows import monthly_lines

YEAR, QUARTER = 12, 3
CATEGORIES = [name for name, _ in C.PRODUCT_CATEGORIES]
#: Members that a category's overall rate counts for beside those with the same categories.
PRIOR_WEIGHT = 50.0


def shopper_months(t: StarTables, first_month: dt.date, before: dt.date) -> DataFrame:
    """Per named member the months in which it bought each category, from first_month until before `before`."""
    lines = monthly_lines(t, first_month, X.add_months(before, -1))
    bought = lines.where("sale_qty > 0 and customer_number is not null")
    return bought.groupBy("customer_number").agg(
        F.collect_set(F.struct(F.col("mkt_prod_category").alias("category"), F.col("period_start").alias("month"))).alias("bought")
    )


def open_offers(shoppers: DataFrame, cutoff: dt.date) -> DataFrame:
    """(customer_number, owned, category, added) for each category that a member active in the year before cutoff lacks;
    added tells whether it bought the category in the quarter from cutoff on."""

    def categories(first: dt.date, end: dt.date):
        inside = F.filter("bought", lambda b: (b["month"] >= F.lit(first)) & (b["month"] < F.lit(end)))
        return F.array_sort(F.array_distinct(F.transform(inside, lambda b: b["category"])))

    every = F.array(*map(F.lit, CATEGORIES))
    active = shoppers.select(
        "customer_number",
        categories(X.add_months(cutoff, -YEAR), cutoff).alias("year"),
        categories(cutoff, X.add_months(cutoff, QUARTER)).alias("after"),
    ).where(F.size("year") > 0)
    owned = F.array_intersect("year", every).alias("owned")
    lacked = F.explode(F.array_except(every, F.col("year"))).alias("category")
    return active.select("customer_number", owned, "after", lacked).select(
        "customer_number", "owned", "category", F.array_contains("after", F.col("category")).alias("added")
    )


def offer_rates(offers: DataFrame) -> DataFrame:
    """(owned, category, rate): the share of members with these categories that added the category, drawn towards the
    share among all who lacked it. One row per set of categories and category at most."""
    counted = offers.groupBy("owned", "category").agg(F.count(F.lit(1)).alias("members"), F.count_if("added").alias("adders"))
    overall = offers.groupBy("category").agg(F.avg(F.col("added").cast("double")).alias("overall"))
    rate = (F.col("adders") + PRIOR_WEIGHT * F.col("overall")) / (F.col("members") + PRIOR_WEIGHT)
    own = counted.join(F.broadcast(overall), "category").select("owned", "category", rate.alias("rate"))
    return own.unionByName(overall.select(F.lit(None).cast("array<string>").alias("owned"), "category", F.col("overall").alias("rate")))


def best_offers(offers: DataFrame, rates: DataFrame) -> DataFrame:
    """(customer_number, offered_category, added): of a member's open offers the likeliest, the first by name if equal."""
    own = rates.where("owned is not null").withColumnRenamed("rate", "_own")
    overall = rates.where("owned is null").select("category", F.col("rate").alias("_overall"))
    scored = offers.join(F.broadcast(own), ["owned", "category"], "left").join(F.broadcast(overall), "category", "left")
    chance = F.coalesce("_own", "_overall", F.lit(0.0))
    best = F.min(F.struct((-chance).alias("chance"), "category", "added"))
    return scored.groupBy("customer_number").agg(best.alias("b")).select(
        "customer_number", F.col("b.category").alias("offered_category"), F.col("b.added").alias("added")
    )


def plain_rates(shoppers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Rates that offer everyone the category that most members bought in the year before cutoff."""
    first = X.add_months(cutoff, -YEAR)
    year = shoppers.select("customer_number", F.inline("bought")).where(F.col("month").between(F.lit(first), F.lit(cutoff) - F.expr("interval 1 day")))
    buyers = year.groupBy("category").agg(F.count_distinct("customer_number").cast("double").alias("rate"))
    return buyers.select(F.lit(None).cast("array<string>").alias("owned"), "category", "rate")


def _known_quarters(cutoff: dt.date) -> Sequence[dt.date]:
    return [X.add_months(cutoff, -QUARTER), X.add_months(cutoff, -2 * QUARTER)]


def _learned(shoppers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Rates from the two quarters before cutoff."""
    first, second = (open_offers(shoppers, quarter) for quarter in _known_quarters(cutoff))
    return offer_rates(first.unionByName(second))


def next_category_offer_job(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """The category to offer every member active in the year before cutoff that lacks one; no later line is read."""
    first = X.add_months(_known_quarters(cutoff)[-1], -YEAR)
    shoppers = shopper_months(load_star(spark, source_dir), first, cutoff)
    return best_offers(open_offers(shoppers, cutoff), _learned(shoppers, cutoff)).drop("added")


def category_offer_report_job(spark: SparkSession, source_dir: str, quarter: dt.date = dt.date(2021, 10, 1)) -> DataFrame:
    """How many offers would have hit in a quarter whose outcome is known, beside those of the most bought category."""
    first = X.add_months(_known_quarters(quarter)[-1], -YEAR)
    shoppers = shopper_months(load_star(spark, source_dir), first, X.add_months(quarter, QUARTER))
    offers = open_offers(shoppers, quarter)
    rules = {"learned": _learned(shoppers, quarter), "most_bought": plain_rates(shoppers, quarter)}
    reports = [
        best_offers(offers, rates)
        .agg(F.count(F.lit(1)).alias("members"), F.count_if("added").alias("hits"))
        .select(F.lit(quarter).alias("quarter_start"), F.lit(rule).alias("rule"), "*")
        for rule, rates in rules.items()
    ]
    return reports[0].unionByName(reports[1])
