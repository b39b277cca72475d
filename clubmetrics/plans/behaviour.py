"""Member behaviour jobs: what members buy together, who stays, who lapses, who will be back.

All of them first reduce the sale lines to one row per shopper with a short list (its months, at
most one per calendar month, or its product groups), an aggregate that combines map-side. The
reports then count those rows, so a shared store card weighs no more than any other shopper.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from ..operators import sales as L
from ..sources.tables import StarTables, load_star, read_table
from .windows import HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH, monthly_lines


def category_cross_shopping(lines: DataFrame) -> DataFrame:
    """Pairs of product groups that visitors buy in the same month, with their lift over chance.

    A visitor is one customer_number in one month. Visitors with the same groups are counted
    together before their groups are paired, so the pairs grow with the number of different
    baskets, not with the number of visitors."""
    baskets = (
        lines.groupBy("period_start", "customer_number")
        .agg(F.array_sort(F.collect_set("product_group")).alias("groups"))
        .groupBy("groups")
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    # every group with itself and the later ones; a pair of NULLs stands for any visitor
    pairs = F.flatten(
        F.transform(
            "groups",
            lambda a, i: F.transform(
                F.slice("groups", i + 1, F.size("groups")),
                lambda b: F.struct(a.alias("group_a"), b.alias("group_b")),
            ),
        )
    )
    anyone = F.array(
        F.struct(
            F.lit(None).cast("string").alias("group_a"), F.lit(None).cast("string").alias("group_b")
        )
    )
    counts = (
        baskets.select("visitors", F.explode(F.concat(pairs, anyone)).alias("pair"))
        .groupBy("pair.group_a", "pair.group_b")
        .agg(F.sum("visitors").alias("visitors_both"))
    )
    # at most one row per pair of product groups is left, so these windows stay small
    alone = F.when(F.col("group_a") == F.col("group_b"), F.col("visitors_both"))
    everyone = F.when(F.col("group_a").isNull(), F.col("visitors_both"))
    sized = counts.select(
        "*",
        F.max(alone).over(Window.partitionBy("group_a")).alias("visitors_a"),
        F.max(alone).over(Window.partitionBy("group_b")).alias("visitors_b"),
        F.max(everyone).over(Window.partitionBy()).alias("_all"),
    )
    lift = F.col("visitors_both").cast("double") * F.col("_all") / (
        F.col("visitors_a").cast("double") * F.col("visitors_b")
    )
    return sized.where(F.col("group_a") < F.col("group_b")).select(
        "group_a", "group_b", "visitors_a", "visitors_b", "visitors_both", lift.alias("lift")
    )


def category_cross_shopping_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
) -> DataFrame:
    """Product groups that members buy in the same month more often than chance."""
    lines = monthly_lines(load_star(spark, source_dir), first_month, last_month)
    return category_cross_shopping(lines)


def member_movement(lines: DataFrame, last_month: dt.date) -> DataFrame:
    """Active, first-time, retained, returning and lapsed shoppers per month and sale country.

    Each shopper's list of active months tells every month's movement: the months in it and the
    month after each, where a shopper who stays away has lapsed."""
    shoppers = lines.groupBy("sales_country", "customer_number").agg(
        F.collect_set("period_start").alias("months")
    )
    touched = F.array_union("months", F.transform("months", lambda m: F.add_months(m, 1)))
    active = F.array_contains("months", F.col("period_start"))
    before = F.array_contains("months", F.add_months("period_start", -1))
    first = F.col("period_start") == F.array_min("months")
    return (
        shoppers.select("sales_country", "months", F.explode(touched).alias("period_start"))
        .where(F.col("period_start") <= F.lit(last_month))
        .groupBy("period_start", "sales_country")
        .agg(
            F.count_if(active).alias("active"),
            F.count_if(active & first).alias("first_time"),
            F.count_if(active & before).alias("retained"),
            F.count_if(active & ~before & ~first).alias("returning"),
            F.count_if(~active).alias("lapsed"),
        )
    )


def member_movement_monthly_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
) -> DataFrame:
    """Where each month's growth in member shoppers comes from, per sale country."""
    lines = monthly_lines(load_star(spark, source_dir), first_month, last_month)
    return member_movement(lines, last_month)


def cohort_retention(
    customers: DataFrame,
    fact: DataFrame,
    dates: DataFrame,
    first_month: dt.date,
    last_month: dt.date,
    label: str = C.MEMBER_LABEL,
) -> DataFrame:
    """Members per join month and age bracket, and how many buy so many months after joining."""
    join_month = X.month_start("date_joined")
    bracket = X.age_bracket(X.age_in_years("date_of_birth", "date_joined"))
    members = (
        customers.where(L.member_filter(label))
        .select("dim_customer_key", join_month.alias("join_month"), bracket.alias("age_bracket"))
        .where(F.col("join_month").between(F.lit(first_month), F.lit(last_month)))
        .distinct()
    )
    days = L.window_dates(dates, first_month, X.last_day_of_month(last_month)).select(
        "dim_date_key", X.month_start("full_date").alias("month")
    )
    active = (
        L.restrict_to_dates(L.non_voucher(fact), days)
        .select("dim_date_key", "dim_customer_key")
        .join(days, "dim_date_key")
        .groupBy("dim_customer_key")
        .agg(F.collect_set("month").alias("months"))
    )
    age = F.months_between(F.lit(last_month), "join_month").cast("int")
    bought = F.array_contains("months", F.add_months("join_month", F.col("months_since_join")))
    return (
        members.join(active, "dim_customer_key", "left")
        .withColumn("months_since_join", F.explode(F.sequence(F.lit(0), age)))
        .groupBy("join_month", "age_bracket", "months_since_join")
        .agg(F.count(F.lit(1)).alias("members"), F.count_if(bought).alias("active_members"))
        .withColumn("retention", F.col("active_members").cast("double") / F.col("members"))
    )


def member_cohort_retention_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
) -> DataFrame:
    """How many members of each sign-up month buy in the months after joining."""
    return cohort_retention(
        read_table(spark, source_dir, "dim_customer"),
        read_table(spark, source_dir, "fact_sales_trans"),
        read_table(spark, source_dir, "dim_date"),
        first_month,
        last_month,
    )


def launch_change(
    t: StarTables, pre: tuple[dt.date, dt.date], post: tuple[dt.date, dt.date]
) -> DataFrame:
    """Average transaction value before and after a launch, with the change's standard error.

    Purchases of one shopper hang together, so the error is taken over shoppers: it sums each
    shopper's squared pull on the difference of the two ratios (the delta method)."""
    windows = {"pre": pre, "post": post}
    inside = {w: F.col("full_date").between(F.lit(a), F.lit(b)) for w, (a, b) in windows.items()}
    group = ["sales_country", "age_bracket"]
    lines = L.member_lines(t, min(pre[0], post[0]), max(pre[1], post[1])).where(
        inside["pre"] | inside["post"]
    )
    receipts = lines.groupBy(*group, "customer_number", "sale_transaction").agg(
        *[F.sum(F.when(inside[w], F.col("sale_amount_incl_gst"))).alias(f"{w}_s") for w in windows],
        *[F.max(inside[w].cast("int")).alias(f"{w}_t") for w in windows],
    )
    shoppers = receipts.groupBy(*group, "customer_number").agg(
        *[F.coalesce(F.sum(f"{w}_s"), F.lit(0)).alias(f"{w}_s") for w in windows],
        *[F.sum(f"{w}_t").alias(f"{w}_t") for w in windows],
    )
    totals = (
        shoppers.groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("shoppers"),
            *[F.sum(f"{w}_s").cast("double").alias(f"{w}_sales") for w in windows],
            *[F.sum(f"{w}_t").alias(f"{w}_txns") for w in windows],
            *[F.count_if(F.col(f"{w}_t") > 0).alias(f"{w}_shoppers") for w in windows],
        )
        .where((F.col("pre_txns") > 0) & (F.col("post_txns") > 0))
        .withColumns({f"{w}_value": F.col(f"{w}_sales") / F.col(f"{w}_txns") for w in windows})
        .withColumnsRenamed({g: f"_{g}" for g in group})
    )

    def pull(w: str) -> Column:
        expected = F.col(f"{w}_value") * F.col(f"{w}_t")
        return (F.col(f"{w}_s").cast("double") - expected) / F.col(f"{w}_txns")

    # totals has one row per sale country and age bracket: the country dimension bounds it
    same = F.col("sales_country").eqNullSafe(F.col("_sales_country")) & (
        F.col("age_bracket") == F.col("_age_bracket")
    )
    kept = ["shoppers", "pre_value", "post_value", "pre_shoppers", "post_shoppers"]
    spread = (
        shoppers.join(F.broadcast(totals), same)
        .groupBy(*group, *kept)
        .agg(F.sum(F.pow(pull("post") - pull("pre"), F.lit(2.0))).alias("_squares"))
    )
    n = F.col("shoppers")
    error = F.when(
        (F.col("pre_shoppers") > 1) & (F.col("post_shoppers") > 1),
        F.sqrt(F.try_divide(n.cast("double"), n - 1) * F.col("_squares")),
    )
    change = F.col("post_value") - F.col("pre_value")
    return spread.select(
        *group,
        "shoppers",
        "pre_value",
        "post_value",
        change.alias("change"),
        error.alias("standard_error"),
        (F.abs(change) > 1.96 * error).alias("significant"),
    )


def launch_change_significance_job(
    spark: SparkSession,
    source_dir: str,
    pre: tuple[dt.date, dt.date] = (dt.date(2021, 2, 1), dt.date(2021, 4, 30)),
    post: tuple[dt.date, dt.date] = (dt.date(2021, 5, 1), dt.date(2021, 7, 31)),
) -> DataFrame:
    """Whether average transaction value changed by more than chance after a launch."""
    return launch_change(load_star(spark, source_dir), pre, post)


FEATURE_MONTHS = 12
OUTCOME_MONTHS = 3
PRIOR_WEIGHT = 20.0  # members that the overall rate counts for beside a habit's own members
HABIT = ["months_since_last", "months_bought"]


def shopper_months(t: StarTables, first_month: dt.date, before: dt.date) -> DataFrame:
    """Every named member's months with purchases, from first_month until before `before`."""
    lines = monthly_lines(t, first_month, X.add_months(before, -1))
    return (
        lines.where(F.col("customer_number").isNotNull())
        .groupBy("customer_number")
        .agg(F.collect_set("period_start").alias("months"))
    )


def buying_habits(shoppers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Members who bought in the year before cutoff: months since the last purchase, months with
    purchases, and whether they bought in the quarter from cutoff on."""
    start, end = X.add_months(cutoff, -FEATURE_MONTHS), X.add_months(cutoff, OUTCOME_MONTHS)
    year = F.filter("months", lambda m: (m >= F.lit(start)) & (m < F.lit(cutoff)))
    again = F.exists("months", lambda m: (m >= F.lit(cutoff)) & (m < F.lit(end)))
    return (
        shoppers.select("customer_number", year.alias("_year"), again.alias("bought_again"))
        .where(F.size("_year") > 0)
        .select(
            "customer_number",
            F.months_between(F.lit(cutoff), F.array_max("_year")).cast("int").alias(HABIT[0]),
            F.size("_year").alias(HABIT[1]),
            "bought_again",
        )
    )


def repurchase_rates(habits: DataFrame) -> DataFrame:
    """Share of members who bought again, per habit, drawn towards the overall share where few
    members have that habit. Holds every possible habit once: one row per pair of month counts."""
    counted = habits.groupBy(*HABIT).agg(
        F.count(F.lit(1)).alias("members"), F.count_if("bought_again").alias("buyers")
    )
    month = F.col("id").cast("int")
    every = habits.sparkSession.range(FEATURE_MONTHS * FEATURE_MONTHS).select(
        (F.floor(month / FEATURE_MONTHS) + 1).cast("int").alias(HABIT[0]),
        (month % FEATURE_MONTHS + 1).alias(HABIT[1]),
        F.lit(0).cast("bigint").alias("members"),
        F.lit(0).cast("bigint").alias("buyers"),
    )
    cells = counted.unionByName(every).groupBy(*HABIT).agg(
        F.sum("members").alias("members"), F.sum("buyers").alias("buyers")
    )
    whole = Window.partitionBy()
    overall = F.coalesce(
        F.try_divide(F.sum("buyers").over(whole).cast("double"), F.sum("members").over(whole)),
        F.lit(0.5),
    )
    return cells.withColumn("overall_rate", overall).select(
        *HABIT,
        "overall_rate",
        (
            (F.col("buyers") + PRIOR_WEIGHT * F.col("overall_rate"))
            / (F.col("members") + PRIOR_WEIGHT)
        ).alias("rate"),
    )


def member_repurchase_forecast_job(
    spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2022, 1, 1)
) -> DataFrame:
    """The chance that each member active in the last year buys in the quarter from cutoff on.

    The rates come from the quarter before cutoff, whose outcome is known; no later line is read."""
    known = X.add_months(cutoff, -OUTCOME_MONTHS)
    t = load_star(spark, source_dir)
    shoppers = shopper_months(t, X.add_months(known, -FEATURE_MONTHS), cutoff)
    rates = repurchase_rates(buying_habits(shoppers, known))
    return (
        buying_habits(shoppers, cutoff)
        .join(F.broadcast(rates), HABIT)
        .select("customer_number", F.col("rate").alias("repurchase_probability"))
    )


def member_repurchase_report_job(
    spark: SparkSession, source_dir: str, quarter: dt.date = dt.date(2021, 10, 1)
) -> DataFrame:
    """How well the forecast would have done for a quarter whose outcome is known: its mean squared
    error beside that of one rate for all members, both learned from the quarter before."""
    known = X.add_months(quarter, -OUTCOME_MONTHS)
    t = load_star(spark, source_dir)
    after = X.add_months(quarter, OUTCOME_MONTHS)
    shoppers = shopper_months(t, X.add_months(known, -FEATURE_MONTHS), after)
    rates = repurchase_rates(buying_habits(shoppers, known))
    outcome = F.col("bought_again").cast("double")
    return (
        buying_habits(shoppers, quarter)
        .join(F.broadcast(rates), HABIT)
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.avg(outcome).alias("share_bought_again"),
            F.avg(F.pow(F.col("rate") - outcome, F.lit(2.0))).alias("forecast_error"),
            F.avg(F.pow(F.col("overall_rate") - outcome, F.lit(2.0))).alias("constant_error"),
        )
        .select(F.lit(quarter).alias("quarter_start"), "*")
    )
