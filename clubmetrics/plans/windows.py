"""Multi-month member KPI jobs: history backfill, pooled windows, comparisons, rollups.

Many monthly runs are done as one pass over the lines: each line carries the key of the window
it belongs to (its month, week, fiscal year or rolling quarter) and member status is compared
with that window's first day, so one aggregation replaces a loop of single-window jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from .. import schemas as S
from .. import workspace
from ..functions import columns as X
from ..operators import kpi as K
from ..operators import sales as L
from ..sources import history as H
from ..sources.member_buckets import bucket_member_sales
from ..sources.tables import StarTables, load_star

G = list(C.SEGMENT_KEY)
HISTORY_FIRST_MONTH = dt.date(2020, 7, 1)
HISTORY_LAST_MONTH = dt.date(2022, 3, 1)


def monthly_lines(t: StarTables, first_month: dt.date, last_month: dt.date, **kw) -> DataFrame:
    """Member lines of every month in [first_month, last_month], each labelled as in its own
    monthly run: status against the first day of the month the line is dated in, and that
    month as period_start."""
    return L.member_lines(
        t,
        X.first_of_month(first_month),
        X.last_day_of_month(last_month),
        status_start=L.line_month(),
        period=L.line_month(),
        **kw,
    )


def monthly_kpis_range(
    t: StarTables,
    first_month: dt.date,
    last_month: dt.date,
    penetration: str = C.PENETRATION_REFERENCE,
) -> DataFrame:
    """The union of the monthly KPI runs for every month in the range, in one pass."""
    return K.segment_kpis(monthly_lines(t, first_month, last_month), G, penetration)


def kpi_history_backfill(
    spark: SparkSession,
    t: StarTables,
    first_month: dt.date,
    last_month: dt.date,
    history_root: str,
) -> str:
    """Compute the monthly KPIs for the range and publish them as one complete history
    snapshot partitioned by month; returns the snapshot path."""
    return H.publish_history(monthly_kpis_range(t, first_month, last_month), history_root)


def member_sales_bucketed_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
) -> DataFrame:
    """Store members' sale lines and records in buckets of the customer key, and compute every month's KPIs from
    them: the join of the two moves neither."""
    folder = workspace.run_folder(spark, "member_buckets")
    stored = bucket_member_sales(load_star(spark, source_dir), folder, f"members_{folder[-32:]}")
    return monthly_kpis_range(stored, first_month, last_month)


def kpi_history_backfill_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
    history_root: str | None = None,
) -> DataFrame:
    """Build the KPI history from scratch for a range of months; returns the published
    snapshot as read back."""
    root = history_root or workspace.run_folder(spark, "kpi_history")
    path = kpi_history_backfill(spark, load_star(spark, source_dir), first_month, last_month, root)
    return H.sort_history(H.read_snapshot(spark, path))


def window_kpis(
    t: StarTables,
    start: dt.date,
    end: dt.date,
    keys: list[str],
    line_filter: Column | None = None,
) -> DataFrame:
    """KPIs pooled over one window: distinct counts over the whole window, status against the
    window start, categories per shopper across the window."""
    lines = L.member_lines(t, start, end).withColumn("window_start", F.lit(start))
    if line_filter is not None:
        lines = lines.where(line_filter)
    return K.segment_kpis(lines, keys)


def pooled_window_kpi_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = dt.date(2021, 5, 1),
    end: dt.date = dt.date(2021, 7, 31),
) -> DataFrame:
    """Member KPIs pooled over a multi-month window."""
    keys = ["window_start", "sales_country", "member_status", "age_bracket"]
    return window_kpis(load_star(spark, source_dir), start, end, keys)


def core_segment_baseline_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = dt.date(2021, 2, 1),
    end: dt.date = dt.date(2021, 4, 30),
    bracket: str = "25-34",
) -> DataFrame:
    """Three-month baseline for the core age bracket, per sale country."""
    k = window_kpis(
        load_star(spark, source_dir), start, end, ["sales_country"], F.col("age_bracket") == bracket
    )
    return k.select(
        "sales_country",
        "sum_sales_incl_gst",
        "sum_txns",
        "sum_shoppers",
        "mean_txn_sale_amount",
        "mean_visit_freq",
        "category_shopped_1plus",
        "pct_category_shopped_1plus",
    )


def _two_windows(
    t: StarTables,
    windows: dict[str, tuple[dt.date, dt.date]],
    measures: list[str],
) -> DataFrame:
    """Per (sales_country, age_bracket): measures of each named window side by side.

    The per-window results are unioned and reduced by key, which pairs NULL countries without a
    null-safe join; a group missing from a window gets NULLs for it."""
    keys = ["sales_country", "age_bracket"]
    parts = []
    for name, (start, end) in windows.items():
        k = window_kpis(t, start, end, keys)
        parts.append(k.select(*keys, *[F.col(m).alias(f"{name}_{m}") for m in measures]))
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p, allowMissingColumns=True)
    cols = [f"{n}_{m}" for n in windows for m in measures]
    return both.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def pre_post_launch_comparison_job(
    spark: SparkSession,
    source_dir: str,
    pre: tuple[dt.date, dt.date] = (dt.date(2021, 2, 1), dt.date(2021, 4, 30)),
    post: tuple[dt.date, dt.date] = (dt.date(2021, 5, 1), dt.date(2021, 7, 31)),
) -> DataFrame:
    """Three months before a launch against the three months after, per country and bracket."""
    measures = ["mean_txn_sale_amount", "mean_visit_freq", "pct_category_shopped_1plus"]
    w = _two_windows(load_star(spark, source_dir), {"pre": pre, "post": post}, measures)
    out = ["sales_country", "age_bracket"]
    for m in measures:
        out += [f"pre_{m}", f"post_{m}", (F.col(f"post_{m}") - F.col(f"pre_{m}")).alias(f"{m}_change")]
    return w.select(*out)


def year_on_year_kpi_job(
    spark: SparkSession,
    source_dir: str,
    current: tuple[dt.date, dt.date] = (dt.date(2021, 5, 1), dt.date(2021, 7, 31)),
    prior: tuple[dt.date, dt.date] = (dt.date(2020, 5, 1), dt.date(2020, 7, 31)),
) -> DataFrame:
    """A three-month window against the same months a year earlier."""
    measures = ["sum_sales_incl_gst", "mean_txn_sale_amount", "pct_category_shopped_1plus"]
    w = _two_windows(load_star(spark, source_dir), {"prior": prior, "current": current}, measures)
    growth = F.try_divide(
        F.col("current_sum_sales_incl_gst").cast("double"),
        F.col("prior_sum_sales_incl_gst").cast("double"),
    ) - F.lit(1.0)
    return w.select(
        "sales_country",
        "age_bracket",
        "prior_sum_sales_incl_gst",
        "current_sum_sales_incl_gst",
        F.when(F.col("prior_sum_sales_incl_gst") != 0, growth).alias("sales_growth"),
        "prior_mean_txn_sale_amount",
        "current_mean_txn_sale_amount",
        "prior_pct_category_shopped_1plus",
        "current_pct_category_shopped_1plus",
    )


def fiscal_year_kpi_job(
    spark: SparkSession,
    source_dir: str,
    first_year: int = 2021,
    last_year: int = 2022,
    start_month: int = C.FISCAL_START_MONTH,
) -> DataFrame:
    """Member KPIs per fiscal year, distinct counts over the whole year."""
    start = dt.date(first_year - 1 if start_month > 1 else first_year, start_month, 1)
    end = X.add_months(dt.date(last_year - 1 if start_month > 1 else last_year, start_month, 1), 12)
    end = end - dt.timedelta(days=1)
    t = load_star(spark, source_dir)
    fy = X.fiscal_year("full_date", start_month)
    year_start = F.make_date(fy - (1 if start_month > 1 else 0), F.lit(start_month), F.lit(1))
    lines = L.member_lines(t, start, end, status_start=year_start).withColumn("fin_year", fy)
    keys = ["fin_year", "sales_country", "member_status", "age_bracket"]
    return K.segment_kpis(lines, keys)


def weekly_kpi_job(
    spark: SparkSession,
    source_dir: str,
    first_week: dt.date = dt.date(2022, 1, 3),
    last_week: dt.date = dt.date(2022, 3, 28),
) -> DataFrame:
    """Member KPIs per accounting week: the calendar's Monday weeks starting in
    [first_week, last_week], each the seven days from its week_start.

    A line joins the week its date falls in; the week list (at most one row per calendar
    week, so its size is fixed by the calendar, not by the sales) carries acc_week_of_year."""
    t = load_star(spark, source_dir)
    weeks = (
        t.date.where(F.col("week_start").between(F.lit(first_week), F.lit(last_week)))
        .groupBy("week_start")
        .agg(F.max("acc_week_of_year").alias("acc_week_of_year"))
    )
    lines = L.member_lines(
        t, first_week, last_week + dt.timedelta(days=6), status_start=L.line_week()
    ).drop("week_start", "acc_week_of_year")
    lines = lines.join(F.broadcast(weeks), L.line_week() == weeks["week_start"], "inner")
    keys = ["week_start", "acc_week_of_year", "sales_country", "member_status", "age_bracket"]
    return K.segment_kpis(lines, keys)


def rolling_quarter_kpi_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = dt.date(2020, 9, 1),
    last_month: dt.date = HISTORY_LAST_MONTH,
    months: int = 3,
) -> DataFrame:
    """Rolling three-month member KPIs per segment for each month end.

    Lines are first reduced to member rows per month (one per shopper or transaction, with the
    bounds of the shopper's categories), keeping the join date so each window can set its own status.
    Each monthly row is then copied into the (at most three) windows that contain its month, a
    fixed fan-out over already-aggregated rows, and the copies merge per window: the
    bounds widen, so categories are compared across the whole window."""
    t = load_star(spark, source_dir)
    lines = L.member_lines(
        t,
        X.add_months(first_month, -(months - 1)),
        X.last_day_of_month(last_month),
        period=L.line_month(),
    )
    monthly = K.member_rows(lines, ["period_start", "sales_country", "age_bracket", "date_joined"])
    shifted = (
        monthly.withColumn("_shift", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
        .withColumn("_window_end", F.add_months("period_start", F.col("_shift")))
    ).where(F.col("_window_end").between(F.lit(first_month), F.lit(X.first_of_month(last_month))))
    window_start = F.add_months("_window_end", -(months - 1))
    windowed = shifted.select(
        F.col("_window_end").alias("period_start"),
        "sales_country",
        X.member_status("date_joined", window_start).alias("member_status"),
        "age_bracket",
        "role",
        "member",
        "low_category",
        "high_category",
        "sales",
        "units",
    )
    return K.kpis_from_members(K.merge_member_rows(windowed, G), G)


def member_monthly_activity_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
) -> DataFrame:
    """Per member and month: transactions, spend, units, categories and lines.

    Each line counts once for its transaction, with its spend and units, and once for its category.
    Lines are reduced to one row per (month, member, transaction or category), then to one per
    (month, member). Both levels combine map-side in generated code; a shared store card spreads
    over its transactions in the first and arrives as a few partial rows per task in the second."""
    lines = monthly_lines(load_star(spark, source_dir), first_month, last_month)
    member = ["period_start", "customer_number"]
    entries = F.array(
        F.struct(
            F.lit(True).alias("is_txn"),
            F.col("sale_transaction").alias("name"),
            F.col("sale_amount_incl_gst").alias("sales"),
            F.col("sale_qty").alias("units"),
        ),
        F.struct(
            F.lit(False).alias("is_txn"),
            F.col("mkt_prod_category").alias("name"),
            F.lit(None).cast(S.MONEY).alias("sales"),
            F.lit(None).cast("int").alias("units"),
        ),
    )
    named = lines.select(*member, F.inline(entries)).groupBy(*member, "is_txn", "name").agg(
        F.sum("sales").alias("_sales"),
        F.sum("units").alias("_units"),
        F.count(F.lit(1)).alias("_lines"),
    )
    is_txn = F.col("is_txn")
    return named.groupBy(*member).agg(
        F.count_if(is_txn).alias("txns"),
        F.coalesce(F.sum("_sales"), F.lit(0)).cast(S.MONEY_SUM).alias("sum_sales_incl_gst"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("sum_units_sold"),
        F.count_if(~is_txn & F.col("name").isNotNull()).alias("categories"),
        F.sum(F.when(is_txn, F.col("_lines"))).cast("bigint").alias("lines"),
    )


def month_over_month(history: DataFrame) -> DataFrame:
    """Each history row beside the same segment's row for the calendar month before.

    history holds a segment once per month."""
    measures = (
        "sum_sales_incl_gst",
        "sum_shoppers",
        "mean_txn_sale_amount",
        "pct_category_shopped_1plus",
    )
    segment = Window.partitionBy("sales_country", "member_status", "age_bracket").orderBy("period_start")
    before = F.lag(F.struct("period_start", *measures)).over(segment)
    j = history.withColumn("_before", before)
    is_last_month = F.add_months("_before.period_start", 1) == F.col("period_start")
    j = j.withColumns({f"prev_{m}": F.when(is_last_month, F.col(f"_before.{m}")) for m in measures})
    change = F.try_divide(
        F.col("sum_sales_incl_gst").cast("double"), F.col("prev_sum_sales_incl_gst").cast("double")
    ) - F.lit(1.0)
    return j.select(
        *G,
        "sum_sales_incl_gst",
        "prev_sum_sales_incl_gst",
        F.when(F.col("prev_sum_sales_incl_gst") != 0, change).alias("sales_change"),
        "sum_shoppers",
        "prev_sum_shoppers",
        "mean_txn_sale_amount",
        "prev_mean_txn_sale_amount",
        "pct_category_shopped_1plus",
        "prev_pct_category_shopped_1plus",
    )


def kpi_month_over_month_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
) -> DataFrame:
    """Month-over-month change of key member KPIs per segment across the history."""
    return month_over_month(monthly_kpis_range(load_star(spark, source_dir), first_month, last_month))


def monthly_shopper_sketches(lines: DataFrame, keys: list[str], lg_k: int = 14) -> DataFrame:
    """Per (keys): a mergeable HyperLogLog sketch of the non-NULL shoppers and a NULL flag."""
    cn = F.col("customer_number")
    return lines.groupBy(*keys).agg(
        F.hll_sketch_agg(cn, lg_k).alias("shopper_sketch"),
        F.max(F.when(cn.isNull(), 1).otherwise(0)).alias("has_null_shopper"),
    )


def rollup_shopper_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Combine stored sketches to any coarser key without re-reading lines."""
    return sketches.groupBy(*keys).agg(
        (
            F.hll_sketch_estimate(F.hll_union_agg("shopper_sketch", True))
            + F.max("has_null_shopper")
        ).alias("shoppers_estimate")
    )


def approx_shopper_rollup_job(
    spark: SparkSession,
    source_dir: str,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
) -> DataFrame:
    """Estimated distinct member shoppers per calendar quarter and sale country."""
    lines = monthly_lines(load_star(spark, source_dir), first_month, last_month)
    monthly = monthly_shopper_sketches(lines, ["period_start", "sales_country"])
    quarters = monthly.withColumn("quarter_start", F.trunc("period_start", "quarter"))
    out = rollup_shopper_sketches(quarters, ["quarter_start", "sales_country"])
    return out.select("quarter_start", "sales_country", F.col("shoppers_estimate").cast("bigint"))
