"""Monthly member KPI jobs over the sales star schema.

Each job takes (spark, source_dir) plus report parameters (defaults: the January 2022 run of
the monthly reporting script) and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from .. import schemas as S
from ..functions import columns as X
from ..operators import kpi as K
from ..operators import sales as L
from ..sources.tables import StarTables, catalog_star, load_star, read_table

G = list(C.SEGMENT_KEY)


def star(spark: SparkSession, source_dir: str) -> StarTables:
    return load_star(spark, source_dir)


def sales_lines_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = dt.date(2022, 1, 1),
    end: dt.date = C.KPI_PERIOD_END,
) -> DataFrame:
    """Star join of non-voucher sale lines dated in [start, end]."""
    return L.sales_lines(star(spark, source_dir), start, end)


def member_spend_lines_job(
    spark: SparkSession,
    source_dir: str,
    period_end: dt.date = C.KPI_PERIOD_END,
    label: str = C.MEMBER_LABEL,
) -> DataFrame:
    """Members' labelled sale lines for the month to period_end."""
    return L.member_spend_lines(star(spark, source_dir), period_end, label)


def product_categories_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketing product category for every product record."""
    return L.product_categories(read_table(spark, source_dir, "dim_product"))


def location_channels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales channel and display location for every location record."""
    return L.location_channels(
        read_table(spark, source_dir, "dim_location"),
        read_table(spark, source_dir, "location_channel_map"),
    )


def monthly_kpi(
    t: StarTables,
    period_end: dt.date = C.KPI_PERIOD_END,
    label: str = C.MEMBER_LABEL,
    penetration: str = C.PENETRATION_REFERENCE,
    collate_label: bool = False,
) -> DataFrame:
    """The flagship monthly member KPIs (14 columns) for the month to period_end."""
    lines = L.member_spend_lines(t, period_end, label, collate_label)
    return K.segment_kpis(lines, G, penetration)


def monthly_kpi_job(
    spark: SparkSession,
    source_dir: str,
    period_end: dt.date = C.KPI_PERIOD_END,
    label: str = C.MEMBER_LABEL,
) -> DataFrame:
    """Monthly member KPIs per month, sale country, member status and age bracket."""
    return monthly_kpi(star(spark, source_dir), period_end, label)


def warehouse_monthly_kpi_job(
    spark: SparkSession,
    names: Mapping[str, str] | None = None,
    period_end: dt.date = C.KPI_PERIOD_END,
    label: str = C.MEMBER_LABEL,
) -> DataFrame:
    """Monthly member KPIs over warehouse tables reached by name (see tables.catalog_star)."""
    return monthly_kpi(catalog_star(spark, names), period_end, label)


def monthly_kpi_corrected_penetration_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = C.KPI_PERIOD_END
) -> DataFrame:
    """Monthly KPIs with penetration counting only shoppers of two or more categories."""
    return monthly_kpi(
        star(spark, source_dir), period_end, penetration=C.PENETRATION_CORRECTED
    )


def month_to_date_kpi_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = dt.date(2022, 1, 15)
) -> DataFrame:
    """Mid-month flash: the monthly KPIs from the first of the month to period_end."""
    return monthly_kpi(star(spark, source_dir), period_end)


def monthly_kpi_collated_match_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = C.KPI_PERIOD_END
) -> DataFrame:
    """Monthly KPIs with the member label matched ignoring case and trailing spaces."""
    return monthly_kpi(star(spark, source_dir), period_end, collate_label=True)


def _month_lines(spark: SparkSession, source_dir: str, period_end: dt.date) -> DataFrame:
    return L.member_spend_lines(star(spark, source_dir), period_end)


def spend_profile_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = C.KPI_PERIOD_END
) -> DataFrame:
    """Spend side of the monthly KPIs per segment."""
    return K.spend_profile(_month_lines(spark, source_dir, period_end), G)


def shopper_category_counts_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = C.KPI_PERIOD_END
) -> DataFrame:
    """Distinct marketing categories per shopper and segment."""
    return K.shopper_category_counts(_month_lines(spark, source_dir, period_end), G)


def category_profile_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = C.KPI_PERIOD_END
) -> DataFrame:
    """Multi-category penetration per segment."""
    counts = K.shopper_category_counts(_month_lines(spark, source_dir, period_end), G)
    return K.category_profile(counts, G)


def kpi_by_channel_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = C.KPI_PERIOD_END
) -> DataFrame:
    """Monthly member spend KPIs per sale country, sales channel and member status."""
    keys = ["period_start", "sales_country", "sales_channel", "member_status"]
    kpis = K.segment_kpis(_month_lines(spark, source_dir, period_end), keys, with_penetration=False)
    return kpis.select(
        *keys,
        "sum_sales_incl_gst",
        "sum_txns",
        "sum_shoppers",
        "sum_units_sold",
        "mean_txn_sale_amount",
        "mean_visit_freq",
        "mean_basket_size",
    )


def kpi_by_location_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = C.KPI_PERIOD_END
) -> DataFrame:
    """Monthly member sales, transactions and shoppers per store or web shop."""
    keys = ["period_start", "sales_location", "sales_channel"]
    kpis = K.segment_kpis(_month_lines(spark, source_dir, period_end), keys, with_penetration=False)
    return kpis.select(*keys, "sum_sales_incl_gst", "sum_txns", "sum_shoppers", "mean_txn_sale_amount")


def category_spend_mix_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = C.KPI_PERIOD_END
) -> DataFrame:
    """Member spend, units, transactions and shoppers per category within each segment."""
    keys = G + ["mkt_prod_category"]
    kpis = K.segment_kpis(_month_lines(spark, source_dir, period_end), keys, with_penetration=False)
    # at most one row per category within a segment, so this window is over a handful of rows
    seg_sales = F.sum("sum_sales_incl_gst").over(Window.partitionBy(*G))
    return kpis.select(
        *keys,
        "sum_sales_incl_gst",
        "sum_units_sold",
        "sum_txns",
        "sum_shoppers",
        F.try_divide(F.col("sum_sales_incl_gst").cast("double"), seg_sales.cast("double")).alias(
            "share_of_segment_sales"
        ),
    )


def shopper_category_distribution_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = C.KPI_PERIOD_END
) -> DataFrame:
    """Shoppers per segment by the number of categories they bought from."""
    counts = K.shopper_category_counts(_month_lines(spark, source_dir, period_end), G)
    return counts.groupBy(*G, F.col("sum_category_shopped").alias("categories_shopped")).agg(
        F.count(F.lit(1)).alias("shoppers")
    )


def kpi_country_totals_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = C.KPI_PERIOD_END
) -> DataFrame:
    """Monthly member KPIs per sale country, distinct counts recomputed at that level."""
    return K.segment_kpis(
        _month_lines(spark, source_dir, period_end), ["period_start", "sales_country"]
    )


def returns_by_segment_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = C.KPI_PERIOD_END
) -> DataFrame:
    """Returned value, gross sales and return rate per monthly segment."""
    amt = F.col("sale_amount_incl_gst")
    agg = _month_lines(spark, source_dir, period_end).groupBy(*G).agg(
        F.count_if(amt < 0).alias("return_lines"),
        F.coalesce(F.sum(F.when(amt < 0, amt)), F.lit(0)).cast(S.MONEY_SUM).alias("returned_incl_gst"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast(S.MONEY_SUM).alias("gross_sales_incl_gst"),
    )
    return agg.select(
        *G,
        "return_lines",
        "returned_incl_gst",
        "gross_sales_incl_gst",
        F.try_divide(
            (-F.col("returned_incl_gst")).cast("double"), F.col("gross_sales_incl_gst").cast("double")
        ).alias("return_rate"),
    )


def transaction_value_quantiles_job(
    spark: SparkSession,
    source_dir: str,
    period_end: dt.date = C.KPI_PERIOD_END,
    accuracy: int = 10000,
) -> DataFrame:
    """Median and 90th percentile transaction value per month, sale country and status.

    Percentiles use Spark's mergeable quantile sketch (relative rank error 1/accuracy), so a
    large group is summarised map-side instead of being sorted in one task."""
    keys = ["period_start", "sales_country", "member_status"]
    txns = (
        _month_lines(spark, source_dir, period_end)
        .where(F.col("sale_transaction").isNotNull())
        .groupBy(*keys, "sale_transaction")
        .agg(F.sum("sale_amount_incl_gst").alias("value"))
        .where(F.col("value").isNotNull())
    )
    agg = txns.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        *keys, "txn_count", F.col("_q")[0].alias("p50_value"), F.col("_q")[1].alias("p90_value")
    )


def approx_segment_kpis(
    lines: DataFrame, keys: list[str], txn_lg_k: int = 14, shopper_lg_k: int = 16
) -> DataFrame:
    """Segment KPIs with transactions, shoppers and penetration estimated from sketches.

    The lines are reduced at once to one row per segment and category, so neither shoppers nor
    transactions are shuffled. Transactions use a HyperLogLog sketch (standard error 0.8%).
    Shoppers use theta sketches, exact up to 2^shopper_lg_k shoppers: their intersections across
    categories give the shoppers of two or more. NULL counts as one value, tracked as a flag."""
    txn, shopper = F.col("sale_transaction"), F.col("customer_number")
    parts = lines.groupBy(*keys, "mkt_prod_category").agg(
        F.sum("sale_amount_incl_gst").alias("_sales"),
        F.sum("sale_qty").alias("_units"),
        F.hll_sketch_agg(txn, txn_lg_k).alias("_txns"),
        F.max(txn.isNull().cast("int")).alias("_null_txn"),
        F.theta_sketch_agg(shopper, shopper_lg_k).alias("_shoppers"),
        F.max(shopper.isNull().cast("int")).alias("_null_shopper"),
    )
    # one sketch per marketing category, a list no longer than the category map
    sketches = F.collect_list("_shoppers")
    seg = parts.groupBy(*keys).agg(
        F.coalesce(F.sum("_sales"), F.lit(0)).cast(S.MONEY_SUM).alias("sum_sales_incl_gst"),
        (F.hll_sketch_estimate(F.hll_union_agg("_txns", True)) + F.max("_null_txn"))
        .cast("bigint")
        .alias("sum_txns"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("sum_units_sold"),
        F.max("_null_shopper").alias("_null_shopper"),
        sketches.alias("_sketches"),
    )

    def meet(seen, sketch):
        both = F.theta_intersection(seen["any"], sketch)
        return F.struct(
            F.theta_union(seen["any"], sketch, shopper_lg_k).alias("any"),
            F.theta_union(seen["several"], both, shopper_lg_k).alias("several"),
        )

    first = F.col("_sketches")[0]
    start = F.struct(first.alias("any"), F.theta_difference(first, first).alias("several"))
    rest = F.slice("_sketches", 2, F.size("_sketches"))
    seg = (
        seg.withColumn("_met", F.aggregate(rest, start, meet))
        .withColumn("_any", F.theta_sketch_estimate("_met.any"))
        .withColumn("_several", F.theta_sketch_estimate("_met.several"))
        .withColumn("sum_shoppers", (F.col("_any") + F.col("_null_shopper")).cast("bigint"))
    )
    # shoppers of one category, and the NULL shopper, count as one value together
    others = (F.col("_any") > F.col("_several")) | (F.col("_null_shopper") == 1)
    seg = seg.withColumn(
        "category_shopped_1plus", (F.col("_several") + others.cast("int")).cast("bigint")
    )

    def r(a: str, b: str):
        return F.try_divide(F.col(a).cast("double"), F.col(b).cast("double"))

    return seg.select(
        *keys,
        "sum_sales_incl_gst",
        "sum_txns",
        "sum_shoppers",
        "sum_units_sold",
        r("sum_sales_incl_gst", "sum_txns").alias("mean_txn_sale_amount"),
        r("sum_sales_incl_gst", "sum_shoppers").alias("mean_member_rev"),
        r("sum_txns", "sum_shoppers").alias("mean_visit_freq"),
        r("sum_units_sold", "sum_txns").alias("mean_basket_size"),
        "category_shopped_1plus",
        r("category_shopped_1plus", "sum_shoppers").alias("pct_category_shopped_1plus"),
    )


def approx_monthly_kpi_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = C.KPI_PERIOD_END
) -> DataFrame:
    """Monthly member KPIs with estimated distinct counts."""
    return approx_segment_kpis(_month_lines(spark, source_dir, period_end), G)


def kpi_line_reconciliation_job(
    spark: SparkSession,
    source_dir: str,
    period_end: dt.date = C.KPI_PERIOD_END,
    label: str = C.MEMBER_LABEL,
) -> DataFrame:
    """Line counts and tax-inclusive value at each stage from the fact to the KPI lines."""
    t = star(spark, source_dir)
    stored = {"fact": F.lit(True), "non_voucher": F.col("dim_gift_voucher_key") == C.NO_VOUCHER_KEY}
    dated = {"in_window": F.lit(True), "member": L.member_filter(label)}
    window = L.sales_lines(t, X.first_of_month(period_end), period_end)
    return _stage_totals(t.fact, stored).unionByName(_stage_totals(window, dated))


def _stage_totals(lines: DataFrame, stages: dict[str, Column]) -> DataFrame:
    """One row per stage with the count and value of the lines that reach it, in one pass."""
    amount = F.col("sale_amount_incl_gst")
    totals = lines.agg(
        *[
            F.struct(
                F.lit(name).alias("stage"),
                F.count_if(reached).alias("row_count"),
                F.coalesce(F.sum(F.when(reached, amount)), F.lit(0))
                .cast(S.MONEY_SUM)
                .alias("sales_incl_gst"),
            ).alias(name)
            for name, reached in stages.items()
        ]
    )
    return totals.select(F.inline(F.array(*stages)))
