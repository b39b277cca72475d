"""Segment KPIs: spend, transactions, shoppers, units, four ratios and multi-category penetration.

Counting rules (the monthly reporting rules):
- sums skip NULLs and are 0 when every value is NULL; returns (negative lines) subtract;
- distinct transactions and shoppers count NULL as one value of its own;
- a shopper's categories are the distinct marketing categories over all of its lines in the
  segment ('Others' included);
- penetration ("reference" rule) is the distinct count, NULL as a value, of "customer_number if
  the shopper has two or more categories else NULL": single-category shoppers (and the NULL
  shopper) collapse into one extra value. The "corrected" rule counts multi-category shoppers.

Plan shape: exact distinct counts are a two-level aggregation in one pass over the lines. Each
line is emitted twice, once in the shopper role (keyed by customer_number, carrying its category,
amount and quantity) and once in the transaction role (keyed by sale_transaction).
Grouping by (segment, role, id) keeps the lowest and highest hash of the category names, which
differ exactly when there are two or more, and sums spend and units: fixed-width aggregates that
combine map-side in generated code, whatever the names and number of categories. The step shuffles once. The last step reduces those rows
per segment; grouping treats the NULL sale country as a segment of its own, so no null-safe
join is needed, and the star join feeding the lines runs once whatever join strategy it uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from .. import schemas as S

MEASURES = (
    "sum_sales_incl_gst",
    "sum_txns",
    "sum_shoppers",
    "sum_units_sold",
    "mean_txn_sale_amount",
    "mean_member_rev",
    "mean_visit_freq",
    "mean_basket_size",
    "category_shopped_1plus",
    "pct_category_shopped_1plus",
)
SPEND_MEASURES = MEASURES[:8]


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def shopper_categories(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys, customer_number) with its spend, units and distinct categories."""
    return lines.groupBy(*keys, "customer_number").agg(
        F.sum("sale_amount_incl_gst").alias("_sales"),
        F.sum("sale_qty").alias("_units"),
        category_count(F.col("mkt_prod_category")).alias("sum_category_shopped"),
    )


def category_count(category: Column) -> Column:
    """Aggregate: the number of distinct categories; NULL is none."""
    return F.size(F.collect_set(category)).cast("bigint")


def penetration_count(ncat: Column, shopper: Column, rule: str) -> Column:
    """Aggregate over shopper rows: the multi-category shopper count under the given rule."""
    multi = ncat > 1
    if rule == C.PENETRATION_CORRECTED:
        return F.count_if(multi)
    if rule != C.PENETRATION_REFERENCE:
        raise ValueError(f"unknown penetration rule {rule!r}")
    # distinct non-NULL numbers of multi-category shoppers, plus one for the NULL value that
    # every other shopper (and the NULL shopper itself) maps to
    return F.count_if(multi & shopper.isNotNull()) + F.coalesce(
        F.max(F.when(~multi | shopper.isNull(), F.lit(1)).otherwise(F.lit(0))), F.lit(0)
    )


SHOPPER_ROLE = 0
TRANSACTION_ROLE = 1

def member_rows(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys, role, member): shoppers (keyed by customer_number) with spend, units
    and the lowest and highest hash of their categories' names; transactions (keyed by
    sale_transaction) with nothing else. NULL ids form their own member.

    The hashes have 64 bits: even among a thousand names, two alike have a chance below 1e-13."""
    category = F.col("mkt_prod_category")
    hashed = F.when(category.isNotNull(), F.xxhash64(category))
    roles = F.explode(
        F.array(
            F.struct(
                F.lit(SHOPPER_ROLE).alias("role"),
                F.col("customer_number").alias("member"),
                hashed.alias("low_category"),
                hashed.alias("high_category"),
                F.col("sale_amount_incl_gst").alias("sales"),
                F.col("sale_qty").alias("units"),
            ),
            F.struct(
                F.lit(TRANSACTION_ROLE).alias("role"),
                F.col("sale_transaction").alias("member"),
                F.lit(None).cast("bigint").alias("low_category"),
                F.lit(None).cast("bigint").alias("high_category"),
                F.lit(None).cast(S.MONEY).alias("sales"),
                F.lit(None).cast("int").alias("units"),
            ),
        )
    )
    keys = list(keys)
    tagged = lines.select(*keys, roles.alias("r")).select(*keys, "r.*")
    return merge_member_rows(tagged, keys)


def merge_member_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine member rows to (keys, role, member): category bounds widen, spend and units add.

    Every aggregate is decomposable, so Spark combines map-side and shuffles once on
    (keys, role, member); a hot shopper (a shared store card) or the NULL transaction becomes a
    few partial rows per task, never one whole group in one task. Rows of several months merge
    into a window without re-reading lines."""
    return rows.groupBy(*keys, "role", "member").agg(
        F.min("low_category").alias("low_category"),
        F.max("high_category").alias("high_category"),
        F.sum("sales").alias("sales"),
        F.sum("units").alias("units"),
    )


def kpis_from_members(
    members: DataFrame,
    keys: Sequence[str],
    penetration: str = C.PENETRATION_REFERENCE,
    with_penetration: bool = True,
) -> DataFrame:
    """The KPI measures per keys from member rows (see member_rows)."""
    keys = list(keys)
    shopper = F.col("role") == SHOPPER_ROLE
    aggs = [
        F.coalesce(F.sum("sales"), F.lit(0)).cast(S.MONEY_SUM).alias("sum_sales_incl_gst"),
        F.count_if(F.col("role") == TRANSACTION_ROLE).alias("sum_txns"),
        F.count_if(shopper).alias("sum_shoppers"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("sum_units_sold"),
    ]
    if with_penetration:
        number = F.when(shopper, F.col("member"))
        multi = F.coalesce(F.col("low_category") != F.col("high_category"), F.lit(False))
        if penetration == C.PENETRATION_CORRECTED:
            one_plus = F.count_if(shopper & multi)
        elif penetration == C.PENETRATION_REFERENCE:
            # distinct non-NULL numbers of multi-category shoppers, plus one for the NULL value
            # that every other shopper (and the NULL shopper itself) maps to
            one_plus = F.count_if(shopper & multi & number.isNotNull()) + F.coalesce(
                F.max(F.when(shopper & (~multi | number.isNull()), F.lit(1))), F.lit(0)
            )
        else:
            raise ValueError(f"unknown penetration rule {penetration!r}")
        aggs.append(one_plus.cast("bigint").alias("category_shopped_1plus"))
    seg = members.groupBy(*keys).agg(*aggs)
    out = [
        *keys,
        "sum_sales_incl_gst",
        "sum_txns",
        "sum_shoppers",
        "sum_units_sold",
        ratio(F.col("sum_sales_incl_gst"), F.col("sum_txns")).alias("mean_txn_sale_amount"),
        ratio(F.col("sum_sales_incl_gst"), F.col("sum_shoppers")).alias("mean_member_rev"),
        ratio(F.col("sum_txns"), F.col("sum_shoppers")).alias("mean_visit_freq"),
        ratio(F.col("sum_units_sold"), F.col("sum_txns")).alias("mean_basket_size"),
    ]
    if with_penetration:
        out += [
            "category_shopped_1plus",
            ratio(F.col("category_shopped_1plus"), F.col("sum_shoppers")).alias(
                "pct_category_shopped_1plus"
            ),
        ]
    return seg.select(*out)


def segment_kpis(
    lines: DataFrame,
    keys: Sequence[str],
    penetration: str = C.PENETRATION_REFERENCE,
    with_penetration: bool = True,
) -> DataFrame:
    """The ten KPI measures per segment key over labelled member lines.

    lines needs keys plus customer_number, sale_transaction, sale_amount_incl_gst, sale_qty
    and mkt_prod_category. One row per key combination that has lines.
    """
    return kpis_from_members(member_rows(lines, keys), keys, penetration, with_penetration)


def spend_profile(lines: DataFrame, keys: Sequence[str] = C.SEGMENT_KEY) -> DataFrame:
    """Sales, transactions, shoppers, units and four ratios per segment."""
    return segment_kpis(lines, keys, with_penetration=False)


def shopper_category_counts(
    lines: DataFrame, keys: Sequence[str] = C.SEGMENT_KEY
) -> DataFrame:
    """Distinct marketing categories per (segment, shopper)."""
    return shopper_categories(lines, keys).select(
        *keys, "customer_number", F.col("sum_category_shopped").cast("bigint")
    )


def category_profile(
    counts: DataFrame,
    keys: Sequence[str] = C.SEGMENT_KEY,
    penetration: str = C.PENETRATION_REFERENCE,
) -> DataFrame:
    """Multi-category penetration per segment from shopper_category_counts."""
    seg = counts.groupBy(*keys).agg(
        penetration_count(
            F.col("sum_category_shopped"), F.col("customer_number"), penetration
        )
        .cast("bigint")
        .alias("category_shopped_1plus"),
        F.count(F.lit(1)).alias("_shoppers"),
    )
    return seg.select(
        *keys,
        "category_shopped_1plus",
        ratio(F.col("category_shopped_1plus"), F.col("_shoppers")).alias(
            "pct_category_shopped_1plus"
        ),
    )


def join_profiles(
    spend: DataFrame, category: DataFrame, keys: Sequence[str] = C.SEGMENT_KEY
) -> DataFrame:
    """Left join of a spend profile and a category profile on the segment key, NULL keys
    matching NULL (a NULL sale country is a segment of its own). Both sides hold one row per
    segment, so the join is small; segment_kpis computes the same result in one pass."""
    keys = list(keys)
    right = category.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in category.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = term if cond is None else cond & term
    return spend.join(right, cond, "left").drop(*[f"_r_{k}" for k in keys])
