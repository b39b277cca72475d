"""Relations that must hold between queries over the same tables."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from clubmetrics import config as C
from clubmetrics.operators import kpi as K
from clubmetrics.operators import members as M
from clubmetrics.plans import acquisition as A
from clubmetrics.plans import monthly as Mo
from clubmetrics.plans import windows as W
from clubmetrics.sources.tables import load_star, read_table

from .helpers import bag, by_key

D = dt.date


@pytest.fixture(scope="module")
def star01(spark, sf01):
    return load_star(spark, sf01)


def test_backfill_month_equals_monthly_run(spark, star01):
    hist = W.monthly_kpis_range(star01, D(2021, 10, 1), D(2022, 1, 1))
    for month_end in (D(2021, 10, 31), D(2022, 1, 31)):
        month = hist.where(F.col("period_start") == F.lit(month_end.replace(day=1))).collect()
        single = Mo.monthly_kpi(star01, month_end).collect()
        assert bag(month) == bag(single)


def test_corrected_penetration_is_reference_minus_at_most_one(spark, star01):
    ref = by_key(Mo.monthly_kpi(star01).collect(), 4)
    cor = by_key(Mo.monthly_kpi(star01, penetration=C.PENETRATION_CORRECTED).collect(), 4)
    assert ref.keys() == cor.keys()
    for k in ref:
        assert ref[k][:8] == cor[k][:8]
        assert ref[k][8] - cor[k][8] in (0, 1)
        assert 0 < ref[k][9] <= 1


def test_segment_invariants(spark, star01):
    kpi = by_key(Mo.monthly_kpi(star01).collect(), 4)
    lines = Mo.L.member_spend_lines(star01, C.KPI_PERIOD_END)
    counts = K.shopper_category_counts(lines, list(C.SEGMENT_KEY))
    shoppers = by_key(counts.groupBy(*C.SEGMENT_KEY).count().collect(), 4)
    assert {k: v[0] for k, v in shoppers.items()} == {k: v[2] for k, v in kpi.items()}


def test_acquisition_variants_keep_totals(spark, sf01):
    base = A.acquisition_monthly_job(spark, sf01).collect()
    fixed = A.acquisition_monthly_age_fix_job(spark, sf01).collect()
    region = A.acquisition_by_region_job(spark, sf01).collect()
    collated = {tuple(r[:4]): r[4] for r in A.acquisition_monthly_collated_match_job(spark, sf01).collect()}
    total = sum(r.n for r in base)
    assert total == sum(r.n for r in fixed) == sum(r.n for r in region)
    young = {"0-17", "18-24"}
    assert bag([r for r in base if r.age_bracket not in young]) == bag(
        [r for r in fixed if r.age_bracket not in young]
    )
    for r in base:
        assert collated[tuple(r[:4])] == r.n
    keys = [tuple(r[:4]) for r in base]
    assert keys == sorted(keys), "report is sorted by its key"


def test_acquisition_counts_repeated_rows(spark):
    rows = [(1, "A", "Club Member", True, None, D(2021, 5, 3), "Australia", None, None)] * 2
    df = spark.createDataFrame(rows, read_schema())
    got = M.acquisition_report(df, D(2020, 1, 1), D(2022, 1, 31)).collect()
    assert [tuple(r) for r in got] == [(D(2021, 5, 1), 2021, "Australia", "", 2)]


def read_schema():
    from clubmetrics import schemas as S

    return S.DIM_CUSTOMER


def test_pooled_sums_equal_monthly_sums(spark, star01):
    pooled = W.window_kpis(star01, D(2021, 5, 1), D(2021, 7, 31), ["window_start"]).first()
    monthly_lines = W.monthly_lines(star01, D(2021, 5, 1), D(2021, 7, 1))
    monthly = K.segment_kpis(monthly_lines, ["period_start"]).agg(
        F.sum("sum_sales_incl_gst"), F.sum("sum_txns")
    ).first()
    assert pooled.sum_sales_incl_gst == monthly[0]
    assert pooled.sum_txns <= monthly[1]


def test_customer_reads_fail_on_missing_column(spark, sf001, scratch_dir):
    from clubmetrics.schemas import SchemaError

    read_table(spark, sf001, "dim_customer").drop("date_joined").write.parquet(
        f"{scratch_dir}/dim_customer.parquet"
    )
    with pytest.raises(SchemaError):
        read_table(spark, scratch_dir, "dim_customer")


def test_approx_kpis_within_tolerance(spark, sf01):
    exact = by_key(Mo.monthly_kpi_job(spark, sf01).collect(), 4)
    approx = by_key(Mo.approx_monthly_kpi_job(spark, sf01).collect(), 4)
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert a[0] == e[0] and a[3] == e[3]
        for i in (1, 2, 8):
            assert abs(a[i] - e[i]) <= 0.05 * e[i]
        for i in (4, 5, 6, 7, 9):
            assert a[i] == pytest.approx(e[i], rel=0.11)


def test_estimates_hold_beyond_the_exact_sketch_size(spark):
    # made-up lines: 300,000 shoppers, of whom every tenth buys in a second category
    lines = spark.range(330_000).selectExpr(
        "'a' AS seg",
        "CAST(id % 300000 AS string) AS customer_number",
        "CAST(id AS string) AS sale_transaction",
        "CAST(1 AS decimal(18,4)) AS sale_amount_incl_gst",
        "1 AS sale_qty",
        "IF(id < 300000, 'Bags', 'Footwear') AS mkt_prod_category",
    )
    row = Mo.approx_segment_kpis(lines, ["seg"]).first()
    assert row["sum_txns"] == pytest.approx(330_000, rel=0.05)
    assert row["sum_shoppers"] == pytest.approx(300_000, rel=0.05)
    assert row["category_shopped_1plus"] == pytest.approx(30_001, rel=0.05)


def test_quantiles_rank_within_one_percent(spark, sf01):
    lines = Mo.L.member_spend_lines(Mo.star(spark, sf01), C.KPI_PERIOD_END)
    keys = ["period_start", "sales_country", "member_status"]
    values = (
        lines.where(F.col("sale_transaction").isNotNull())
        .groupBy(*keys, "sale_transaction")
        .agg(F.sum("sale_amount_incl_gst").alias("v"))
        .where(F.col("v").isNotNull())
        .collect()
    )
    groups = {}
    for r in values:
        groups.setdefault(tuple(r[:3]), []).append(float(r.v))
    for r in Mo.transaction_value_quantiles_job(spark, sf01).collect():
        vals = sorted(groups[tuple(r[:3])])
        assert r.txn_count == len(vals)
        slack = max(1, int(0.01 * len(vals)))
        for q, got in ((0.5, r.p50_value), (0.9, r.p90_value)):
            target = q * len(vals)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(x - target) for x in ranks) <= slack + 1


def test_shopper_rollup_within_tolerance(spark, sf01, star01):
    est = {tuple(r[:2]): r[2] for r in W.approx_shopper_rollup_job(spark, sf01).collect()}
    lines = W.monthly_lines(star01, W.HISTORY_FIRST_MONTH, W.HISTORY_LAST_MONTH)
    exact = (
        lines.withColumn("q", F.trunc("period_start", "quarter"))
        .groupBy("q", "sales_country")
        .agg((F.count_distinct("customer_number") + F.max(F.col("customer_number").isNull().cast("int"))).alias("n"))
        .collect()
    )
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r.q, r.sales_country)] - r.n) <= 0.05 * r.n


def _kpi_lines(spark, rows):
    schema = (
        "seg string, customer_number string, sale_transaction string, "
        "sale_amount_incl_gst decimal(18,4), sale_qty int, mkt_prod_category string"
    )
    rows = [
        (seg, cn, txn, None if amt is None else decimal.Decimal(amt), qty, cat)
        for seg, cn, txn, amt, qty, cat in rows
    ]
    return spark.createDataFrame(rows, schema)


def test_any_number_of_categories_counts_exactly(spark):
    # made-up lines: one shopper buys in 80 categories, another 80 times in one
    rows = [("a", cn, f"{cn}{i}", 1, 1, f"category {i if cn == 'many' else 0}") for i in range(80) for cn in ("many", "one")]
    lines = _kpi_lines(spark, rows)
    counts = {r["customer_number"]: r["sum_category_shopped"] for r in K.shopper_categories(lines, ["seg"]).collect()}
    assert counts == {"many": 80, "one": 1}
    members = K.member_rows(lines, ["seg"]).where("role = 0")
    several = members.selectExpr("member", "low_category != high_category").collect()
    assert dict(map(tuple, several)) == {cn: n > 1 for cn, n in counts.items()}
    assert K.segment_kpis(lines, ["seg"], C.PENETRATION_CORRECTED).first()["category_shopped_1plus"] == 1


def test_category_counts_equal_distinct_counts(spark):
    # small made-up lines: repeats, a NULL shopper spanning categories, a NULL transaction
    cats = [name for name, _ in C.PRODUCT_CATEGORIES] + [C.OTHER_CATEGORY]
    rows = [
        ("a", "c1", "t1", 10, 1, cats[0]),
        ("a", "c1", "t1", 10, 1, cats[0]),
        ("a", "c1", "t2", -5, -1, cats[5]),
        ("a", None, "t3", 7, 2, cats[1]),
        ("a", None, "t4", 3, 1, cats[2]),
        ("a", "c2", None, None, None, cats[3]),
        ("b", "c1", "t5", 1, 1, cats[4]),
    ]
    lines = _kpi_lines(spark, rows)
    got = {r["seg"]: r for r in K.segment_kpis(lines, ["seg"]).collect()}
    # brute force of the counting rule: each shopper maps to its number when it has two or
    # more categories, else NULL; count the distinct values with NULL counted once
    per_shopper = {}
    for seg, cn, _, _, _, cat in rows:
        per_shopper.setdefault((seg, cn), set()).add(cat)
    values = {}
    for (seg, cn), shopper_cats in per_shopper.items():
        values.setdefault(seg, set()).add(cn if len(shopper_cats) > 1 else None)
    assert got["a"]["sum_txns"] == 5 and got["a"]["sum_shoppers"] == 3
    for seg in ("a", "b"):
        assert got[seg]["category_shopped_1plus"] == len(values[seg])


def test_unlisted_category_counts_as_one_of_its_own(spark):
    rows = [("a", "c1", "t1", 1, 1, "Not A Category"), ("a", "c1", "t1", 1, 1, C.OTHER_CATEGORY)]
    assert K.shopper_categories(_kpi_lines(spark, rows), ["seg"]).first()["sum_category_shopped"] == 2
