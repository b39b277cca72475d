"""Physical-plan checks: no Python in the hot path, no Cartesian products, pushed-down scans."""

import datetime as dt

import pytest

from clubmetrics.plans import acquisition, monthly, windows


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    "job",
    [
        monthly.monthly_kpi_job,
        monthly.sales_lines_job,
        windows.rolling_quarter_kpi_job,
        acquisition.acquisition_monthly_age_fix_job,
    ],
)
def test_no_python_or_cartesian(spark, sf001, job):
    p = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p


def test_fact_scan_is_pruned_and_filtered(spark, sf001):
    p = plan_text(monthly.monthly_kpi_job(spark, sf001))
    blocks = [b.strip() for b in p.split("\n\n")]
    blocks = [b for b in blocks if b.lstrip("(0123456789) ").startswith("Scan parquet")]
    fact = [b for b in blocks if "fact_sales_trans" in b]
    assert fact
    for b in fact:
        pushed = next(line for line in b.splitlines() if line.startswith("PushedFilters"))
        schema = next(line for line in b.splitlines() if line.startswith("ReadSchema"))
        assert "GreaterThanOrEqual(dim_date_key,20220101)" in pushed
        assert "LessThanOrEqual(dim_date_key,20220131)" in pushed
        assert "EqualTo(dim_gift_voucher_key,-1)" in pushed
        assert "etl_loaded_at" not in schema and "sale_amount_excl_gst" not in schema


def test_empty_window_reads_nothing(spark, sf001):
    out = monthly.monthly_kpi(monthly.star(spark, sf001), dt.date(1990, 1, 31))
    assert out.count() == 0


def test_star_join_runs_once(spark, sf001):
    p = plan_text(monthly.monthly_kpi_job(spark, sf001))
    initial = p.split("== Initial Plan ==")[-1] if "== Initial Plan ==" in p else p
    tree = initial.split("\n\n")[0]
    assert tree.count("fact_sales_trans") <= 1
    blocks = [b.strip() for b in p.split("\n\n")]
    fact_scans = [b for b in blocks if b.lstrip("(0123456789) ").startswith("Scan parquet") and "fact_sales_trans" in b]
    assert len(fact_scans) == 1
