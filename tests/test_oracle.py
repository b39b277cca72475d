"""Queries against DuckDB SQL stating the same result over the same tables."""

from pathlib import Path

import pytest

import clubmetrics
from clubmetrics.plans import acquisition, kpi_sql, month_end, monthly, quality, windows

from .helpers import bag, duck

SQL = Path(clubmetrics.__file__).parent / "plans"


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_monthly_kpi_matches_sql(spark, folder):
    got = monthly.monthly_kpi_job(spark, folder).collect()
    want = duck(folder).execute((SQL / "monthly_kpi.sql").read_text()).fetchall()
    assert len(got) > 0
    assert bag(got) == bag(want)


def test_sales_lines_matches_sql(spark, folder):
    got = monthly.sales_lines_job(spark, folder).collect()
    want = duck(folder).execute((SQL / "sales_lines.sql").read_text()).fetchall()
    assert bag(got) == bag(want)


JOBS = {
    "new_members": acquisition.new_members_job,
    "member_age_brackets": acquisition.member_age_brackets_job,
    "birth_date_capture_rate": acquisition.birth_date_capture_rate_job,
    "location_channels": monthly.location_channels_job,
    "returns_by_segment": monthly.returns_by_segment_job,
    "customer_number_collisions": quality.customer_number_collisions_job,
    "late_sale_lines_report": quality.late_sale_lines_report_job,
    "gst_by_country_month": quality.gst_by_country_month_job,
    "orphan_key_report": quality.orphan_key_report_job,
}


FILE_JOBS = {
    "acquisition_monthly_age_fix": acquisition.acquisition_monthly_age_fix_job,
    "acquisition_monthly_collated_match": acquisition.acquisition_monthly_collated_match_job,
    "acquisition_year_to_date": acquisition.acquisition_year_to_date_job,
    "acquisition_by_region": acquisition.acquisition_by_region_job,
    "acquisition_fiscal_year": acquisition.acquisition_fiscal_year_job,
    "member_source": acquisition.member_source_job,
    "product_categories": monthly.product_categories_job,
    "duplicate_dimension_keys": quality.duplicate_dimension_keys_job,
    "fact_quality_quarantine": quality.fact_quality_quarantine_job,
    "star_source_schema_check": quality.star_source_schema_check_job,
}


KPI_JOBS = {
    "MEMBER_SPEND_LINES_SQL": monthly.member_spend_lines_job,
    "SPEND_PROFILE_SQL": monthly.spend_profile_job,
    "SHOPPER_CATEGORY_COUNTS_SQL": monthly.shopper_category_counts_job,
    "CATEGORY_PROFILE_SQL": monthly.category_profile_job,
    "MONTHLY_KPI_CORRECTED_PENETRATION_SQL": monthly.monthly_kpi_corrected_penetration_job,
    "MONTH_TO_DATE_KPI_SQL": monthly.month_to_date_kpi_job,
    "KPI_BY_CHANNEL_SQL": monthly.kpi_by_channel_job,
    "KPI_BY_LOCATION_SQL": monthly.kpi_by_location_job,
    "CATEGORY_SPEND_MIX_SQL": monthly.category_spend_mix_job,
    "SHOPPER_CATEGORY_DISTRIBUTION_SQL": monthly.shopper_category_distribution_job,
    "KPI_COUNTRY_TOTALS_SQL": monthly.kpi_country_totals_job,
    "KPI_HISTORY_BACKFILL_SQL": windows.kpi_history_backfill_job,
    "MEMBER_MONTHLY_ACTIVITY_SQL": windows.member_monthly_activity_job,
    "POOLED_WINDOW_KPI_SQL": windows.pooled_window_kpi_job,
    "CORE_SEGMENT_BASELINE_SQL": windows.core_segment_baseline_job,
    "WEEKLY_KPI_SQL": windows.weekly_kpi_job,
    "FISCAL_YEAR_KPI_SQL": windows.fiscal_year_kpi_job,
    "ROLLING_QUARTER_KPI_SQL": windows.rolling_quarter_kpi_job,
    "MONTHLY_KPI_COLLATED_MATCH_SQL": monthly.monthly_kpi_collated_match_job,
    "KPI_LINE_RECONCILIATION_SQL": monthly.kpi_line_reconciliation_job,
    "KPI_MONTH_OVER_MONTH_SQL": windows.kpi_month_over_month_job,
    "PRE_POST_LAUNCH_COMPARISON_SQL": windows.pre_post_launch_comparison_job,
    "YEAR_ON_YEAR_KPI_SQL": windows.year_on_year_kpi_job,
    "MONTH_END_RUNS_SQL": month_end.month_end_runs_job,
}


@pytest.mark.parametrize("name", sorted(KPI_JOBS))
def test_kpi_job_matches_sql(spark, folder, name):
    got = KPI_JOBS[name](spark, folder).collect()
    want = duck(folder).execute(getattr(kpi_sql, name)).fetchall()
    assert len(got) > 0
    assert bag(got) == bag(want)


def test_kpis_from_bucketed_members_match_sql(spark, folder):
    got = windows.member_sales_bucketed_job(spark, folder).collect()
    assert bag(got) == bag(duck(folder).execute(kpi_sql.KPI_HISTORY_BACKFILL_SQL).fetchall())


def test_acquisition_csv_text_matches_sql(spark, folder):
    got = acquisition.acquisition_csv_export_job(spark, folder).collect()
    want = duck(folder).execute((SQL / "acquisition_csv_lines.sql").read_text()).fetchall()
    assert [tuple(r) for r in sorted(got)] == sorted(want)
