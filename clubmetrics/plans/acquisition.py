"""Acquisition jobs over dim_customer: the monthly acquisition report and its variants.

Each job takes (spark, source_dir) plus report parameters whose defaults are the monthly
reporting script's window, reads the tables under source_dir and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from .. import schemas as S
from .. import workspace
from ..operators import members as M
from ..sources import csv_export
from ..sources.tables import read_table


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "dim_customer")


def member_source_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer record with geography, join month and join fiscal year."""
    return M.member_source(_customers(spark, source_dir))


def new_members_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = C.ACQUISITION_START,
    end: dt.date = C.ACQUISITION_END,
) -> DataFrame:
    """Members who joined in the window in the reporting countries, with age and bracket."""
    return M.new_members(_customers(spark, source_dir), start, end)


def member_age_brackets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age at sign-up and age bracket for every customer record."""
    return M.member_age_brackets(_customers(spark, source_dir))


def export_acquisition(spark: SparkSession, report: DataFrame, export_root: str | None) -> str:
    """Write the report as one sorted CSV file (a new version under export_root)."""
    root = export_root or workspace.report_folder(spark, "acquisition_monthly")
    return csv_export.export_csv(
        report, root, [F.asc_nulls_last(k) for k in M.ACQUISITION_KEY]
    )


def acquisition_monthly_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = C.ACQUISITION_START,
    end: dt.date = C.ACQUISITION_END,
    export_root: str | None = None,
) -> DataFrame:
    """The monthly acquisition report, written as CSV and returned as read back from it."""
    report = M.acquisition_report(_customers(spark, source_dir), start, end)
    path = export_acquisition(spark, report, export_root)
    return csv_export.read_csv_back(spark, path, S.ACQUISITION)


def acquisition_csv_export_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = C.ACQUISITION_START,
    end: dt.date = C.ACQUISITION_END,
    export_root: str | None = None,
) -> DataFrame:
    """The acquisition report's CSV file as numbered text lines."""
    report = M.acquisition_report(_customers(spark, source_dir), start, end)
    path = export_acquisition(spark, report, export_root)
    return csv_export.read_csv_lines(spark, path)


def acquisition_csv_export_collated_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = C.ACQUISITION_START,
    end: dt.date = C.ACQUISITION_END,
    export_root: str | None = None,
) -> DataFrame:
    """The CSV text lines of the report that matches countries ignoring case and trailing spaces."""
    report = acquisition_monthly_collated_match_job(spark, source_dir, start, end)
    root = export_root or workspace.report_folder(spark, "acquisition_monthly_collated")
    return csv_export.read_csv_lines(spark, export_acquisition(spark, report, root))


def acquisition_monthly_age_fix_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = C.ACQUISITION_START,
    end: dt.date = C.ACQUISITION_END,
) -> DataFrame:
    """Acquisition report with seventeen-year-olds in 0-17."""
    return M.acquisition_report(
        _customers(spark, source_dir), start, end, bands=C.AGE_BANDS_CORRECTED
    )


def acquisition_monthly_collated_match_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = C.ACQUISITION_START,
    end: dt.date = C.ACQUISITION_END,
) -> DataFrame:
    """Acquisition report with the country test ignoring case and trailing spaces; groups keep
    the stored spelling."""
    return M.acquisition_report(
        _customers(spark, source_dir), start, end, collate_country=True
    )


def acquisition_year_to_date_job(
    spark: SparkSession, source_dir: str, period_end: dt.date = dt.date(2022, 3, 31)
) -> DataFrame:
    """Acquisition report for 1 January of period_end's year through period_end."""
    return M.acquisition_report(
        _customers(spark, source_dir), dt.date(period_end.year, 1, 1), period_end
    )


def acquisition_by_region_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = C.ACQUISITION_START,
    end: dt.date = C.ACQUISITION_END,
) -> DataFrame:
    """New members per join month, country and state or province."""
    members = M.new_members(_customers(spark, source_dir), start, end)
    return M.count_acquisitions(members, ("period_start", "country", "state_province"))


def acquisition_fiscal_year_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = C.ACQUISITION_START,
    end: dt.date = C.ACQUISITION_END,
) -> DataFrame:
    """New members per join fiscal year, country and age bracket."""
    members = M.new_members(_customers(spark, source_dir), start, end)
    return M.count_acquisitions(members, ("join_fin_year", "country", "age_bracket"))


def birth_date_capture_rate_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = C.ACQUISITION_START,
    end: dt.date = C.ACQUISITION_END,
) -> DataFrame:
    """Share of new members with a captured birth date, by join month and country."""
    members = M.new_members(_customers(spark, source_dir), start, end)
    agg = members.groupBy(F.col("join_cal_month_start").alias("period_start"), "country").agg(
        F.count(F.lit(1)).alias("members"),
        F.count("date_of_birth").alias("with_birth_date"),
    )
    return agg.select(
        "period_start",
        "country",
        "members",
        "with_birth_date",
        (F.col("with_birth_date").cast("double") / F.col("members")).alias("capture_rate"),
    )


def age_bracket_predictions(spark: SparkSession, source_dir: str, for_counts: bool = False):
    from ..operators import imputation
    from ..sources.tables import load_star

    return imputation.impute_age_brackets(load_star(spark, source_dir), for_counts)


def age_bracket_imputation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted age bracket for every member key without a known birth date."""
    preds, _ = age_bracket_predictions(spark, source_dir)
    return preds


def age_bracket_imputation_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out accuracy of the age-bracket model beside the most-common-bracket baseline."""
    _, report = age_bracket_predictions(spark, source_dir)
    return report


def imputed_acquisition_monthly_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = C.ACQUISITION_START,
    end: dt.date = C.ACQUISITION_END,
) -> DataFrame:
    """Acquisition report with unknown ages replaced by predicted brackets where predicted."""
    preds, _ = age_bracket_predictions(spark, source_dir, for_counts=True)
    customers = _customers(spark, source_dir)
    members = customers.where(M.country_filter(C.REPORTING_COUNTRIES)).where(
        F.col("date_joined").between(F.lit(start), F.lit(end))
    )
    aged = members.withColumn(
        "age_bracket",
        M.X.age_bracket(M.X.age_in_years("date_of_birth", "date_joined")),
    ).join(preds, "dim_customer_key", "left")
    bracket = F.when(
        (F.col("age_bracket") == C.UNKNOWN_AGE_BAND) & F.col("predicted_age_bracket").isNotNull(),
        F.col("predicted_age_bracket"),
    ).otherwise(F.col("age_bracket"))
    rows = aged.select(
        M.X.month_start("date_joined").alias("join_cal_month_start"),
        M.X.fiscal_year("date_joined").alias("join_fin_year"),
        "country",
        bracket.alias("age_bracket"),
    )
    return M.sort_nulls_last(M.count_acquisitions(rows), M.ACQUISITION_KEY)
