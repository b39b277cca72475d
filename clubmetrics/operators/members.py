"""Member-side views over dim_customer: the member source, new members and ages at sign-up."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X

MEMBER_COLUMNS = (
    "customer_number",
    "customer_type",
    "contact_by_email",
    "join_cal_month_start",
    "join_fin_year",
    "country",
    "state_province",
    "city_town",
    "date_of_birth",
    "date_joined",
)


def member_source(
    customers: DataFrame, fiscal_start_month: int = C.FISCAL_START_MONTH
) -> DataFrame:
    """Every customer record with geography, join month and join fiscal year; no filter."""
    return customers.select(
        "customer_number",
        "customer_type",
        "contact_by_email",
        X.month_start("date_joined").alias("join_cal_month_start"),
        X.fiscal_year("date_joined", fiscal_start_month).alias("join_fin_year"),
        "country",
        "state_province",
        "city_town",
        "date_of_birth",
        "date_joined",
    )


def with_age(
    df: DataFrame, bands: Sequence[tuple[int, str]] = C.AGE_BANDS
) -> DataFrame:
    """Add member_age (completed years at sign-up) and age_bracket."""
    return df.withColumn(
        "member_age", X.age_in_years("date_of_birth", "date_joined")
    ).withColumn("age_bracket", X.age_bracket("member_age", bands))


def country_filter(countries: Sequence[str], collate: bool = False) -> Column:
    """Home-country test: exact by default, or as a case/trailing-space-insensitive collation."""
    if collate:
        return X.collated("country").isin([c.lower().rstrip() for c in countries])
    return F.col("country").isin(list(countries))


def new_members(
    customers: DataFrame,
    start: dt.date,
    end: dt.date,
    countries: Sequence[str] = C.REPORTING_COUNTRIES,
    bands: Sequence[tuple[int, str]] = C.AGE_BANDS,
    collate_country: bool = False,
    fiscal_start_month: int = C.FISCAL_START_MONTH,
) -> DataFrame:
    """Customer records that joined in [start, end] in the reporting countries, with age and
    bracket. Repeated records stay; the customer type is not checked."""
    src = customers.where(country_filter(countries, collate_country)).where(
        F.col("date_joined").between(F.lit(start), F.lit(end))
    )
    return with_age(member_source(src, fiscal_start_month), bands)


def member_age_brackets(
    customers: DataFrame, bands: Sequence[tuple[int, str]] = C.AGE_BANDS
) -> DataFrame:
    """Age at sign-up and its bracket for every customer record."""
    age = X.age_in_years("date_of_birth", "date_joined")
    return customers.select(
        "dim_customer_key",
        "customer_number",
        age.alias("member_age"),
        X.age_bracket(age, bands).alias("age_bracket"),
    )


ACQUISITION_KEY = ("period_start", "join_fin_year", "country", "age_bracket")


def count_acquisitions(members: DataFrame, keys: Sequence[str] = ACQUISITION_KEY) -> DataFrame:
    """Rows (not distinct customers) per key; only keys that occur."""
    return (
        members.withColumnRenamed("join_cal_month_start", "period_start")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def sort_nulls_last(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def acquisition_report(
    customers: DataFrame,
    start: dt.date,
    end: dt.date,
    countries: Sequence[str] = C.REPORTING_COUNTRIES,
    bands: Sequence[tuple[int, str]] = C.AGE_BANDS,
    collate_country: bool = False,
    fiscal_start_month: int = C.FISCAL_START_MONTH,
) -> DataFrame:
    """New members per join month, join fiscal year, home country and age bracket, sorted."""
    members = new_members(
        customers, start, end, countries, bands, collate_country, fiscal_start_month
    )
    return sort_nulls_last(count_acquisitions(members), ACQUISITION_KEY)
