"""Member behaviour reports against DuckDB SQL, and the forecast against known outcomes."""

import datetime as dt

import pytest

from clubmetrics.plans import behaviour as B
from clubmetrics.plans import kpi_sql

from .helpers import bag, duck


@pytest.fixture(params=["sf01", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


JOBS = {
    "CATEGORY_CROSS_SHOPPING_SQL": B.category_cross_shopping_job,
    "MEMBER_MOVEMENT_MONTHLY_SQL": B.member_movement_monthly_job,
    "MEMBER_COHORT_RETENTION_SQL": B.member_cohort_retention_job,
    "LAUNCH_CHANGE_SIGNIFICANCE_SQL": B.launch_change_significance_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_sql(spark, folder, name):
    got = JOBS[name](spark, folder).collect()
    want = duck(folder).execute(getattr(kpi_sql, name)).fetchall()
    assert len(got) > 0
    assert bag(got) == bag(want)


def test_forecast_covers_every_active_member_and_beats_one_rate(spark, sf01):
    rows = B.member_repurchase_forecast_job(spark, sf01).collect()
    lines = kpi_sql.MEMBER_MONTHLY_ACTIVITY_SQL
    months = duck(sf01).execute(f"SELECT period_start, customer_number FROM ({lines})").fetchall()
    active = {n for m, n in months if n is not None and m.year == 2021}
    assert len(rows) == len(active) and {r[0] for r in rows} == active
    assert all(0 <= r[1] <= 1 for r in rows)

    def buyers(first, last):
        return {n for m, n in months if n is not None and first <= m <= last}

    came = buyers(dt.date(2022, 1, 1), dt.date(2022, 3, 1))
    before = buyers(dt.date(2020, 10, 1), dt.date(2021, 9, 1))
    constant = len(before & buyers(dt.date(2021, 10, 1), dt.date(2021, 12, 1))) / len(before)
    error = sum((p - (n in came)) ** 2 for n, p in rows)
    assert error <= 1.02 * sum((constant - (n in came)) ** 2 for n, _ in rows)


def test_forecast_ignores_lines_from_the_cutoff_on(spark):
    months = [dt.date(2021, m, 1) for m in range(1, 13)]
    shoppers = spark.createDataFrame(
        [("a", months), ("b", months[:1]), ("c", [dt.date(2022, 2, 1)])],
        "customer_number string, months array<date>",
    )
    habits = B.buying_habits(shoppers, dt.date(2022, 1, 1)).collect()
    assert sorted(tuple(r) for r in habits) == [("a", 1, 12, False), ("b", 12, 1, False)]
    assert B.repurchase_rates(B.buying_habits(shoppers.limit(0), dt.date(2022, 1, 1))).count() == 144


def test_forecast_report_names_both_errors(spark, sf01):
    report = B.member_repurchase_report_job(spark, sf01).collect()
    assert len(report) == 1
    assert report[0]["members"] > 0
    assert report[0]["forecast_error"] <= 1.02 * report[0]["constant_error"]
