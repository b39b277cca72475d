"""The age model: who gets a bracket, how well it predicts, and what it does to the report."""

from collections import Counter

import pytest

from clubmetrics.operators import imputation as I
from clubmetrics.plans import acquisition as A

from .helpers import duck

BRACKETS = {"0-17", "18-24", "25-34", "35-39", "40-54", "55-64", "65+"}


@pytest.fixture(scope="module")
def imputed(spark, sf01):
    return A.age_bracket_predictions(spark, sf01)


def test_every_member_of_unknown_age_gets_one_bracket(imputed, sf01):
    rows = imputed[0].collect()
    unknown = duck(sf01).execute(
        "SELECT dim_customer_key FROM dim_customer WHERE customer_type = 'Club Member' "
        "AND date_joined IS NOT NULL GROUP BY 1 HAVING count(date_of_birth) = 0"
    ).fetchall()
    assert sorted(r[0] for r in rows) == sorted(r[0] for r in unknown)
    assert {r[1] for r in rows} <= BRACKETS


def test_held_out_accuracy_reaches_the_most_common_bracket(imputed):
    report = imputed[1].first()
    assert report["held_out_keys"] > 0
    assert report["accuracy"] >= report["baseline_accuracy"]


def test_imputed_report_keeps_totals_and_uses_several_brackets(spark, sf001):
    got, want = Counter(), Counter()
    brackets = set()
    for r in A.imputed_acquisition_monthly_job(spark, sf001).collect():
        got[r["period_start"], r["country"]] += r["n"]
        brackets.add(r["age_bracket"])
    for r in A.acquisition_monthly_job(spark, sf001).collect():
        want[r["period_start"], r["country"]] += r["n"]
    assert got == want
    assert len(brackets & BRACKETS) > 2


def test_members_spread_as_known_ages_do(spark):
    known = spark.createDataFrame([("18-24",)] * 3 + [("65+",)], "label string")
    members = spark.range(20_000).withColumnRenamed("id", "dim_customer_key")
    counts = dict(map(tuple, I.spread_brackets(members, known).groupBy("predicted_age_bracket").count().collect()))
    assert counts["18-24"] == pytest.approx(15_000, rel=0.03)
    assert sum(counts.values()) == 20_000
    assert I.spread_brackets(members, known.limit(0)).where("predicted_age_bracket IS NOT NULL").count() == 0
