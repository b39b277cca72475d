import datetime as dt

import pytest

from clubmetrics import config as C
from clubmetrics.operators import kpi as K
from clubmetrics.operators import members as M
from clubmetrics.operators import sales as L
from clubmetrics.plans.monthly import monthly_kpi

from .edge_tables import LABEL, edge_star

D = dt.date
END = D(2022, 1, 31)


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


def test_acquisition_edge_cases(star):
    got = [tuple(r) for r in M.acquisition_report(star.customer, D(2020, 1, 1), END).collect()]
    assert got == [
        (D(2020, 1, 1), 2020, "Australia", "", 1),
        (D(2021, 2, 1), 2021, "United Kingdom", "18-24", 1),
        (D(2021, 7, 1), 2021, "Australia", "25-34", 1),
        (D(2021, 8, 1), 2022, "Australia", "25-34", 1),
        (D(2022, 1, 1), 2022, "New Zealand", "18-24", 1),
        (D(2022, 1, 1), 2022, "United States", "65+", 1),
    ]


def test_member_lines_drop_vouchers_non_members_and_other_months(star):
    lines = L.member_spend_lines(star, END, LABEL)
    assert lines.count() == 8
    assert tuple(lines.columns) == L.MEMBER_LINE_COLUMNS


EXPECTED = {
    ("Australia", "Existing Members", "25-34"): (210, 3, 2, 3, 70.0, 105.0, 1.5, 1.0, 2, 1.0, 1, 0.5),
    ("New Zealand", "New Members", ""): (0, 1, 1, 0, 0.0, 0.0, 1.0, 0.0, 1, 1.0, 0, 0.0),
    ("New Zealand", "New Members", "18-24"): (210, 1, 1, 2, 210.0, 210.0, 1.0, 2.0, 1, 1.0, 1, 1.0),
    (None, "Existing Members", "18-24"): (60, 1, 1, 1, 60.0, 60.0, 1.0, 1.0, 1, 1.0, 0, 0.0),
}


@pytest.mark.parametrize("rule", [C.PENETRATION_REFERENCE, C.PENETRATION_CORRECTED])
def test_monthly_kpi_edge_cases(star, rule):
    rows = monthly_kpi(star, END, LABEL, penetration=rule).collect()
    assert len(rows) == 4
    for r in rows:
        assert r.period_start == D(2022, 1, 1)
        want = EXPECTED[(r.sales_country, r.member_status, r.age_bracket)]
        got = (
            float(r.sum_sales_incl_gst), r.sum_txns, r.sum_shoppers, r.sum_units_sold,
            r.mean_txn_sale_amount, r.mean_member_rev, r.mean_visit_freq, r.mean_basket_size,
        )
        assert got == pytest.approx(want[:8])
        if rule == C.PENETRATION_REFERENCE:
            assert (r.category_shopped_1plus, r.pct_category_shopped_1plus) == pytest.approx(want[8:10])
        else:
            assert (r.category_shopped_1plus, r.pct_category_shopped_1plus) == pytest.approx(want[10:12])


def test_profiles_agree_with_flagship(star):
    lines = L.member_spend_lines(star, END, LABEL)
    keys = list(C.SEGMENT_KEY)
    spend = {tuple(r[:4]): tuple(r[4:]) for r in K.spend_profile(lines, keys).collect()}
    cat = {tuple(r[:4]): tuple(r[4:]) for r in K.category_profile(K.shopper_category_counts(lines, keys), keys).collect()}
    flag = {tuple(r[:4]): tuple(r[4:]) for r in monthly_kpi(star, END, LABEL).collect()}
    assert set(spend) == set(flag) == set(cat)
    for k, v in flag.items():
        assert spend[k] == v[:8]
        assert cat[k] == v[8:]


def test_empty_month_gives_no_rows(star):
    assert monthly_kpi(star, D(2021, 12, 31), LABEL).count() == 0


def test_join_profiles_matches_one_pass(star):
    lines = L.member_spend_lines(star, END, LABEL)
    keys = list(C.SEGMENT_KEY)
    joined = K.join_profiles(
        K.spend_profile(lines, keys), K.category_profile(K.shopper_category_counts(lines, keys), keys), keys
    )
    assert sorted(map(tuple, joined.collect()), key=repr) == sorted(
        map(tuple, monthly_kpi(star, END, LABEL).collect()), key=repr
    )
    assert any(r.sales_country is None and r.category_shopped_1plus is not None for r in joined.collect())
