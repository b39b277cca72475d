"""Reports on members' identity, purchase paths, ages and intervals against plain Python versions."""

import collections
import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from clubmetrics import schemas as S
from clubmetrics.operators import people
from clubmetrics.plans import age_weighting, category_offer, customer_master, intervals, purchase_paths, unusual_months, windows
from clubmetrics.sources.tables import load_star, read_table

from .helpers import bag

D = dt.date


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def member_lines(spark, folder):
    """The named members' purchases of the whole period: number, day, group, joining day."""
    lines = windows.monthly_lines(load_star(spark, folder), windows.HISTORY_FIRST_MONTH, windows.HISTORY_LAST_MONTH)
    bought = lines.where("sale_qty > 0 and customer_number is not null")
    return [tuple(r) for r in bought.select("customer_number", "full_date", "product_group", "date_joined").collect()]


# one row per person ----------------------------------------------------------------------


def plain(text):
    return (text or "").strip().lower() or None


def persons_by_hand(customers):
    """The smallest key of every key's person, by union-find."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for r in customers:
        details = (r.date_of_birth, plain(r.country), plain(r.state_province), plain(r.city_town))
        names = [("key", r.dim_customer_key)]
        if plain(r.customer_number):
            names.append(("number", plain(r.customer_number)))
        if None not in details and r.date_of_birth != D(1900, 1, 1):
            names.append(("details", details))
        for name in names[1:]:
            root[find(name)] = find(names[0])
        find(names[0])
    smallest = {}
    for r in customers:
        top = find(("key", r.dim_customer_key))
        smallest[top] = min(smallest.get(top, r.dim_customer_key), r.dim_customer_key)
    return {r.dim_customer_key: smallest[find(("key", r.dim_customer_key))] for r in customers}


def test_customer_master_equals_union_find(spark, folder):
    customers = read_table(spark, folder, "dim_customer").collect()
    person = persons_by_hand(customers)
    dates = {r.dim_date_key: r.full_date for r in read_table(spark, folder, "dim_date").collect()}
    last, spend = {}, collections.Counter()
    for r in read_table(spark, folder, "fact_sales_trans").where("dim_gift_voucher_key = -1").collect():
        if r.dim_customer_key in person:
            p = person[r.dim_customer_key]
            spend[p] += r.sale_amount_incl_gst or 0
            day = dates.get(r.dim_date_key)
            last[p] = max(filter(None, (last.get(p), day)), default=None)
    records = collections.defaultdict(list)
    for r in customers:
        records[person[r.dim_customer_key]].append(r)
    want = [
        (
            p,
            len({r.dim_customer_key for r in rows}),
            len({plain(r.customer_number) for r in rows} - {None}),
            any(r.customer_type == "Club Member" for r in rows),
            min((r.date_joined for r in rows if r.date_joined), default=None),
            last.get(p),
            Decimal(spend[p]),
        )
        for p, rows in records.items()
    ]
    assert bag(customer_master.customer_master_job(spark, folder).collect()) == bag(want)


def test_long_chains_of_records_are_one_person(spark):
    # made-up records: each shares its card number or its details with the next
    rows = []
    for k in range(400):
        details = (D(1980, 1, 1) + dt.timedelta(days=k // 2), "Australia", "NSW", "Perth ")
        rows.append((k * 7 % 401 + 1, f" C{(k + 1) // 2} ".lower(), "Retail", None, details[0], None, *details[1:]))
    lone = [(900, "  ", "Retail", None, D(1900, 1, 1), None, "a", "b", "c"), (901, None, "Retail", None, D(1900, 1, 1), None, "a", "b", "c")]
    found = dict(map(tuple, people.people(spark.createDataFrame(rows + lone, S.DIM_CUSTOMER)).collect()))
    assert len(found) == 402 and {found[r[0]] for r in rows} == {min(r[0] for r in rows)}
    assert found[900] == 900 and found[901] == 901


# purchase paths --------------------------------------------------------------------------


def test_second_purchase_curve_equals_plain_version(spark, folder):
    days, joined = collections.defaultdict(set), {}
    for number, day, _, join in member_lines(spark, folder):
        days[number].add(day)
        joined[number] = min(filter(None, (joined.get(number), join)), default=None)
    seen = collections.defaultdict(list)
    for number, held in days.items():
        if joined[number] and joined[number] >= D(2020, 7, 1):
            first, *later = sorted(held)
            end = later[0] if later else D(2022, 3, 31)
            seen[joined[number] >= D(2021, 5, 10)].append(((end - first).days, bool(later)))
    want = []
    for group, members in seen.items():
        left = 1.0
        for day in sorted({d for d, back in members if back}):
            at_risk = sum(d >= day for d, _ in members)
            returned = sum(d == day and back for d, back in members)
            left *= 1 - returned / at_risk
            want.append((group, day, at_risk, returned, left))
    got = purchase_paths.second_purchase_curve_job(spark, folder).collect()
    assert len(got) > 0 and bag(got) == bag(want)


def test_second_purchase_curve_of_a_worked_case(spark):
    # made up: members return after 1, 3 and 3 days; one is observed for 2 days only, one for 10
    start = D(2021, 6, 1)
    visits = {"a": (0, 1), "b": (0, 3), "c": (0, 3), "d": (8,), "e": (0,)}
    rows = [(n, start + dt.timedelta(days=d), start, 1) for n, held in visits.items() for d in held]
    rows += [("a", start, start, 1), ("f", start, D(2019, 1, 1), 1), ("g", start, None, 1), (None, start, start, 1), ("e", start + dt.timedelta(days=1), start, -1)]
    lines = spark.createDataFrame(rows, "customer_number string, full_date date, date_joined date, sale_qty int")
    got = purchase_paths.second_purchase_curve(lines, D(2020, 7, 1), D(2021, 5, 10), start + dt.timedelta(days=10)).collect()
    assert bag(got) == [(True, 1, 5, 1, 0.8), (True, 3, 3, 2, round(0.8 / 3, 9))]


def test_purchase_sequences_equal_plain_version(spark, folder):
    bought = collections.defaultdict(lambda: collections.defaultdict(set))
    for number, day, group, _ in member_lines(spark, folder):
        if group is not None:
            bought[number][group].add(day)
    having = collections.Counter()  # members per sequence

    def extend(groups, sequence, last):
        for group, held in groups.items():
            later = min((d for d in held if last is None or d > last), default=None)
            if later is not None and (len(sequence) < 3):
                having[(*sequence, group)] += 1
                extend(groups, (*sequence, group), later)

    for groups in bought.values():
        extend(groups, (), None)
    want = [
        (list(s[:-1]), s[-1], n, n / having[s[:-1]]) for s, n in having.items() if len(s) > 1 and 100 * n >= len(bought)
    ]
    got = [r for r in purchase_paths.purchase_sequences_job(spark, folder).collect() if len(r.bought_before) < 3]
    assert len(got) > 0 and bag(got) == bag(want)


def test_sequences_of_any_length(spark):
    # made up: everyone buys five groups in turn; two bought on one day are in no order
    days = [D(2021, 1, d) for d in range(1, 6)]
    rows = [(f"m{k}", day, g, 1) for k in range(3) for day, g in zip(days, "abcab", strict=True)] * 2
    rows += [("x", days[0], "y", 1), ("x", days[0], "z", 1)]
    lines = spark.createDataFrame(rows, "customer_number string, full_date date, product_group string, sale_qty int")
    got = {(*r.bought_before, r.bought_next): (r.members, r.chance) for r in purchase_paths.purchase_sequences(lines).collect()}
    assert got[tuple("abcab")] == (3, 1.0) and max(map(len, got)) == 5 and ("y", "z") not in got
    assert purchase_paths.purchase_sequences(lines.limit(0)).count() == 0


SEQUENCE_LINES = "customer_number string, full_date date, product_group string, sale_qty int"


def test_sequences_of_odd_lines(spark):
    # made up: repeated lines, returns, and lines without a day, a group or a number
    one, two = D(2021, 1, 1), D(2021, 1, 2)
    rows = [("m", one, "a", 1), ("m", one, "a", 1), ("m", two, "b", 1), ("m", None, "c", 1), ("m", None, "a", 1), ("m", two, "d", -1)]
    rows += [("n", None, "a", 1), ("n", one, "b", 1), ("m", two, None, 1), (None, one, "a", 1), (None, two, "b", 1), ("o", one, "a", None)]
    got = purchase_paths.purchase_sequences(spark.createDataFrame(rows, SEQUENCE_LINES)).collect()
    assert bag(got) == [(["a"], "b", 1, 0.5)]


def test_sequences_are_stored_once_and_not_per_member(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(purchase_paths.workspace, "run_folder", lambda spark, name: f"{scratch_dir}/{name}")
    rows = [(f"m{k}", D(2021, 1, d), g, 1) for k in range(20) for d, g in enumerate("abc", 1)]
    assert purchase_paths.purchase_sequences(spark.createDataFrame(rows, SEQUENCE_LINES)).count() == 4
    stored = {f.name: spark.read.parquet(str(f)) for f in Path(scratch_dir, "purchase_sequences").iterdir()}
    assert stored.pop("members").count() == 20
    assert sum(df.count() for df in stored.values()) == 7  # a, b, c, ab, ac, bc, abc


def test_offers_cover_active_members_and_keep_up_with_the_plain_rule(spark, sf01):
    offers = {r[0]: r[1] for r in category_offer.next_category_offer_job(spark, sf01).collect()}
    lines = windows.monthly_lines(load_star(spark, sf01), D(2021, 1, 1), D(2022, 3, 1)).where("sale_qty > 0 and customer_number is not null")
    year, after = collections.defaultdict(set), collections.defaultdict(set)
    for number, month, category in lines.select("customer_number", "period_start", "mkt_prod_category").distinct().collect():
        (year if month < D(2022, 1, 1) else after)[number].add(category)
    every = set(category_offer.CATEGORIES)
    lacking = {n: every - held for n, held in year.items() if every - held}
    assert offers.keys() == lacking.keys() and all(offers[n] in lacking[n] for n in offers)
    buyers = collections.Counter(c for held in year.values() for c in held)
    plain_rule = {n: min(open_, key=lambda c: (-buyers[c], c)) for n, open_ in lacking.items()}
    hits = [sum(rule[n] in after[n] for n in lacking) for rule in (offers, plain_rule)]
    assert len(offers) >= 1000 and hits[0] >= 0.9 * hits[1]
    report = category_offer.category_offer_report_job(spark, sf01).collect()
    assert [r.rule for r in report] == ["learned", "most_bought"] and report[0].members == report[1].members > 0


# unusual months, ages and intervals ------------------------------------------------------


def test_unusual_months_equal_plain_version(spark, folder):
    history = windows.kpi_history_backfill_job(spark, folder).collect()
    month = collections.Counter()
    for r in history:
        month[r.period_start] += r.sum_txns
    series = collections.defaultdict(list)
    for r in sorted(history, key=lambda r: r.period_start):
        series[r.sales_country, r.member_status, r.age_bracket].append((r.period_start, r.sum_txns / month[r.period_start]))
    want = []
    for segment, rows in series.items():
        level = spread = None
        for n, (period, share) in enumerate(rows):
            x = math.log(share)
            error = 0.0 if level is None else x - level
            known = n >= 6
            want.append((period, *segment, share, math.exp(level) if known else None, abs(error) > 4 * spread if known else None))
            level = x if level is None else level + 0.3 * error
            spread = None if n == 0 else abs(error) if n == 1 else spread + 0.3 * (abs(error) - spread)
    assert bag(unusual_months.unusual_kpi_months_job(spark, folder).collect()) == bag(want)


def test_a_jump_is_flagged_and_a_season_is_not(spark):
    # made up: all segments double in June; one of them jumps in the last month
    rows = []
    for m in range(18):
        period = D(2020 + (m + 6) // 12, (m + 6) % 12 + 1, 1)
        for k, name in enumerate("abc"):
            txns = (100 + 10 * k + (m * (k + 2)) % 5) * (2 if period.month == 6 else 1) * (3 if name == "a" and m == 17 else 1)
            rows.append((period, name, "s", "", txns))
    history = spark.createDataFrame(rows, "period_start date, sales_country string, member_status string, age_bracket string, sum_txns bigint")
    flagged = {(r.period_start, r.sales_country) for r in unusual_months.unusual_months(history).where("unusual").collect()}
    assert (D(2021, 12, 1), "a") in flagged and not any(period == D(2021, 6, 1) for period, _ in flagged)


def test_ages_are_weighted_to_the_totals(spark, sf01):
    got = age_weighting.acquisition_age_weighted_job(spark, sf01).collect()
    members = age_weighting.M.new_members(read_table(spark, sf01, "dim_customer"), D(2020, 1, 1), D(2022, 1, 31))
    rows = members.select("join_cal_month_start", "country", "age_bracket").collect()
    months, countries = {r[0] for r in rows if r[2]}, {r[1] for r in rows if r[2]}
    total = collections.Counter(r[0] for r in rows if r[0] in months and r[1] in countries)
    sums, shares = collections.Counter(), collections.Counter()
    for r in got:
        sums[r.period_start] += r.estimated_members
        shares[r.period_start] += r.estimated_share
    assert sums.keys() == total.keys() and all(math.isclose(sums[m], total[m], rel_tol=1e-9) for m in total)
    assert all(math.isclose(s, 1) for s in shares.values())
    assert bag(r[:3] for r in got) == bag((*k, n) for k, n in collections.Counter((r[0], r[2]) for r in rows if r[2]).items())


def test_factors_exist_only_where_they_can():
    known = np.array([[1.0, 2.0], [3.0, 1.0]])
    of_row, of_column = age_weighting.balance(known, np.array([30.0, 50.0]), np.array([35.0, 45.0]))
    weights = known * np.outer(of_row, of_column)
    assert np.allclose(weights.sum(axis=1), [30, 50]) and np.allclose(weights.sum(axis=0), [35, 45])
    # the first row has members in the first column alone, and more than that column may hold, or all it may hold
    narrow = np.array([[1.0, 0.0], [1.0, 1.0]])
    assert age_weighting.balance(narrow, np.array([9.0, 1.0]), np.array([5.0, 5.0])) is None
    assert age_weighting.balance(narrow, np.array([5.0, 5.0]), np.array([5.0, 5.0])) is None
    assert age_weighting.balance(narrow, np.array([4.0, 6.0]), np.array([5.0, 5.0])) is not None
    apart = np.eye(2)
    assert age_weighting.balance(apart, np.array([4.0, 6.0]), np.array([4.0, 6.0])) is not None
    assert age_weighting.balance(apart, np.array([4.0, 6.0]), np.array([5.0, 5.0])) is None


def test_no_known_age_gives_no_rows(spark):
    rows = [("n", "Australia", D(2021, 1, 1), "")]
    members = spark.createDataFrame(rows, "customer_number string, country string, join_cal_month_start date, age_bracket string")
    assert age_weighting.weighted_ages(members).count() == 0


def test_intervals_agree_with_another_simulation(spark, sf001, monkeypatch):
    monkeypatch.setattr(intervals, "BLOCK", 20)  # several blocks per segment
    lines = windows.monthly_lines(load_star(spark, sf001), D(2021, 10, 1), D(2022, 3, 1))
    got = intervals.kpi_intervals(lines).collect()
    assert bag(got) == bag(intervals.kpi_intervals(lines).collect()), "a rerun gives the same rows"
    kpis = {(r.period_start, r.sales_country, r.member_status, r.age_bracket): r for r in windows.K.segment_kpis(lines, list(intervals.G)).collect()}
    shoppers = collections.defaultdict(list)
    for r in intervals.shopper_totals(lines).collect():
        shoppers[r[:4]].append([float(r[c]) for c in intervals.TOTALS])
    draw, inside = np.random.default_rng(1), []
    for r in got:
        totals = np.array(shoppers[r[:4]])
        assert r.shoppers == len(totals)
        above, below = (totals[:, intervals.TOTALS.index(c)].sum() for c in intervals.RATIOS[r.kpi])
        assert math.isclose(r.value, above / below, abs_tol=1e-9)
        if r.kpi == "mean_member_rev":  # receipts that two shoppers share count twice in the others
            assert math.isclose(r.value, kpis[r[:4]][r.kpi], abs_tol=1e-9)
        if len(totals) == 1:
            assert r.lower is None and r.upper is None
            continue
        sums = draw.poisson(1, (20_000, len(totals))) @ totals
        above, below = (sums[:, intervals.TOTALS.index(c)] for c in intervals.RATIOS[r.kpi])
        low, high, low_top, high_top = np.quantile((above / np.where(below, below, np.nan))[sums[:, 2] > 0], [0.01, 0.05, 0.95, 0.99], method="inverted_cdf")
        inside.append(low - 1e-9 <= r.lower <= high + 1e-9 and low_top - 1e-9 <= r.upper <= high_top + 1e-9)
    assert len(inside) > 50 and np.mean(inside) >= 0.98
    assert intervals.kpi_intervals(lines.where(F.lit(False))).count() == 0
