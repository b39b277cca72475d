import datetime as dt

import pytest
from pyspark.sql import functions as F

from clubmetrics import config as C
from clubmetrics.functions import columns as X

D = dt.date


def one(spark, expr, schema, *values):
    return spark.createDataFrame([values], schema).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize(
    "birth,joined,age",
    [
        (D(1990, 6, 15), D(2021, 7, 31), 31),
        (D(1996, 8, 1), D(2021, 8, 1), 25),  # joins on the birthday
        (D(1996, 2, 29), D(2021, 2, 28), 24),  # leap-day birth, common year
        (D(1996, 2, 29), D(2021, 3, 1), 25),
        (D(1996, 2, 29), D(2024, 2, 29), 28),
        (D(1957, 1, 31), D(2022, 1, 31), 65),
        (D(2022, 5, 1), D(2021, 1, 1), -1),  # birth after joining
        (None, D(2021, 1, 1), None),
        (D(1990, 1, 1), None, None),
    ],
)
def test_age_in_years(spark, birth, joined, age):
    got = one(spark, X.age_in_years("b", "j"), "b date, j date", birth, joined)
    assert got == age


@pytest.mark.parametrize(
    "age,bracket",
    [
        (-3, "0-17"), (0, "0-17"), (16, "0-17"), (17, "18-24"), (24, "18-24"),
        (25, "25-34"), (34, "25-34"), (35, "35-39"), (39, "35-39"), (40, "40-54"),
        (54, "40-54"), (55, "55-64"), (64, "55-64"), (65, "65+"), (120, "65+"), (None, ""),
    ],
)
def test_age_bracket_reference_bounds(spark, age, bracket):
    assert one(spark, X.age_bracket("a"), "a int", age) == bracket


@pytest.mark.parametrize("age,bracket", [(16, "0-17"), (17, "0-17"), (18, "18-24"), (None, "")])
def test_age_bracket_corrected_bounds(spark, age, bracket):
    assert one(spark, X.age_bracket("a", C.AGE_BANDS_CORRECTED), "a int", age) == bracket


def test_product_categories_all_groups(spark):
    cases = [(g, name) for name, groups in C.PRODUCT_CATEGORIES for g in groups]
    assert len(cases) == 19
    cases += [("rainwear", "Others"), ("Tents ", "Others"), (" Footwear", "Others"),
              ("Packs &amp; Bags", "Others"), ("Gift Wrap", "Others"), (None, "Others")]
    df = spark.createDataFrame(cases, "g string, want string")
    got = df.select(X.product_category("g").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


@pytest.mark.parametrize(
    "d,fy", [(D(2020, 7, 31), 2020), (D(2020, 8, 1), 2021), (D(2021, 12, 31), 2022), (D(2022, 1, 1), 2022)]
)
def test_fiscal_year(spark, d, fy):
    assert one(spark, X.fiscal_year("d"), "d date", d) == fy


def test_fiscal_year_calendar_start(spark):
    assert one(spark, X.fiscal_year("d", 1), "d date", D(2020, 12, 31)) == 2020


def test_member_status(spark):
    start = D(2022, 1, 1)
    rows = [(D(2021, 12, 31),), (D(2022, 1, 1),), (None,), (D(2022, 2, 1),)]
    got = [r.v for r in spark.createDataFrame(rows, "j date").select(X.member_status("j", start).alias("v")).collect()]
    assert got == [C.EXISTING_MEMBERS, C.NEW_MEMBERS, C.NEW_MEMBERS, C.NEW_MEMBERS]


@pytest.mark.parametrize("x,text", [(117.3, "117.3"), (1.0, "1"), (0.0, "0"), (1e-4, "0.0001"), (100.0, "100"), (2.5e7, "25000000")])
def test_plain_number_text(spark, x, text):
    assert one(spark, X.plain_number_text("x"), "x double", x) == text


def test_collated_text(spark):
    got = one(spark, X.collated("t") == "club member", "t string", "Club Member  ")
    assert got is True
    assert one(spark, X.collated("t") == "club member", "t string", " Club Member") is False


def test_month_helpers():
    assert X.last_day_of_month(D(2020, 2, 10)) == D(2020, 2, 29)
    assert X.add_months(D(2021, 11, 5), 3) == D(2022, 2, 1)
    assert X.month_starts(D(2021, 11, 5), D(2022, 1, 31)) == [D(2021, 11, 1), D(2021, 12, 1), D(2022, 1, 1)]
    assert X.date_key(D(2022, 1, 31)) == 20220131


def test_distinct_helpers_skip_null_in_spark(spark):
    # Spark's count_distinct skips NULL, which is why the KPI code counts groups instead
    df = spark.createDataFrame([("a",), (None,)], "x string")
    assert df.agg(F.count_distinct("x")).first()[0] == 1


def test_line_week_and_month_follow_the_sale_date(spark):
    from clubmetrics.operators import sales as L

    days = [D(2022, 1, 1) + dt.timedelta(days=i) for i in range(800)]
    df = spark.createDataFrame([(d,) for d in days], "full_date date")
    got = df.select("full_date", L.line_week().alias("w"), L.line_month().alias("m")).collect()
    for r in got:
        d = r["full_date"]
        assert r["w"] == d - dt.timedelta(days=d.weekday())  # the Monday on or before
        assert r["m"] == d.replace(day=1)
