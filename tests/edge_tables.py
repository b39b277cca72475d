"""Small hand-built star tables with one row per edge case; all values are made up for tests."""

import datetime as dt
from decimal import Decimal

from clubmetrics import schemas as S
from clubmetrics.config import PRODUCT_CATEGORIES
from clubmetrics.sources.tables import StarTables

D = dt.date
LABEL = "Member"

CUSTOMERS = [
    # key, number, type, email, birth, joined, country, state, city
    (1, "C1", "Member", True, D(1990, 6, 15), D(2021, 7, 31), "Australia", "NSW", "Sydney"),
    (2, "C2", "Member", False, D(1996, 8, 1), D(2021, 8, 1), "Australia", "VIC", "Melbourne"),
    (3, "C3", "Member", None, D(2004, 6, 1), D(2022, 1, 1), "New Zealand", "AKL", "Auckland"),
    (4, "C4", "Member", True, None, None, "New Zealand", None, None),
    (5, "C5", "Retail", True, D(1980, 1, 1), D(2020, 1, 1), "Canada", "ON", "Toronto"),
    (6, "C6", "Member", True, D(1996, 2, 29), D(2021, 2, 28), "United Kingdom", "LDN", "London"),
    (7, "C7", "Member", True, D(1957, 1, 31), D(2022, 1, 31), "United States", "NY", "New York"),
    (8, "C8", "Member", True, None, D(2020, 1, 1), "Australia", "QLD", "Brisbane"),
    (9, "C9", "Member", True, D(1990, 1, 1), D(2022, 2, 1), "Australia", "WA", "Perth"),
]

GROUPS = [g for _, groups in PRODUCT_CATEGORIES for g in groups]
PRODUCTS = [(i + 1, f"P{i + 1}", f"product {i + 1}", g, "items") for i, g in enumerate(GROUPS)]
PRODUCTS.append((100, "P100", "no group", None, "items"))
PRODUCT_KEY = {g: k for k, _, _, g, _ in PRODUCTS}

COUNTRIES = [(1, "AU", "Australia"), (2, "NZ", "New Zealand"), (3, "XX", None)]
COUNTRY_KEY = {"Australia": 1, "New Zealand": 2, None: None}

SALES = [
    # date, customer, sale country, txn, group, voucher, amount, qty
    (D(2022, 1, 1), 1, "Australia", "T1", "Rainwear", -1, 100, 1),
    (D(2022, 1, 1), 1, "Australia", "T1", "Footwear", -1, 50, 2),
    (D(2022, 1, 31), 2, "Australia", "T2", "Fleece", -1, 80, 1),
    (D(2022, 1, 31), 2, "Australia", "T3", "Insulation", -1, -20, -1),
    (D(2022, 1, 10), 3, "New Zealand", "T4", "Tents", -1, 200, 1),
    (D(2022, 1, 10), 3, "New Zealand", "T4", None, -1, 10, 1),
    (D(2022, 1, 12), 4, "New Zealand", "T5", "Socks", -1, None, None),
    (D(2022, 1, 15), 6, None, None, "Packs & Bags", -1, 60, 1),
    (D(2022, 1, 15), 5, "Australia", "T6", "Merino", -1, 70, 1),
    (D(2022, 1, 15), 99, "Australia", "T7", "Merino", -1, 70, 1),
    (D(2022, 1, 15), 2, "Australia", "T8", "Tents", 7, 70, 1),
    (D(2022, 1, 15), 2, "Australia", "T9", "Tents", None, 70, 1),
    (D(2022, 2, 1), 2, "Australia", "T10", "Tents", -1, 70, 1),
]


def _dates():
    out = []
    d = D(2021, 12, 1)
    while d <= D(2022, 2, 28):
        monday = d - dt.timedelta(days=d.weekday())
        fy = d.year + (1 if d.month >= 8 else 0)
        out.append((d.year * 10000 + d.month * 100 + d.day, d, d.replace(day=1), fy, 1, monday))
        d += dt.timedelta(days=1)
    out.append((-1, None, None, None, None, None))
    return out


def fact_rows():
    rows = []
    for d, cust, country, txn, group, voucher, amount, qty in SALES:
        amt = None if amount is None else Decimal(amount)
        rows.append(
            (
                d.year * 10000 + d.month * 100 + d.day,
                cust,
                COUNTRY_KEY[country],
                1,
                voucher,
                txn,
                amt,
                amt,
                qty,
                PRODUCT_KEY[group] if group is not None else 100,
                dt.datetime(d.year, d.month, d.day, 6, 0),
            )
        )
    return rows


def edge_star(spark) -> StarTables:
    return StarTables(
        fact=spark.createDataFrame(fact_rows(), S.FACT_SALES),
        customer=spark.createDataFrame(CUSTOMERS, S.DIM_CUSTOMER),
        date=spark.createDataFrame(_dates(), S.DIM_DATE),
        location=spark.createDataFrame([(1, "L1", "Store one")], S.DIM_LOCATION),
        product=spark.createDataFrame(PRODUCTS, S.DIM_PRODUCT),
        country=spark.createDataFrame(COUNTRIES, S.DIM_COUNTRY),
        channel_map=spark.createDataFrame([("L1", "Store", "Store one")], S.LOCATION_CHANNEL_MAP),
    )
