"""Report parameters: countries, member label, age bands, product categories, fiscal calendar.

Every value here is a default that callers can override per run; the library functions take
them as arguments rather than reading module state.
"""

from __future__ import annotations

import datetime as dt

# The four home countries counted in the acquisition report, matched exactly.
REPORTING_COUNTRIES: tuple[str, ...] = (
    "Australia",
    "New Zealand",
    "United Kingdom",
    "United States",
)

# The loyalty programme's label in dim_customer.customer_type.
MEMBER_LABEL = "Club Member"

# Member status relative to the start of the reporting window.
EXISTING_MEMBERS = "Existing Members"
NEW_MEMBERS = "New Members"

# dim_gift_voucher_key value of an ordinary (non-voucher) sale line.
NO_VOUCHER_KEY = -1

# Age bands at sign-up as (exclusive upper bound, label), first match wins; ages at or above the
# last bound get OLDEST_BAND and an unknown age gets UNKNOWN_AGE_BAND (an empty string, not NULL).
# The reporting rule tests "< 17" for the youngest band, so seventeen-year-olds land in 18-24.
AGE_BANDS: tuple[tuple[int, str], ...] = (
    (17, "0-17"),
    (25, "18-24"),
    (35, "25-34"),
    (40, "35-39"),
    (55, "40-54"),
    (65, "55-64"),
)
# The corrected youngest bound: seventeen-year-olds in 0-17.
AGE_BANDS_CORRECTED: tuple[tuple[int, str], ...] = ((18, "0-17"),) + AGE_BANDS[1:]
OLDEST_BAND = "65+"
UNKNOWN_AGE_BAND = ""

# Marketing product categories: product_group values per category, matched exactly and
# case-sensitively; any other group, NULL included, is OTHER_CATEGORY.
PRODUCT_CATEGORIES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Jackets & Vests", ("Rainwear", "Insulation", "Fleece")),
    ("Footwear", ("Footwear",)),
    (
        "Outdoor Clothing",
        ("Active", "Knits", "Wovens", "Baselayer", "Socks", "Clothing Accessories", "Merino"),
    ),
    (
        "Activity Specific Gear",
        (
            "Active Accessories",
            "Camp & Picnic Accessories",
            "Sleeping Bags & Mats",
            "Travel Accessories",
            "Tents",
            "Lighting & Solar Power",
        ),
    ),
    ("Bags", ("Packs & Bags", "Pack Accessories")),
)
OTHER_CATEGORY = "Others"

# The fiscal year starts on the first of this month and is named for the year it ends in.
FISCAL_START_MONTH = 8

# Multi-category penetration counting rules.
PENETRATION_REFERENCE = "reference"  # distinct count of a CASE without default: single-category
#                                      shoppers collapse into one extra NULL value
PENETRATION_CORRECTED = "corrected"  # shoppers with two or more categories

# The segment key of the monthly KPI tables.
SEGMENT_KEY: tuple[str, ...] = ("period_start", "sales_country", "member_status", "age_bracket")

# Windows used by the original monthly reporting script.
ACQUISITION_START = dt.date(2020, 1, 1)
ACQUISITION_END = dt.date(2022, 1, 31)
KPI_PERIOD_END = dt.date(2022, 1, 31)
