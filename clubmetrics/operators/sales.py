"""The sales star join and the labelled member sale lines the KPIs aggregate.

Join strategy: the fact is filtered to ordinary sale lines and to the date-key range of the
window before any join, so the Parquet scan skips row groups (and partitions, when the fact is
partitioned by date) outside the window. The date dimension is joined first because it is the
selective one. Dimension joins are plain equi-joins: Catalyst broadcasts a dimension when its
estimated size is under spark.sql.autoBroadcastJoinThreshold and otherwise uses a sort-merge
join. A shared store card can carry a large share of all lines: in large tables these are dealt
into parts first (see shared_keys), so that no task gets them all. NULL keys never match, and a dimension key stored twice yields the line twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import columns as X
from ..sources.tables import StarTables
from .shared_keys import PART, dealt_out

SALES_LINE_COLUMNS = (
    "full_date",
    "cal_month_start",
    "fin_year",
    "acc_week_of_year",
    "week_start",
    "sales_country",
    "sales_channel",
    "sales_location",
    "dim_customer_key",
    "customer_number",
    "customer_type",
    "sale_transaction",
    "sale_amount_incl_gst",
    "sale_amount_excl_gst",
    "sale_qty",
    "dim_product_key",
    "dim_gift_voucher_key",
    "date_of_birth",
    "date_joined",
    "product_group",
    "item_group",
)
MEMBER_LINE_COLUMNS = SALES_LINE_COLUMNS + (
    "member_status",
    "member_age",
    "period_start",
    "age_bracket",
    "mkt_prod_category",
)


def window_dates(
    dates: DataFrame, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    """Calendar rows with a real date, inside [start, end] when given."""
    d = dates.where(F.col("full_date").isNotNull())
    if start is not None:
        d = d.where(F.col("full_date") >= F.lit(start))
    if end is not None:
        d = d.where(F.col("full_date") <= F.lit(end))
    return d


def date_key_range(dates: DataFrame) -> tuple[int | None, int | None]:
    """Smallest and largest date key among the given calendar rows (one tiny aggregate)."""
    row = dates.agg(F.min("dim_date_key"), F.max("dim_date_key")).first()
    return row[0], row[1]


def restrict_to_dates(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Pre-filter the fact to the key range of the window's calendar rows.

    The later join is the exact test; this range only lets the scan skip data. It holds for any
    key encoding, since every key that can match lies between the window's smallest and largest.
    """
    lo, hi = date_key_range(dates)
    if lo is None:
        return fact.where(F.lit(False))
    return fact.where(F.col("dim_date_key").between(lo, hi))


def non_voucher(fact: DataFrame) -> DataFrame:
    """Ordinary sale lines: dim_gift_voucher_key = -1 (NULL and voucher keys drop)."""
    return fact.where(F.col("dim_gift_voucher_key") == C.NO_VOUCHER_KEY)


def location_channels(location: DataFrame, channel_map: DataFrame) -> DataFrame:
    """Sales channel and display location per location record, by exact location code."""
    return location.select("dim_location_key", "location_code").join(
        channel_map.select("location_code", "sales_channel", "sales_location"),
        "location_code",
        "left",
    ).select("dim_location_key", "location_code", "sales_channel", "sales_location")


def product_categories(
    product: DataFrame,
    categories: Sequence[tuple[str, Sequence[str]]] = C.PRODUCT_CATEGORIES,
) -> DataFrame:
    """Marketing category for every product record."""
    return product.select(
        "dim_product_key",
        "product_group",
        "item_group",
        X.product_category("product_group", categories).alias("mkt_prod_category"),
    )


def sales_lines(
    t: StarTables,
    start: dt.date | None,
    end: dt.date | None,
    fact: DataFrame | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Non-voucher sale lines dated in [start, end] with customer, calendar, location, product,
    sale-country and channel attributes (21 columns). start/end None leaves that side open;
    lines need a calendar row with a real date either way. carried: further columns of the fact to keep."""
    dates = window_dates(t.date, start, end).select(
        "dim_date_key", "full_date", "cal_month_start", "fin_year", "acc_week_of_year", "week_start"
    )
    lines = non_voucher(t.fact if fact is None else fact)
    if start is not None or end is not None:
        lines = restrict_to_dates(lines, dates)
    customer = t.customer.select(
        "dim_customer_key",
        "customer_number",
        "customer_type",
        "date_of_birth",
        "date_joined",
        *[c for c in t.customer.columns if c == PART],
    )
    lines, customer, customer_key = dealt_out(lines, customer, "dim_customer_key", t.shared_cards)
    channels = location_channels(t.location, t.channel_map).drop("location_code")
    product = t.product.select("dim_product_key", "product_group", "item_group")
    country = t.country.select("dim_country_key", "sales_country")
    joined = (
        lines.join(dates, "dim_date_key", "inner")
        .join(customer, customer_key, "left")
        .join(channels, "dim_location_key", "left")
        .join(product, "dim_product_key", "left")
        .join(country, "dim_country_key", "left")
    )
    return joined.select(*SALES_LINE_COLUMNS, *carried)


def member_filter(label: str = C.MEMBER_LABEL, collate: bool = False) -> Column:
    """Loyalty-member test on customer_type: exact, or ignoring case and trailing spaces."""
    if collate:
        return X.collated("customer_type") == label.lower().rstrip()
    return F.col("customer_type") == label


def label_member_lines(
    lines: DataFrame,
    status_start: Column | dt.date,
    bands: Sequence[tuple[int, str]] = C.AGE_BANDS,
    categories: Sequence[tuple[str, Sequence[str]]] = C.PRODUCT_CATEGORIES,
    period: Column | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Add member_status (against status_start), member_age and age_bracket at sign-up,
    period_start (the line's calendar month unless period is given) and mkt_prod_category."""
    age = X.age_in_years("date_of_birth", "date_joined")
    return lines.select(
        *SALES_LINE_COLUMNS,
        X.member_status("date_joined", status_start).alias("member_status"),
        age.alias("member_age"),
        (F.col("cal_month_start") if period is None else period).alias("period_start"),
        X.age_bracket(age, bands).alias("age_bracket"),
        X.product_category("product_group", categories).alias("mkt_prod_category"),
        *carried,
    )


def member_lines(
    t: StarTables,
    start: dt.date | None,
    end: dt.date | None,
    status_start: Column | dt.date | None = None,
    label: str = C.MEMBER_LABEL,
    collate_label: bool = False,
    bands: Sequence[tuple[int, str]] = C.AGE_BANDS,
    categories: Sequence[tuple[str, Sequence[str]]] = C.PRODUCT_CATEGORIES,
    fact: DataFrame | None = None,
    period: Column | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Loyalty members' sale lines in [start, end], labelled for segmentation.

    status_start defaults to the window start; pass line_month() as status_start and period to
    anchor each line on its own month (many monthly runs in one pass)."""
    lines = sales_lines(t, start, end, fact, carried).where(member_filter(label, collate_label))
    anchor = start if status_start is None else status_start
    return label_member_lines(lines, anchor, bands, categories, period, carried)


def line_month() -> Column:
    """The first day of the month a line is dated in, from its full_date (never NULL on sale
    lines, which need a real date, even where the calendar row lacks cal_month_start)."""
    return X.month_start("full_date")


def line_week() -> Column:
    """The Monday of the week a line is dated in, from its full_date."""
    d = F.col("full_date")
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def member_spend_lines(
    t: StarTables,
    period_end: dt.date,
    label: str = C.MEMBER_LABEL,
    collate_label: bool = False,
    bands: Sequence[tuple[int, str]] = C.AGE_BANDS,
) -> DataFrame:
    """Members' lines from the first of period_end's month to period_end (26 columns)."""
    start = X.first_of_month(period_end)
    return member_lines(t, start, period_end, None, label, collate_label, bands)
