"""Column -> Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config as C


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: Column | str) -> Column:
    """First day of the month, as a DATE (date_trunc would return a timestamp)."""
    return F.trunc(_col(d), "month")


def fiscal_year(d: Column | str, start_month: int = C.FISCAL_START_MONTH) -> Column:
    """Fiscal year starting on the first of start_month, named for the calendar year it ends in."""
    shift = (13 - start_month) % 12
    return F.year(F.add_months(_col(d), shift)) if shift else F.year(_col(d))


def age_in_years(birth: Column | str, at: Column | str) -> Column:
    """Completed calendar years from birth to at; 29 February is reached on 1 March in common
    years; truncated toward zero when birth follows at; NULL when either is NULL."""
    return F.timestamp_diff("YEAR", _col(birth), _col(at)).cast("int")


def age_bracket(
    age: Column | str, bands: Sequence[tuple[int, str]] = C.AGE_BANDS
) -> Column:
    """Band label for an age: first band whose bound exceeds the age, OLDEST_BAND above all
    bounds, and the empty string (never NULL) for an unknown age."""
    a = _col(age)
    expr = None
    for bound, label in bands:
        expr = F.when(a < bound, label) if expr is None else expr.when(a < bound, label)
    expr = expr.when(a.isNotNull(), C.OLDEST_BAND) if expr is not None else F.when(
        a.isNotNull(), C.OLDEST_BAND
    )
    return expr.otherwise(C.UNKNOWN_AGE_BAND)


def product_category(
    group: Column | str,
    categories: Sequence[tuple[str, Sequence[str]]] = C.PRODUCT_CATEGORIES,
) -> Column:
    """Marketing category of a product group by exact match; anything else is 'Others'."""
    g = _col(group)
    expr = None
    for name, groups in categories:
        cond = g.isin(list(groups))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise(C.OTHER_CATEGORY)


def member_status(joined: Column | str, start: Column | str | dt.date) -> Column:
    """'Existing Members' when joined before start, else 'New Members' (NULL joined included)."""
    s = F.lit(start) if isinstance(start, dt.date) else _col(start)
    return F.when(_col(joined) < s, C.EXISTING_MEMBERS).otherwise(C.NEW_MEMBERS)


def collated(c: Column | str) -> Column:
    """Text as a case-insensitive, trailing-space-insensitive warehouse collation compares it."""
    return F.rtrim(F.lower(_col(c)))


def date_key(d: dt.date) -> int:
    """yyyymmdd integer for a date."""
    return d.year * 10000 + d.month * 100 + d.day


def last_day_of_month(d: dt.date) -> dt.date:
    nxt = (d.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def first_of_month(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, n: int) -> dt.date:
    """First of the month n months after d's month."""
    m = d.year * 12 + (d.month - 1) + n
    return dt.date(m // 12, m % 12 + 1, 1)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from first's month through last's month."""
    out, m = [], first_of_month(first)
    while m <= last:
        out.append(m)
        m = add_months(m, 1)
    return out


def plain_number_text(x: Column | str) -> Column:
    """A double as plain decimal text (no exponent), trailing zeros trimmed."""
    txt = _col(x).cast("decimal(38,18)").cast("string")
    return F.regexp_replace(txt, r"\.?0+$", "")
