"""Monthly runs over arriving lines against one backfill per run."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clubmetrics.plans import revisions, windows

from .helpers import bag

RUNS = [revisions.RUNS[k] for k in (0, 1, 9, 18, 24)]
FIGURES = revisions.FIGURES


def history_by_hand(t, run):
    """The backfill over the lines loaded before a run, of the months that had ended."""
    known = t.with_fact(t.fact.where(F.col("etl_loaded_at") < F.lit(run).cast("timestamp_ntz")))
    last = min(dt.date(run.year, run.month, 1) - dt.timedelta(days=1), dt.date(2022, 3, 31)).replace(day=1)
    return bag(windows.monthly_kpis_range(known, dt.date(2020, 7, 1), last).collect())


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_figures_group_shoppers_once(spark, scratch_dir):
    # made up: m buys a second category in run 1; the shopper without a number never counts as having several
    kinds = "period_start date, sales_country string, member_status string, age_bracket string, customer_number string, "
    kinds += "sale_transaction string, sale_amount_incl_gst decimal(18,4), sale_qty int, mkt_prod_category string, run int"
    segment = (dt.date(2021, 1, 1), None, "New", "")
    lines = [("m", "t1", 5, 1, "a", 0), ("m", "t1", 5, 1, "a", 0), ("m", "t2", 7, 1, "b", 1), (None, None, None, None, "a", 1), (None, "t2", 1, 1, None, 2)]
    rows = [(*segment, n, t, None if s is None else Decimal(s), q, c, run) for n, t, s, q, c, run in lines]
    spark.createDataFrame(rows, kinds).write.parquet(f"{scratch_dir}/lines")
    figures = revisions.published_figures(spark.read.parquet(f"{scratch_dir}/lines"))
    got = sorted((r.run, *[int(r[f]) for f in FIGURES]) for r in figures.collect())
    assert got == [(0, 10, 1, 1, 2, 1), (1, 17, 3, 2, 3, 2), (2, 18, 3, 2, 4, 2)]
    # one reading each for amounts, receipts and shoppers
    assert figures._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 3
