import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clubmetrics import schemas as S
from clubmetrics.sources import store

D = dt.date


def rows_for(month, tag):
    # made-up KPI rows, one per segment
    return [
        (month, "Australia", "New Members", "", Decimal(tag), 1, 1, 1, 1.0, 1.0, 1.0, 1.0, 1, 1.0),
        (month, None, "Existing Members", "25-34", Decimal(tag), 2, 1, 3, 0.5, 1.0, 2.0, 1.5, 1, 1.0),
    ]


def frame(spark, months, tag="1"):
    rows = [r for m in months for r in rows_for(m, tag)]
    return spark.createDataFrame(rows, S.KPI_HISTORY)


NOV, DEC, JAN, FEB = D(2021, 11, 1), D(2021, 12, 1), D(2022, 1, 1), D(2022, 2, 1)


def test_runs_at_once_write_versions_of_their_own(spark, scratch_dir):
    with ThreadPoolExecutor(8) as pool:
        paths = list(pool.map(lambda i: store.publish_parquet(spark.range(i), scratch_dir), range(8)))
    assert [spark.read.parquet(p).count() for p in paths] == list(range(8))
    assert store.latest_complete(spark, scratch_dir) in paths
