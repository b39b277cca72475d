"""The month-end run: acquisition report, KPI history and both exports, always in the same places.

Under one root lie `acquisition_monthly` and `kpi_history_csv` (exports, found with
csv_export.current_csv) and `kpi_history` (snapshots). Each run builds on the history that the run
before published. A run that stopped can simply be repeated: it replaces its own month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from .. import config as C
from .. import workspace
from ..operators import members as M
from ..sources.tables import read_table
from . import acquisition, history

MONTH_ENDS = (dt.date(2022, 1, 31), dt.date(2022, 2, 28), dt.date(2022, 3, 31))


def month_end_run(
    spark: SparkSession,
    source_dir: str,
    root: str,
    period_end: dt.date,
    joined_from: dt.date = C.ACQUISITION_START,
) -> DataFrame:
    """Publish the reports of the month to period_end under root; returns the refreshed history."""
    customers = read_table(spark, source_dir, "dim_customer")
    report = M.acquisition_report(customers, joined_from, period_end)
    acquisition.export_acquisition(spark, report, f"{root}/acquisition_monthly")
    return history.kpi_history_refresh_job(
        spark,
        source_dir,
        period_end,
        history_root=f"{root}/kpi_history",
        export_root=f"{root}/kpi_history_csv",
    )


def month_end_runs_job(
    spark: SparkSession,
    source_dir: str,
    period_ends: Sequence[dt.date] = MONTH_ENDS,
    root: str | None = None,
) -> DataFrame:
    """One month-end run after another in the same places; returns the history readers then find."""
    root = root or workspace.run_folder(spark, "month_end")
    for period_end in period_ends:
        month_end_run(spark, source_dir, root, period_end)
    return history.kpi_history_snapshot_read(spark, f"{root}/kpi_history")
