"""Monthly runs over sale lines as they arrived, and a log of every published figure that a run changed.

Each run stores the lines loaded since the one before and publishes the KPI history of all months that have ended. Lines
only ever add to a segment, so what every run publishes follows from one pass over the lines: a shopper, a transaction or a
shopper's second category counts from the first run that saw it. Runs that were missed are caught up with in that same pass.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config as C
from .. import schemas as S
from .. import workspace
from ..functions import columns as X
from ..operators import kpi as K
from ..sources import fact_store, store
from ..sources import history as H
from ..sources.tables import StarTables, load_star
from .history import read_note, write_note
from .windows import HISTORY_FIRST_MONTH, HISTORY_LAST_MONTH, monthly_lines

G = list(C.SEGMENT_KEY)
FIGURES = ["sum_sales_incl_gst", "sum_txns", "sum_shoppers", "sum_units_sold", "category_shopped_1plus"]
RUNS = [dt.datetime(m.year, m.month, 2) for m in X.month_starts(dt.date(2020, 8, 1), dt.date(2022, 8, 1))]
RUN_FILE = "_RUN"
#: What the figures need of a line, besides its segment.
COUNTED = ["customer_number", "sale_transaction", "sale_amount_incl_gst", "sale_qty", "mkt_prod_category"]


def _first_run(runs: Sequence[dt.datetime], before: Column) -> Column:
    """The number of the first run that `before` (a condition on a run's time) does not hold for."""
    times = F.array(*[F.lit(r).cast("timestamp_ntz") for r in runs])
    return F.size(F.filter(times, lambda run: before(run)))


def lines_by_run(lines: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """What the figures need of each line, with the number of the first run that publishes it.

    lines: labelled member lines with etl_loaded_at. A month is published from the first run after its end on."""
    seen = _first_run(runs, lambda run: run <= F.col("etl_loaded_at"))
    ended = _first_run(runs, lambda run: run < F.add_months("period_start", 1).cast("timestamp_ntz"))
    return lines.select(*G, *COUNTED, F.greatest(seen, ended).alias("run")).where(F.col("run") < len(runs))


def published_figures(known: DataFrame) -> DataFrame:
    """(run, segment, FIGURES): what each run publishes for a segment that it has new lines of; known: see lines_by_run."""

    kinds = {"sales": S.MONEY_SUM, "units": "bigint", "txns": "bigint", "shoppers": "bigint", "several": "bigint"}

    def event(run: str, **added: Column) -> Column:
        return F.struct(F.col(run).alias("run"), *[added.get(k, F.lit(0)).cast(t).alias(k) for k, t in kinds.items()])

    spent = known.groupBy(*G, "run").agg(F.sum("sale_amount_incl_gst").alias("s"), F.sum("sale_qty").alias("u"))
    receipts = known.groupBy(*G, "sale_transaction").agg(F.min("run").alias("run"))
    categories = known.groupBy(*G, "customer_number", "mkt_prod_category").agg(F.min("run").alias("run"))
    shoppers = categories.groupBy(*G, "customer_number").agg(F.array_sort(F.collect_list("run")).alias("runs"))
    shoppers = shoppers.select(*G, "customer_number", F.get("runs", F.lit(0)).alias("first"), F.get("runs", F.lit(1)).alias("second"))
    # both events of a shopper come from one row, so that shoppers are found once
    several = F.when(F.col("second").isNotNull() & F.col("customer_number").isNotNull(), event("second", several=F.lit(1)))
    every = (
        spent.select(*G, event("run", sales=F.coalesce("s", F.lit(0)), units=F.coalesce("u", F.lit(0))).alias("e"))
        .unionAll(receipts.select(*G, event("run", txns=F.lit(1)).alias("e")))
        .unionAll(shoppers.select(*G, F.explode(F.array_compact(F.array(event("first", shoppers=F.lit(1)), several))).alias("e")))
        .select(*G, "e.*")
    )
    totals = ["sales", "txns", "shoppers", "units", "several"]
    by_run = every.groupBy(*G, "run").agg(*[F.sum(c).alias(c) for c in totals])
    # a segment has a row per run at most
    so_far = Window.partitionBy(*G).orderBy("run")
    grown = by_run.select(*G, "run", *[F.sum(c).over(so_far).alias(c) for c in totals])
    # shoppers with one category, and the one without a number, count as one more value
    one_plus = F.col("several") + (F.col("shoppers") > F.col("several")).cast("int")
    figures = [F.col("sales").cast(S.MONEY_SUM), F.col("txns"), F.col("shoppers"), F.col("units"), one_plus.cast("bigint")]
    return grown.select("run", *G, *[c.alias(name) for c, name in zip(figures, FIGURES, strict=True)])


def revision_log(figures: DataFrame, runs: Sequence[dt.datetime]) -> DataFrame:
    """A row for each segment that a run publishes for the first time or with another figure than the run before."""
    before = Window.partitionBy(*G).orderBy("run")
    day = F.element_at(F.array(*[F.lit(r.date()) for r in runs]), F.col("run") + 1)
    earlier = figures.select(day.alias("run_date"), *G, *FIGURES, *[F.lag(c).over(before).alias(f"prev_{c}") for c in FIGURES])
    changed = F.col(f"prev_{FIGURES[0]}").isNull()
    for c in FIGURES:
        changed = changed | (F.col(c) != F.col(f"prev_{c}"))
    return earlier.where(changed)


def history_at(figures: DataFrame, run: int) -> DataFrame:
    """The KPI history as published by a run."""
    latest = figures.where(F.col("run") <= run).groupBy(*G).agg(F.max_by(F.struct(*FIGURES), "run").alias("f")).select(*G, "f.*")
    return latest.select(
        *G,
        *FIGURES[:4],
        K.ratio(F.col("sum_sales_incl_gst"), F.col("sum_txns")).alias("mean_txn_sale_amount"),
        K.ratio(F.col("sum_sales_incl_gst"), F.col("sum_shoppers")).alias("mean_member_rev"),
        K.ratio(F.col("sum_txns"), F.col("sum_shoppers")).alias("mean_visit_freq"),
        K.ratio(F.col("sum_units_sold"), F.col("sum_txns")).alias("mean_basket_size"),
        "category_shopped_1plus",
        K.ratio(F.col("category_shopped_1plus"), F.col("sum_shoppers")).alias("pct_category_shopped_1plus"),
    )


def last_run(spark: SparkSession, root: str) -> dt.datetime | None:
    """The newest run whose history is published completely."""
    for _, path, complete in reversed(store.versions(spark, f"{root}/history")):
        note = read_note(spark, f"{path}/{RUN_FILE}") if complete else None
        if note:
            return dt.datetime.fromisoformat(json.loads(note)["run"])
    return None


def revision_runs(
    spark: SparkSession,
    t: StarTables,
    root: str,
    runs: Sequence[dt.datetime] = RUNS,
    first_month: dt.date = HISTORY_FIRST_MONTH,
    last_month: dt.date = HISTORY_LAST_MONTH,
) -> DataFrame:
    """Do all runs that are still to do, and return the log of all of them.

    Under root lie `lines` (each run's new lines, stored once), `history` (a snapshot per run) and `log`. A stopped job can simply
    be started again: stored lines stay as they are, and runs go on after the last complete snapshot."""
    lines = fact_store.FactStore(f"{root}/lines")
    lines.ingest_all(t.fact, runs)
    stored = t.with_fact(lines.read(spark))
    labelled = monthly_lines(stored, first_month, last_month, carried=["etl_loaded_at"])
    known = lines_by_run(labelled, runs)
    # the figures are counted in several ways: kept here, the lines meet the star tables once
    path = workspace.run_folder(spark, "member_lines")
    known.write.parquet(path)
    figures = published_figures(spark.read.schema(known.schema).parquet(path))
    path = workspace.run_folder(spark, "published_figures")
    figures.write.parquet(path)
    figures = spark.read.schema(figures.schema).parquet(path)

    done = last_run(spark, root)
    for number, run in enumerate(runs):
        if done is None or run > done:
            snapshot = H.publish_history(history_at(figures, number), f"{root}/history")
            write_note(spark, f"{snapshot}/{RUN_FILE}", json.dumps({"run": run.isoformat()}))
    log = store.publish_parquet(revision_log(figures, runs), f"{root}/log")
    return spark.read.parquet(log)


def kpi_revision_run_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The log of all monthly runs over the sale lines as they arrived."""
    return revision_runs(spark, load_star(spark, source_dir), root or workspace.run_folder(spark, "kpi_revisions"))
