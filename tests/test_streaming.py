import datetime as dt

import pytest
from pyspark.sql import functions as F

from clubmetrics import session
from clubmetrics.plans import quality as Q
from clubmetrics.plans import windows as W
from clubmetrics.sources.tables import load_star, read_table
from clubmetrics.streaming import jobs as SJ
from clubmetrics.streaming import lapse_alerts as LA
from clubmetrics.streaming import line_store

from .helpers import bag


def stage(df, path, files, start_index=0):
    """Write df as files in load order with increasing modification times."""
    spark = df.sparkSession
    df.repartitionByRange(files, "etl_loaded_at").sortWithinPartitions("etl_loaded_at").write.parquet(path)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().endswith(".parquet"))
    for i, n in enumerate(names):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}"), 1_600_000_000_000 + (start_index + i) * 1000, -1)


def test_streaming_kpis_survive_a_restart_and_equal_backfill(spark, sf001, scratch_dir):
    t = load_star(spark, sf001)
    fact = read_table(spark, sf001, "fact_sales_trans")
    cut = dt.datetime(2021, 6, 1)
    early = fact.where(F.col("etl_loaded_at") < F.lit(cut).cast("timestamp_ntz"))
    late = fact.where(F.col("etl_loaded_at") >= F.lit(cut).cast("timestamp_ntz"))
    incoming, state = f"{scratch_dir}/incoming", f"{scratch_dir}/state"
    stage(early, f"{incoming}/a", 3)
    stream = SJ.read_fact_stream(spark, f"{incoming}/*")
    SJ.monthly_kpi_until_caught_up(stream, t, state)
    # the job stops; more lines arrive; a new run resumes from the checkpoint
    stage(late, f"{incoming}/b", 3, start_index=10)
    stream = SJ.read_fact_stream(spark, f"{incoming}/*")
    got = SJ.monthly_kpi_until_caught_up(stream, t, state).collect()
    want = W.monthly_kpis_range(t, dt.date(2020, 7, 1), dt.date(2022, 3, 1)).collect()
    assert bag(got) == bag(want)


def test_merged_batches_are_all_read_once():
    for every in (2, 3, 10):
        for batches in (0, 1, 9, 10, 11, 99, 100, 234, 1000):
            spans = line_store.live_spans(batches, every)
            held = [b for level, s in spans for b in range(s * every**level, (s + 1) * every**level)]
            assert sorted(held) == list(range(batches))
            assert len(spans) <= (every - 1) * 10


def test_merging_batches_keeps_results_after_a_restart_and_a_replay(spark, sf001, scratch_dir, monkeypatch):
    monkeypatch.setattr(line_store, "MERGE_EVERY", 2)
    monkeypatch.setattr(line_store, "RESULTS_PER_FOLDER", 3)
    t = load_star(spark, sf001)
    fact = read_table(spark, sf001, "fact_sales_trans")
    parts = fact.randomSplit([1.0] * 5, seed=7)
    for k, batch in enumerate([*parts[:2], fact.limit(0), *parts[2:]]):
        for aggregate in (SJ.monthly_kpi_aggregate, SJ.daily_sales_aggregate):
            aggregate(t, f"{scratch_dir}/{aggregate.__name__}")(batch, k)
            if k in (1, 3):  # the stream stopped before it noted the batch as done, and runs it again
                aggregate(t, f"{scratch_dir}/{aggregate.__name__}")(batch, k)
    got = SJ.monthly_kpi_aggregate(t, f"{scratch_dir}/monthly_kpi_aggregate").current(spark)
    assert bag(got.collect()) == bag(W.monthly_kpis_range(t, dt.date(2020, 7, 1), dt.date(2022, 3, 1)).collect())
    daily = SJ.daily_sales_aggregate(t, f"{scratch_dir}/daily_sales_aggregate").current(spark)
    lines = W.L.sales_lines(t, None, None).where(W.L.member_filter())
    assert bag(daily.collect()) == bag(SJ.daily_member_sales(lines).collect())


def test_stored_rows_of_a_large_month_are_read_by_many_tasks(spark, sf001, scratch_dir, monkeypatch):
    t = load_star(spark, sf001)
    monkeypatch.setattr(session, "LINES_PER_TASK", 50)
    for aggregate in (SJ.monthly_kpi_aggregate, SJ.daily_sales_aggregate):
        aggregate(t, f"{scratch_dir}/{aggregate.__name__}")(t.fact, 0)
        stored = spark.read.parquet(f"{scratch_dir}/{aggregate.__name__}/rows")
        assert stored.groupBy("period_start").count().where("count > 100").count() > 0
        assert stored.groupBy(F.input_file_name()).count().where("count > 50").count() == 0


def test_late_line_stream_equals_batch_report(spark, sf001, scratch_dir):
    fact = read_table(spark, sf001, "fact_sales_trans")
    stage(fact, f"{scratch_dir}/incoming", 4)
    stream = SJ.read_fact_stream(spark, f"{scratch_dir}/incoming")
    got = SJ.late_lines_until_caught_up(stream, read_table(spark, sf001, "dim_date"), f"{scratch_dir}/state")
    assert bag(got.collect()) == bag(Q.late_sale_lines_report_job(spark, sf001).collect())


def test_daily_stream_counts_every_line(spark, sf001, scratch_dir):
    t = load_star(spark, sf001)
    stage(read_table(spark, sf001, "fact_sales_trans"), f"{scratch_dir}/incoming", 3)
    stream = SJ.read_fact_stream(spark, f"{scratch_dir}/incoming")
    got = SJ.daily_member_sales_until_caught_up(stream, t, f"{scratch_dir}/state")
    lines = W.L.sales_lines(t, None, None).where(W.L.member_filter())
    assert got.agg(F.sum("lines")).first()[0] == lines.count()
    assert bag(got.collect()) == bag(SJ.daily_member_sales(lines).collect())


def lapses_by_hand(fact, customers, dates):
    """Alerts from all lines at once: the latest purchase known at midnight of its 180th day."""
    members = {r.dim_customer_key for r in customers.collect() if r.customer_type == "Club Member"}
    days = {r.dim_date_key: r.full_date for r in dates.collect() if r.full_date}
    newest, bought = None, {}
    for r in fact.collect():
        newest = max(filter(None, (newest, r.etl_loaded_at)))
        if r.dim_customer_key in members and r.dim_gift_voucher_key == -1 and (r.sale_qty or 0) > 0 and r.dim_date_key in days:
            bought.setdefault(r.dim_customer_key, []).append((days[r.dim_date_key], r.etl_loaded_at))
    alerts = set()
    for member, purchases in bought.items():
        for day, _ in purchases:
            due = dt.datetime.combine(day + dt.timedelta(days=180), dt.time())
            known = [d for d, loaded in purchases if loaded < due]
            if newest >= due and known and max(known) == day:
                alerts.add((member, day, due.date()))
    return alerts


@pytest.mark.parametrize("cuts", [[], [dt.datetime(2021, 3, 10, 6), dt.datetime(2021, 12, 24)]])
def test_lapse_alerts_survive_restarts_and_equal_plain_version(spark, sf001, odd, scratch_dir, cuts):
    for name, folder in (("plain", sf001), ("odd", odd)):
        fact, customers, dates = (read_table(spark, folder, t) for t in ("fact_sales_trans", "dim_customer", "dim_date"))
        incoming, state = f"{scratch_dir}/{name}/incoming", f"{scratch_dir}/{name}/state"
        bounds = [dt.datetime(1970, 1, 1), *cuts, dt.datetime(2100, 1, 1)]
        for k, (start, end) in enumerate(zip(bounds, bounds[1:])):
            loaded = F.col("etl_loaded_at")
            part = fact.where((loaded >= F.lit(start).cast("timestamp_ntz")) & (loaded < F.lit(end).cast("timestamp_ntz")))
            stage(part, f"{incoming}/{k}", 1 + 2 * k, start_index=10 * k)
            stream = SJ.read_fact_stream(spark, f"{incoming}/*")
            got = LA.lapse_alerts_until_caught_up(stream, customers, dates, state)
        rows = [tuple(r) for r in got.collect()]
        want = lapses_by_hand(fact, customers, dates)
        assert len(rows) == len(set(rows)) and set(rows) == want and len(want) > 100


def test_a_batch_of_lapse_alerts_that_runs_again_changes_nothing(spark, scratch_dir):
    day = dt.date(2021, 1, 1)
    dates = spark.createDataFrame([(n, day + dt.timedelta(days=n)) for n in range(400)], "dim_date_key int, full_date date")
    customers = spark.createDataFrame([(k, "Club Member") for k in range(50)], "dim_customer_key bigint, customer_type string")
    columns = "dim_customer_key long, dim_date_key int, loaded int, dim_gift_voucher_key long, sale_qty int"

    def lines(*rows):
        """(member, day of purchase, day of loading)"""
        loaded = F.expr("cast(date_add(date'2021-01-01', loaded) as timestamp_ntz)")
        return spark.createDataFrame([(*row, -1, 1) for row in rows], columns).withColumn("etl_loaded_at", loaded)

    # member 1 bought on day 5; the purchase of day 3 comes to light later, and must not count once day 5 has lapsed
    batches = [
        lines(*[(k, 5, 6) for k in range(50)]),
        lines((1, 3, 182), (2, 100, 184), (0, 190, 190)),
        lines((0, 399, 399)),
    ]
    for number, batch in enumerate(batches):
        for _ in range(2):  # the stream stopped before it noted the batch as done
            LA.LapseAlerts(customers, dates, scratch_dir)(batch, number)
    got = [(r.dim_customer_key, (r.last_purchase - day).days) for r in LA.raised_alerts(spark, scratch_dir).collect()]
    assert sorted(got) == sorted([(k, 5) for k in range(50) if k != 2] + [(2, 100), (0, 190)])
