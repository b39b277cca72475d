import datetime as dt
import os
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clubmetrics import schemas as S
from clubmetrics import session
from clubmetrics.operators import sales
from clubmetrics.operators.shared_keys import shared_keys
from clubmetrics.plans import monthly
from clubmetrics.plans import quality as Q
from clubmetrics.sources import fact_store
from clubmetrics.schemas import SchemaError
from clubmetrics.sources.member_buckets import bucket_member_sales
from clubmetrics.sources.tables import STAR_TABLES, load_star, read_table

from .helpers import bag


def test_fact_store_ingest_is_rerunnable(spark, sf001, scratch_dir):
    fact = read_table(spark, sf001, "fact_sales_trans")
    s = fact_store.FactStore(f"{scratch_dir}/store")
    feb, mar = dt.datetime(2022, 2, 1), dt.datetime(2022, 3, 1)
    assert s.ingest(fact, feb) is not None
    assert s.watermark(spark) == feb
    assert s.ingest(fact, mar) is not None
    assert s.ingest(fact, mar) is None, "a rerun of the same window adds nothing"
    want = fact.where(F.col("etl_loaded_at") < F.lit(mar).cast("timestamp_ntz"))
    assert bag(s.read(spark).collect()) == bag(want.collect())


def test_fact_store_ignores_unfinished_commit(spark, sf001, scratch_dir):
    fact = read_table(spark, sf001, "fact_sales_trans")
    s = fact_store.FactStore(f"{scratch_dir}/store")
    s.ingest(fact, dt.datetime(2022, 2, 1))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        s.ingest(fact, dt.datetime(2022, 3, 1))  # stopped before it completed
    finally:
        conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert s.watermark(spark) == dt.datetime(2022, 2, 1)
    s.ingest(fact, dt.datetime(2022, 3, 1))
    want = fact.where(F.col("etl_loaded_at") < F.lit(dt.datetime(2022, 3, 1)).cast("timestamp_ntz"))
    assert s.read(spark).count() == want.count()


def test_schema_check_all_ok(spark, sf01):
    rows = Q.star_source_schema_check_job(spark, sf01).collect()
    assert rows and all(r.status == "ok" for r in rows)


def test_quarantine_partitions_the_fact(spark, sf01, scratch_dir):
    quarantined = Q.fact_quality_quarantine_job(spark, sf01, f"{scratch_dir}/q")
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    fact = read_table(spark, sf01, "fact_sales_trans")
    path = [p for p in __import__("os").listdir(f"{scratch_dir}/q")][0]
    clean = spark.read.parquet(f"{scratch_dir}/q/{path}/table=validated")
    assert clean.count() + quarantined.count() == fact.count()
    assert {r.reason for r in quarantined.select("reason").distinct().collect()} <= set(Q.QUARANTINE_REASONS)


def test_clean_fact_has_empty_quarantine(spark, sf001, scratch_dir):
    clean = Q.tag_fact_quality(*(read_table(spark, sf001, t) for t in ("fact_sales_trans", "dim_customer", "dim_date", "dim_product")))
    os.mkdir(f"{scratch_dir}/star")
    for name in ("dim_customer", "dim_date", "dim_product"):
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch_dir}/star/{name}.parquet")
    clean.where("reason is null").drop("reason").write.parquet(f"{scratch_dir}/star/fact_sales_trans.parquet")
    assert Q.fact_quality_quarantine_job(spark, f"{scratch_dir}/star", f"{scratch_dir}/q").count() == 0


def test_mistyped_column_stops_the_jobs(spark, sf001, scratch_dir):
    os.mkdir(f"{scratch_dir}/star")
    for name in STAR_TABLES[1:]:
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch_dir}/star/{name}.parquet")
    fact = read_table(spark, sf001, STAR_TABLES[0]).withColumn("sale_qty", F.col("sale_qty").cast("string"))
    fact.write.parquet(f"{scratch_dir}/star/{STAR_TABLES[0]}.parquet")
    with pytest.raises(SchemaError, match="sale_qty"):
        load_star(spark, f"{scratch_dir}/star")


def test_kpis_over_named_tables_equal_those_over_files(spark, sf001):
    names = {t: f"warehouse_{uuid.uuid4().hex}_{t}" for t in STAR_TABLES}
    for t, name in names.items():
        spark.read.parquet(f"{sf001}/{t}.parquet").selectExpr("1 AS unused", "*").createTempView(name)
    want = bag(monthly.monthly_kpi_job(spark, sf001).collect())
    assert bag(monthly.warehouse_monthly_kpi_job(spark, names).collect()) == want
    with pytest.raises(Exception, match="no_such_table"):
        monthly.warehouse_monthly_kpi_job(spark, names | {"dim_date": "no_such_table"})


def test_ingest_writes_few_files_per_month(spark, sf01, scratch_dir):
    fact = read_table(spark, sf01, "fact_sales_trans").repartition(8)
    folder = fact_store.FactStore(scratch_dir).ingest(fact, dt.datetime(2022, 3, 1))
    months = [d for d in os.listdir(folder) if d.startswith("sale_month=")]
    files = [sum(f.endswith(".parquet") for f in os.listdir(f"{folder}/{d}")) for d in months]
    assert len(months) > 12 and max(files) <= 2


def test_bucketed_member_sales_join_without_a_shuffle(spark, sf001, odd, scratch_dir):
    for name, folder in (("plain", sf001), ("odd", odd)):
        t = load_star(spark, folder)
        stored = bucket_member_sales(t, f"{scratch_dir}/{name}", f"{name}_{uuid.uuid4().hex}", buckets=5)
        stored = stored.with_customer(stored.customer.hint("merge"))
        lines = sales.sales_lines(stored, None, None).where(sales.member_filter())
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "hashpartitioning" not in plan
        assert bag(lines.collect()) == bag(sales.sales_lines(t, None, None).where(sales.member_filter()).collect())


def test_shuffles_get_more_partitions_for_more_sale_lines(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(session, "LINES_PER_TASK", 10)
    had = spark.conf.get("spark.sql.shuffle.partitions")
    lines = spark.createDataFrame([(None,) * len(S.FACT_SALES)] * 201, S.FACT_SALES)
    lines.write.parquet(f"{scratch_dir}/fact_sales_trans.parquet")
    try:
        assert read_table(spark, scratch_dir, "fact_sales_trans").count() == 201
        assert spark.conf.get("spark.sql.shuffle.partitions") == "21"
        session.deal_out_lines(spark, 50)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "21"
        assert spark.conf.get(session.LEAST_PARTITIONS) == "21"
        assert spark.conf.get(session.LEAST_SPLITS) == "21"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", had)
        spark.conf.unset(session.LEAST_PARTITIONS)
        spark.conf.unset(session.LEAST_SPLITS)


@pytest.fixture
def busy_store(spark, sf001, scratch_dir, monkeypatch):
    """Star tables where one card and lines without a card have most of 2,000 lines, and a task should meet 100."""
    monkeypatch.setattr(session, "LINES_PER_TASK", 100)
    had = spark.conf.get("spark.sql.shuffle.partitions")
    for name in STAR_TABLES[1:]:
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    customers = read_table(spark, sf001, "dim_customer").where(sales.member_filter())
    cards = [r[0] for r in customers.select("dim_customer_key").distinct().orderBy("dim_customer_key").limit(50).collect()]
    n = F.col("id")
    card = F.when(n < 1200, cards[0]).when(n < 1500, None).when(n < 1600, -7).otherwise(F.element_at(F.lit(cards), (n % 50 + 1).cast("int")))
    added = {"dim_customer_key": card, "sale_transaction": F.concat(F.lit("T"), n % 700), "dim_gift_voucher_key": F.lit(-1), "dim_date_key": F.lit(20210105) + n % 20}
    one = read_table(spark, sf001, "fact_sales_trans").where("dim_product_key > 0 and sale_qty is not null").limit(1)
    lines = one.drop(*added).crossJoin(spark.range(2000)).withColumns(added)
    lines.select(*[F.col(f.name).cast(f.dataType) for f in S.FACT_SALES]).write.parquet(f"{scratch_dir}/fact_sales_trans.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield scratch_dir
    spark.conf.set("spark.sql.shuffle.partitions", had)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.unset(session.LEAST_PARTITIONS)
    spark.conf.unset(session.LEAST_SPLITS)


def test_lines_of_a_shared_card_come_over_many_tasks(spark, busy_store):
    t = load_star(spark, busy_store)
    plain = replace(t, shared_cards=None)
    apart = t.with_customer(t.customer.hint("merge"))
    lines = sales.sales_lines(apart, None, None)
    assert bag(lines.collect()) == bag(sales.sales_lines(plain, None, None).collect())
    sizes = [r["count"] for r in lines.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) >= 2000 and max(sizes) < 500

    stored = bucket_member_sales(t, f"{busy_store}/buckets", f"busy_{uuid.uuid4().hex}")
    stored = stored.with_customer(stored.customer.hint("merge"))
    lines = sales.sales_lines(stored, None, None).where(sales.member_filter())
    assert "hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
    assert bag(lines.collect()) == bag(sales.sales_lines(plain, None, None).where(sales.member_filter()).collect())
    assert max(r["count"] for r in stored.fact.groupBy(F.input_file_name()).count().collect()) < 500


def test_lines_of_a_shared_card_are_checked_by_many_tasks(spark, busy_store):
    tables = [read_table(spark, busy_store, t) for t in ("fact_sales_trans", "dim_customer", "dim_date", "dim_product")]
    want = Q.tag_fact_quality(*tables)
    shared = shared_keys(tables[0], "dim_customer_key", 2000)
    tables[1] = tables[1].hint("merge")
    assert bag(Q.tag_fact_quality(*tables, shared).collect()) == bag(want.collect())
    quarantined = Q.fact_quality_quarantine_job(spark, busy_store, f"{busy_store}/q")
    assert bag(quarantined.collect()) == bag(want.where("reason is not null").collect())


def test_missed_windows_are_stored_in_one_pass(spark, sf001, scratch_dir):
    fact = read_table(spark, sf001, "fact_sales_trans")
    reads = spark.sparkContext.accumulator(0)
    rows = fact.rdd.map(lambda r: (reads.add(1), r)[1])
    # the first window holds no line
    uptos = [dt.datetime(1990, 1, 1), dt.datetime(2021, 6, 1), dt.datetime(2022, 2, 1), dt.datetime(2022, 3, 1)]
    one, many = fact_store.FactStore(f"{scratch_dir}/one"), fact_store.FactStore(f"{scratch_dir}/many")
    one.ingest(fact, uptos[1])
    folders = one.ingest_all(fact, uptos)
    assert len(folders) == 2 and one.ingest_all(fact, uptos) == [] and one.watermark(spark) == uptos[-1]
    assert len(many.ingest_all(spark.createDataFrame(rows, fact.schema), uptos)) == 4
    assert reads.value == fact.count()
    want = fact.where(F.col("etl_loaded_at") < F.lit(uptos[-1]).cast("timestamp_ntz"))
    assert bag(one.read(spark).collect()) == bag(many.read(spark).collect()) == bag(want.collect())
