"""Data-quality jobs over the star schema: schema checks, orphan and duplicate keys, card-number
collisions, late-loaded lines, quarantine on load, tax totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from .. import workspace
from ..operators import sales as L
from ..operators.shared_keys import SharedKeys, dealt_out, shared_keys
from ..sources import store
from ..sources.tables import STAR_TABLES, read_raw, read_table

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("expected_type", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)


def star_schema_report(spark: SparkSession, source_dir: str) -> list[tuple]:
    """(table, column, expected, found, status) for every column the KPI jobs need.

    Reads only the tables' footers."""
    rows = []
    for table in STAR_TABLES:
        found = read_raw(spark, source_dir, table).schema
        rows += S.column_report(table, found, S.required_schema(table))
    return rows


def star_source_schema_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Required columns of the fact, dimension and lookup tables with their types and status."""
    return spark.createDataFrame(star_schema_report(spark, source_dir), CHECK_SCHEMA)


# key column of the fact -> (dimension table, its key column)
FACT_KEYS = (
    ("dim_customer_key", "dim_customer"),
    ("dim_date_key", "dim_date"),
    ("dim_country_key", "dim_country"),
    ("dim_location_key", "dim_location"),
    ("dim_product_key", "dim_product"),
)


def orphan_key_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact key column: lines and distinct values with no dimension row, and NULL lines.

    One pass over the fact counts the lines of each key value; only those counts meet the
    dimensions."""
    fact = read_table(spark, source_dir, "fact_sales_trans")
    pairs = F.array(
        *[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("bigint").alias("value")) for k, _ in FACT_KEYS]
    )
    counts = fact.select(F.explode(pairs).alias("p")).groupBy("p.key_column", "p.value").count()
    known = None
    for key, dim in FACT_KEYS:
        keys = read_table(spark, source_dir, dim).select(
            F.lit(key).alias("key_column"), F.col(key).cast("bigint").alias("value")
        )
        known = keys if known is None else known.unionAll(keys)
    known = known.distinct().withColumn("_known", F.lit(True))
    value = F.col("value")
    orphan = value.isNotNull() & (value != -1) & F.col("_known").isNull()
    found = counts.join(known, ["key_column", "value"], "left").groupBy("key_column").agg(
        F.sum(F.when(orphan, F.col("count"))).alias("orphan_lines"),
        F.count_if(orphan).alias("orphan_keys"),
        F.sum(F.when(value.isNull(), F.col("count"))).alias("null_lines"),
    )
    columns = spark.createDataFrame([(k,) for k, _ in FACT_KEYS], "key_column string")
    return columns.join(found, "key_column", "left").na.fill(0)


DIMENSION_KEYS = (
    ("dim_customer", "dim_customer_key"),
    ("dim_date", "dim_date_key"),
    ("dim_location", "dim_location_key"),
    ("dim_product", "dim_product_key"),
    ("dim_country", "dim_country_key"),
)


def duplicate_keys(table: DataFrame, name: str, key: str) -> DataFrame:
    """Keys held by two or more rows, with row count and distinct whole rows (NULLs equal)."""
    whole = F.struct(*[F.col(c) for c in table.columns])
    return (
        table.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole).alias("distinct_rows"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(name).alias("table_name"),
            F.col(key).cast("bigint").alias("key_value"),
            "row_count",
            "distinct_rows",
        )
    )


def duplicate_dimension_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys stored more than once, which multiply sale lines in the star join."""
    out = None
    for name, key in DIMENSION_KEYS:
        d = duplicate_keys(read_raw(spark, source_dir, name), name, key)
        out = d if out is None else out.unionByName(d)
    return out


def customer_number_collisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card numbers (exact text) shared by two or more customer keys."""
    c = read_table(spark, source_dir, "dim_customer")
    return (
        c.where(F.col("customer_number").isNotNull())
        .groupBy("customer_number")
        .agg(
            F.count_distinct("dim_customer_key").alias("key_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
        .where(F.col("key_count") > 1)
    )


def dated_fact(spark: SparkSession, source_dir: str, fact: DataFrame | None = None) -> DataFrame:
    """Fact lines whose date key finds a calendar row with a real date, with its month."""
    f = read_table(spark, source_dir, "fact_sales_trans") if fact is None else fact
    dates = L.window_dates(read_table(spark, source_dir, "dim_date"), None, None).select(
        "dim_date_key", "full_date", "cal_month_start"
    )
    return f.join(dates, "dim_date_key", "inner")


def late_line_summary(lines: DataFrame) -> DataFrame:
    """Per sale month: lines, lines loaded after the month closed, their value and share."""
    closed = F.add_months("cal_month_start", 1).cast("timestamp_ntz")
    late = F.col("etl_loaded_at") >= closed
    agg = lines.groupBy(F.col("cal_month_start").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.coalesce(F.sum(F.when(late, F.col("sale_amount_incl_gst"))), F.lit(0))
        .cast(S.MONEY_SUM)
        .alias("late_amount_incl_gst"),
    )
    return with_late_share(agg)


def with_late_share(agg: DataFrame) -> DataFrame:
    return agg.select(
        "sale_month",
        "lines",
        "late_lines",
        "late_amount_incl_gst",
        (F.col("late_lines").cast("double") / F.col("lines")).alias("late_share"),
    )


def late_sale_lines_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month, lines and value that reached the warehouse after the month closed."""
    return late_line_summary(dated_fact(spark, source_dir))


QUARANTINE_REASONS = (
    "null_customer_key",
    "orphan_customer_key",
    "unknown_date",
    "orphan_product_key",
    "null_transaction",
    "null_amount",
    "null_qty",
)


def tag_fact_quality(
    fact: DataFrame,
    customers: DataFrame,
    dates: DataFrame,
    products: DataFrame,
    shared_cards: SharedKeys | None = None,
) -> DataFrame:
    """The fact with `reason`: the first failing check, NULL for a clean line.

    shared_cards: customer keys that very many lines share, whose lines are then checked by many tasks."""

    def keyset(df: DataFrame, key: str, flag: str, where=None) -> DataFrame:
        d = df.where(where) if where is not None else df
        return d.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))

    lines, cards, card_key = dealt_out(
        fact, keyset(customers, "dim_customer_key", "_cust"), "dim_customer_key", shared_cards
    )
    marked = (
        lines.join(cards, card_key, "left")
        .join(
            keyset(dates, "dim_date_key", "_date", F.col("full_date").isNotNull()),
            "dim_date_key",
            "left",
        )
        .join(keyset(products, "dim_product_key", "_prod"), "dim_product_key", "left")
    )
    ck, pk = F.col("dim_customer_key"), F.col("dim_product_key")
    reason = (
        F.when(ck.isNull(), "null_customer_key")
        .when((ck != -1) & F.col("_cust").isNull(), "orphan_customer_key")
        .when(F.col("_date").isNull(), "unknown_date")
        .when(pk.isNull() | ((pk != -1) & F.col("_prod").isNull()), "orphan_product_key")
        .when(F.col("sale_transaction").isNull(), "null_transaction")
        .when(
            F.col("sale_amount_incl_gst").isNull() | F.col("sale_amount_excl_gst").isNull(),
            "null_amount",
        )
        .when(F.col("sale_qty").isNull(), "null_qty")
    )
    return marked.select(*S.FACT_SALES.names, reason.alias("reason"))


def fact_quality_quarantine_job(
    spark: SparkSession, source_dir: str, output_root: str | None = None
) -> DataFrame:
    """Validate the fact on load: clean lines go to a validated table and the rest, each with
    its reason, to a quarantine table (both written in one pass). Returns the quarantine."""
    fact = read_table(spark, source_dir, "fact_sales_trans")
    tagged = tag_fact_quality(
        fact,
        read_table(spark, source_dir, "dim_customer"),
        read_table(spark, source_dir, "dim_date"),
        read_table(spark, source_dir, "dim_product"),
        shared_keys(fact, "dim_customer_key", fact.count()),
    )
    root = output_root or workspace.run_folder(spark, "fact_quality")
    path = store.next_version_path(spark, root)
    table = F.when(F.col("reason").isNull(), "validated").otherwise("quarantine")
    tagged.withColumn("table", table).write.partitionBy("table").parquet(path)
    added = [T.StructField("reason", T.StringType()), T.StructField("table", T.StringType())]
    both = spark.read.schema(T.StructType(S.FACT_SALES.fields + added)).parquet(path)
    return both.where(F.col("table") == "quarantine").drop("table")


def gst_by_country_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with and without tax and the tax amount per sale country and month."""
    fact = L.non_voucher(read_table(spark, source_dir, "fact_sales_trans"))
    lines = dated_fact(spark, source_dir, fact).join(
        read_table(spark, source_dir, "dim_country").select("dim_country_key", "sales_country"),
        "dim_country_key",
        "left",
    )
    both = F.col("sale_amount_incl_gst").isNotNull() & F.col("sale_amount_excl_gst").isNotNull()
    agg = lines.groupBy("cal_month_start", "sales_country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.when(both, F.col("sale_amount_incl_gst"))), F.lit(0)).cast(S.MONEY_SUM).alias("sales_incl_gst"),
        F.coalesce(F.sum(F.when(both, F.col("sale_amount_excl_gst"))), F.lit(0)).cast(S.MONEY_SUM).alias("sales_excl_gst"),
    )
    return agg.withColumn(
        "gst", (F.col("sales_incl_gst") - F.col("sales_excl_gst")).cast(T.DecimalType(29, 4))
    )


