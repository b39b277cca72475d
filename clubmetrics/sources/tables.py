"""Loading the sales star schema: one fact, its dimensions and the two lookup tables.

Tables come from Parquet files, by name from the session's catalog, or from a database
(jdbc.jdbc_star). Each is checked against its declared schema and narrowed to the columns the jobs use, so the Parquet scan reads only those.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from .. import schemas as S
from ..operators.shared_keys import SharedKeys, shared_keys
from ..session import deal_out_lines

STAR_TABLES = (
    "fact_sales_trans",
    "dim_customer",
    "dim_date",
    "dim_location",
    "dim_product",
    "dim_country",
    "location_channel_map",
)


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The table as stored, with the types the files declare."""
    return spark.read.parquet(table_path(source_dir, table))


def read_table(
    spark: SparkSession, source_dir: str, table: str, full: bool = True
) -> DataFrame:
    """The table with its declared schema; fails when a required column is missing.

    full=True keeps every declared column (in declared order); full=False keeps only the
    required ones. The session's shuffles get enough partitions for the sale lines.
    """
    read = declared(read_raw(spark, source_dir, table), table, full)
    if table == "fact_sales_trans":
        # the files' footers tell the count
        deal_out_lines(spark, read.count())
    return read


def declared(raw: DataFrame, table: str, full: bool = True) -> DataFrame:
    """A stored table with its declared columns and types (see read_table)."""
    schema = S.TABLES[table] if full else S.required_schema(table)
    if full:
        # optional (non-required) columns may be absent: keep those present
        have = set(raw.columns)
        needed = set(S.REQUIRED_COLUMNS[table])
        fields = [f for f in schema.fields if f.name in have or f.name in needed]
        schema = S.T.StructType(fields)
    return S.conform(raw, schema, table)


@dataclass(frozen=True)
class StarTables:
    """The named source tables of the KPI jobs."""

    fact: DataFrame
    customer: DataFrame
    date: DataFrame
    location: DataFrame
    product: DataFrame
    country: DataFrame
    channel_map: DataFrame
    #: Customer keys that very many sale lines share.
    shared_cards: SharedKeys | None = None

    def with_fact(self, fact: DataFrame) -> StarTables:
        return replace(self, fact=fact)

    def with_customer(self, customer: DataFrame) -> StarTables:
        return replace(self, customer=customer)


def load_star(spark: SparkSession, source_dir: str) -> StarTables:
    """The star tables stored as Parquet under source_dir; the session's shuffles get enough partitions for them."""
    t = bind_star(lambda name: read_raw(spark, source_dir, name))
    # the files' footers tell the count
    lines = t.fact.count()
    deal_out_lines(spark, lines)
    return replace(t, shared_cards=shared_keys(t.fact, "dim_customer_key", lines))


def catalog_star(spark: SparkSession, names: Mapping[str, str] | None = None) -> StarTables:
    """The star tables by name from the session's catalogs; names maps a table to the name it has
    there, such as `sales.public.fact`, where that differs."""
    return bind_star(lambda name: spark.table((names or {}).get(name, name)))


def bind_star(read: Callable[[str], DataFrame]) -> StarTables:
    """Bind the seven star tables that read returns by table name; fails when a required column is
    missing or has another type than declared.

    The tables are bound concurrently: each bind lists files or asks a catalog, which is
    driver-side latency that would otherwise add up table by table."""

    def bind(name: str) -> DataFrame:
        raw = read(name)
        bad = [r for r in S.column_report(name, raw.schema, S.required_schema(name)) if r[4] != "ok"]
        if bad:
            raise S.SchemaError(f"star schema check failed: {bad}")
        return declared(raw, name)

    with ThreadPoolExecutor(max_workers=len(STAR_TABLES)) as pool:
        bound = pool.map(bind, STAR_TABLES)
        t = dict(zip(STAR_TABLES, bound))
    return StarTables(
        fact=t["fact_sales_trans"],
        customer=t["dim_customer"],
        date=t["dim_date"],
        location=t["dim_location"],
        product=t["dim_product"],
        country=t["dim_country"],
        channel_map=t["location_channel_map"],
    )
