"""One row per person: split customer records brought together, with joining date and spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from .. import schemas as S
from ..operators import people as P
from ..operators import sales as L
from ..sources.tables import read_table


def customer_master(customers: DataFrame, fact: DataFrame, dates: DataFrame, label: str = C.MEMBER_LABEL) -> DataFrame:
    """Per person its keys and card numbers, whether it is a member, when it joined and last bought, and its spend.

    Sale lines are first summed per customer key, so repeated customer records don't multiply them; sales without
    a date count towards the sum. Lines of keys without a customer record belong to nobody."""
    person_of = P.people(customers)
    days = L.window_dates(dates, None, None).select("dim_date_key", "full_date")
    spent = (
        L.non_voucher(fact)
        .groupBy("dim_customer_key", "dim_date_key")
        .agg(F.sum("sale_amount_incl_gst").alias("_sales"))
        .join(F.broadcast(days), "dim_date_key", "left")  # one row per day of the calendar
        .groupBy("dim_customer_key")
        .agg(F.max("full_date").alias("last_sale"), F.sum("_sales").alias("_sales"))
    )
    sales = (
        person_of.join(spent, "dim_customer_key")
        .groupBy("person_key")
        .agg(F.max("last_sale").alias("last_sale"), F.sum("_sales").alias("_sales"))
    )
    records = customers.join(person_of, "dim_customer_key").groupBy("person_key").agg(
        F.count_distinct("dim_customer_key").alias("customer_keys"),
        F.count_distinct(P.plain_text("customer_number")).alias("card_numbers"),
        F.coalesce(F.bool_or(F.col("customer_type") == label), F.lit(False)).alias("is_member"),
        F.min("date_joined").alias("first_joined"),
    )
    return records.join(sales, "person_key", "left").select(
        "person_key",
        "customer_keys",
        "card_numbers",
        "is_member",
        "first_joined",
        "last_sale",
        F.coalesce("_sales", F.lit(0)).cast(S.MONEY_SUM).alias("sum_sales_incl_gst"),
    )


def customer_master_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person behind the customer records, with joining date and spend."""
    tables = [read_table(spark, source_dir, t) for t in ("dim_customer", "fact_sales_trans", "dim_date")]
    return customer_master(*tables)
