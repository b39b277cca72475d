"""Member sales and customer records stored in buckets of the customer key.

Jobs on members join sale lines to customer records by that key. Stored once in buckets of it, both tables meet bucket by
bucket, so later jobs move neither, however large they are. All jobs that take star tables and look at members' sales alone
can run on the tables returned here. A card that very many sales share has its lines in many buckets, and its record in each
of them: count customers in the tables given, not in these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import config as C
from ..operators.shared_keys import dealt_out
from .tables import StarTables

KEY = "dim_customer_key"


def bucket_member_sales(
    t: StarTables, folder: str, name: str, buckets: int | None = None, label: str = C.MEMBER_LABEL
) -> StarTables:
    """t with members' sale lines and their customer records, stored as tables name_sales and name_customers under folder.

    buckets: as many as the session has shuffle partitions unless given; each becomes one task of a later join. Lines
    without a member's key are left out, so that the many sales without a card don't fill one bucket. Repeated customer
    records stay, and multiply sale lines as they do in the star join."""
    spark = t.fact.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = t.customer.where(t.customer["customer_type"] == label)
    lines, members, key = dealt_out(t.fact, members, KEY, t.shared_cards)
    sales = lines.join(members.select(*key), key, "left_semi").select(*lines.columns)
    return t.with_fact(_bucketed(spark, sales, folder, f"{name}_sales", buckets, key)).with_customer(
        _bucketed(spark, members, folder, f"{name}_customers", buckets, key)
    )


def _bucketed(spark: SparkSession, df: DataFrame, folder: str, name: str, buckets: int, key: list[str]) -> DataFrame:
    # dealt out as the buckets are, so each is written as one file
    dealt = df.repartition(buckets, *key)
    dealt.write.bucketBy(buckets, *key).sortBy(*key).option("path", f"{folder}/{name}").saveAsTable(name)
    return spark.table(name)
