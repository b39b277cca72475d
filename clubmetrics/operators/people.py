"""Customer records that belong to one person.

Records are linked by the values they share: the same key, the same card number, or the same birth date, country,
state and city. Every record starts with its own key as its person. In each round a value passes the smallest
person among its records on to all of them, and every record then takes over the person of its person, so that long chains
shrink fast. Values are only ever grouped with combining minima, so one that very many records share is no burden
for a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import workspace

#: Birth dates entered where the real one was not known.
PLACEHOLDER_BIRTHS = (dt.date(1900, 1, 1),)


def plain_text(column: str) -> Column:
    """Text without outer white space and in lower case; NULL if nothing is left."""
    text = F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))
    return F.when(text != "", text)


def shared_values(customers: DataFrame) -> DataFrame:
    """(dim_customer_key, value) for each value that may link a record to others."""
    birth = F.when(~F.col("date_of_birth").isin(*PLACEHOLDER_BIRTHS), F.col("date_of_birth").cast("string"))
    details = [birth, *[plain_text(c) for c in ("country", "state_province", "city_town")]]
    complete = details[0].isNotNull()
    for part in details[1:]:
        complete = complete & part.isNotNull()
    number = plain_text("customer_number")
    values = F.array(F.when(number.isNotNull(), F.array(number)), F.when(complete, F.array(*details)))
    each = customers.select("dim_customer_key", F.explode(values).alias("value"))
    return each.where("value is not null").distinct()


def people(customers: DataFrame) -> DataFrame:
    """(dim_customer_key, person_key) for every key: the smallest key among all records of the person.

    The result is a table in the session's shared folder, as is each round on the way."""
    spark = customers.sparkSession
    folder = workspace.run_folder(spark, "people")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    values = shared_values(customers)
    several = values.groupBy("value").agg(F.min("dim_customer_key").alias("_low"), F.max("dim_customer_key").alias("_high"))
    links = kept(values.join(several.where("_low <> _high").select("value"), "value"), "links")
    keys = customers.select("dim_customer_key", F.col("dim_customer_key").alias("person_key")).distinct()
    # records that share nothing are persons of their own from the start
    linked = kept(links.select("dim_customer_key", F.col("dim_customer_key").alias("person_key")).distinct(), "round-0")
    turn = 0
    while True:
        turn += 1
        smallest = links.join(linked, "dim_customer_key").groupBy("value").agg(F.min("person_key").alias("person_key"))
        passed = links.join(smallest, "value").groupBy("dim_customer_key").agg(F.min("person_key").alias("person_key"))
        passed = kept(passed, f"passed-{turn}")
        theirs = passed.select(F.col("dim_customer_key").alias("person_key"), F.col("person_key").alias("_theirs"))
        jumped = passed.join(theirs, "person_key").select("dim_customer_key", F.col("_theirs").alias("person_key"))
        before, linked = linked, kept(jumped, f"round-{turn}")
        changed = linked.join(before.withColumnRenamed("person_key", "_before"), "dim_customer_key").where("person_key <> _before")
        if changed.isEmpty():
            break
    found = linked.withColumnRenamed("person_key", "_linked")
    whole = keys.join(found, "dim_customer_key", "left").select("dim_customer_key", F.coalesce("_linked", "person_key").alias("person_key"))
    return kept(whole, "person_of_key")
