"""New members by age, estimated from the few whose birth date is known.

Each known member stands for others of the same month and country: its weight is a factor of its month times a
factor of its country, chosen so that the weights add up to all new members of every month and of every country
(raking, or iterative proportional fitting). Spark counts the members; only the table of months by countries, at most a
few hundred cells, is balanced on the driver.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import members as M
from ..sources.tables import read_table

MAX_ROUNDS = 200_000


def can_balance(known: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> bool:
    """Whether positive factors of rows and columns exist that give `known` these row and column totals.

    They do if and only if no set of columns is short: the rows with cells in these columns alone must fit into them, and may
    fill them only if no other row has a cell there. Columns are few, so every set of them is tried."""
    held = known > 0
    for size in range(1, known.shape[1]):
        for chosen in combinations(range(known.shape[1]), size):
            inside = held[:, list(chosen)].any(axis=1)
            bound = inside & ~np.delete(held, chosen, axis=1).any(axis=1)
            need, room = rows[bound].sum(), columns[list(chosen)].sum()
            if need > room or (need == room and (inside & ~bound).any()) or (need < room and not (inside & ~bound).any()):
                return False
    return bool(rows.sum() == columns.sum())


def balance(known: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Factors of rows and columns that give `known` these totals; None where there are none."""
    if not known.size or not can_balance(known, rows, columns):
        return None
    of_column = np.ones(len(columns))
    for _ in range(MAX_ROUNDS):
        of_row = rows / (known @ of_column)
        reached = of_column * (of_row @ known)
        if np.allclose(reached, columns, rtol=1e-12, atol=0):
            break
        of_column = columns / (of_row @ known)
    return of_row, of_column


def weighted_ages(members: DataFrame) -> DataFrame:
    """Known and estimated new members per join month and age bracket.

    members: rows of new_members. Members of a month or country without any known age count nowhere. If no
    factors fit, the estimates are NULL."""
    spark = members.sparkSession
    cells = members.groupBy(F.col("join_cal_month_start").alias("period_start"), "country", "age_bracket").agg(
        F.count(F.lit(1)).alias("members")
    )
    counted = cells.toPandas()  # months x reporting countries x age brackets
    known = counted[counted["age_bracket"] != C.UNKNOWN_AGE_BAND]
    months, countries = sorted(known["period_start"].unique()), sorted(known["country"].unique())
    counted = counted[counted["period_start"].isin(months) & counted["country"].isin(countries)]

    def by_month_and_country(rows) -> np.ndarray:
        table = rows.pivot_table(index="period_start", columns="country", values="members", aggfunc="sum")
        return table.reindex(index=months, columns=countries).fillna(0).to_numpy(np.float64)

    found = None
    if len(known):
        every = by_month_and_country(counted)
        found = balance(by_month_and_country(known), every.sum(axis=1), every.sum(axis=0))
    of_month, of_country = found or (np.full(len(months), np.nan), np.full(len(countries), np.nan))
    weights = [
        (month, country, float(a * b) if found else None)
        for month, a in zip(months, of_month, strict=True)
        for country, b in zip(countries, of_country, strict=True)
    ]
    factors = spark.createDataFrame(weights, "period_start date, country string, weight double")
    estimated = (
        counted_rows(spark, known)
        .join(F.broadcast(factors), ["period_start", "country"])
        .groupBy("period_start", "age_bracket")
        .agg(F.sum("members").alias("known_members"), F.sum(F.col("members") * F.col("weight")).alias("estimated_members"))
    )
    total = estimated.groupBy("period_start").agg(F.sum("estimated_members").alias("_month"))
    return estimated.join(F.broadcast(total), "period_start").select(
        "period_start",
        "age_bracket",
        "known_members",
        "estimated_members",
        (F.col("estimated_members") / F.col("_month")).alias("estimated_share"),
    )


def counted_rows(spark: SparkSession, known) -> DataFrame:
    schema = "period_start date, country string, age_bracket string, members bigint"
    return spark.createDataFrame([tuple(r) for r in known.itertuples(index=False)], schema)


def acquisition_age_weighted_job(
    spark: SparkSession,
    source_dir: str,
    start: dt.date = C.ACQUISITION_START,
    end: dt.date = C.ACQUISITION_END,
) -> DataFrame:
    """The age distribution of each month's new members, weighted to the totals of all new members."""
    return weighted_ages(M.new_members(read_table(spark, source_dir, "dim_customer"), start, end))
