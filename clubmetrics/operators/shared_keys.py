"""Joins of sale lines on a key that very many of them share, such as the card of a store.

A join brings all lines of a key together. Where one customer has a tenth of all lines, a single task would sort that tenth,
however many tasks there are. Lines of such keys, and those without a key, are dealt into parts instead; the few records that
they look up are copied into every part, so each line still meets each of its records once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session

PART = "key_part"
#: Columns of a sale line that tell its part.
DEALT_BY = ("sale_transaction", "dim_product_key", "dim_date_key")


@dataclass(frozen=True)
class SharedKeys:
    values: tuple[int, ...]
    parts: int


def shared_keys(lines: DataFrame, key: str, count: int) -> SharedKeys | None:
    """The values of key that fill a good part of a task's lines each; None where there are none.

    count: the number of lines. There are at most a few values per million lines."""
    if count <= session.LINES_PER_TASK:
        return None
    found = lines.groupBy(key).count().where(F.col("count") > session.LINES_PER_TASK // 4).collect()
    if not found:
        return None
    # small parts, so that tasks which get one more than others stay near the average
    parts = -(-max(r["count"] for r in found) * 8 // session.LINES_PER_TASK)
    return SharedKeys(tuple(sorted(r[key] for r in found if r[key] is not None)), parts)


def dealt_out(
    lines: DataFrame, records: DataFrame, key: str, shared: SharedKeys | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """lines, records and the columns to join them on, which replace key in any equi-join of the two.

    Tables that already have their parts keep them."""
    if shared is None:
        return lines, records, [key]
    is_shared = F.col(key).isin(*shared.values)
    if PART not in lines.columns:
        part = F.pmod(F.xxhash64(*DEALT_BY), F.lit(shared.parts)).cast("int")
        lines = lines.withColumn(PART, F.when(F.col(key).isNull() | is_shared, part).otherwise(0))
    if PART not in records.columns:
        copies = F.when(is_shared, F.sequence(F.lit(0), F.lit(shared.parts - 1))).otherwise(F.array(F.lit(0)))
        records = records.withColumn(PART, F.explode(copies))
    return lines, records, [key, PART]
