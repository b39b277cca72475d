"""Connected components of a graph held as a table of edges.

Alternating star operations: every node links its larger neighbours to the smallest one it knows, then
its smaller neighbours likewise, until each component is a star around its smallest node. Links are
only ever grouped with combining minima or joined, so a node with very many links is split like
any skewed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = both.where(F.col("b") > F.col("a")).join(least, "a")
    return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """edges: a > b."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    linked = edges.join(least, "a")
    moved = linked.where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionAll(least.select("a", F.col("low").alias("b"))).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node of the component of every node that is not that smallest one.

    edges has two columns of one comparable type. Nodes linked only to themselves, and links with a
    null end, are left out.
    """
    first, second = edges.columns
    current = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
    current = stored(current.where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col("a") != F.col("b"))).distinct(), "links")
    while True:
        current = stored(_small_star(_large_star(current)), "links")
        # in a forest of stars no root has a link to a smaller node
        if current.join(current.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() and not _shared(current):
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _shared(edges: DataFrame) -> bool:
    """Whether some node still hangs on two roots."""
    return not edges.groupBy("a").count().where("count > 1").isEmpty()
