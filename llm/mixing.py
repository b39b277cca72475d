"""Mix sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but never more than a maximum
number of passes over it; what that cuts off goes to the other sources by weight until all fit.
A source's target then becomes whole passes over all its documents and one partial pass: the
first documents of a seeded shuffle, the last of them in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.storage import stored, table, whole_rows

#: The shuffled order of a source is cut into 2^_PART_BITS parts to find where the partial pass ends.
_PART_BITS = 12
_PLACE_BITS = 62


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def shuffle_place(seed: int) -> Column:
    """Where a document stands in the seeded shuffle of its source: 0 to 2^62 - 1. It follows from id and text, so
    documents that share an id, or have none, stand apart; only exact copies stand together."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "text"), F.lit(1 << _PLACE_BITS))


def water_fill(sources: DataFrame, total: Column, max_passes: float) -> DataFrame:
    """Add `target` to sources (source, weight, source_size; one row each).

    In order of size per weight, a source is held at its cap if the level that the rest would
    reach lies above it. That is the fixed point of handing out the excess again and again.
    """
    cap = F.col("source_size") * max_passes
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = (
        sources.withColumn("cap", cap)
        .withColumn("need", F.col("cap") / F.col("weight"))
        .withColumn("level", (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("level", F.greatest("level", F.lit(0.0)))
    )
    # the first source that stays below its cap sets the level of all later ones; theirs, computed
    # as if it had been held at its cap, are lower
    shared = F.max(F.when(F.col("need") > F.col("level"), F.col("level"))).over(Window.partitionBy())
    return levels.withColumn("free", shared).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("free") * F.col("weight"), F.col("cap"))).alias("target")
    )


def plan_mix(sizes: DataFrame, weights: DataFrame, max_passes: float = 3.0) -> DataFrame:
    """How much to take of each source.

    sizes: key, source, size and place (shuffle_place) per document; weights: source, weight.
    Returns source, source_size, target, whole (passes over all documents), and where the partial
    pass ends: documents placed before `stop` belong to it, and of those placed at `stop` `rest`
    words. Sources without a weight get none of the mix.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = per_source.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
    weighted = weighted.select("s.source", "source_size", F.col("weight").cast("double").alias("weight"))
    total = F.sum("source_size").over(Window.partitionBy())
    filled = water_fill(weighted.withColumn("total", total), F.col("total"), max_passes)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = filled.withColumn("whole", F.floor(rate + 1e-12)).withColumn(
        "partial", F.greatest(F.round(F.col("target") - F.col("whole") * F.col("source_size")), F.lit(0.0)).cast("long")
    )
    # a partial pass that rounding makes a full one is a whole pass
    full = (F.col("partial") >= F.col("source_size")) & (F.col("source_size") > 0)
    plan = plan.withColumns({"whole": F.col("whole") + full.cast("int"), "partial": F.when(full, 0).otherwise(F.col("partial"))})

    part = F.shiftright("place", _PLACE_BITS - _PART_BITS)
    parts = sizes.groupBy("source", part.alias("part")).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("part")
    parts = parts.withColumn("until", F.sum("words").over(running))
    ends = _with(parts, plan.select("source", "partial")).where(
        (F.col("until") > F.col("partial")) & (F.col("until") - F.col("words") <= F.col("partial"))
    ).select("source", "part", "partial", (F.col("until") - F.col("words")).alias("done"))
    last = sizes.select("source", "place", "size", part.alias("part")).alias("d").join(
        ends.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.part") == F.col("e.part"))
    ).select("d.source", "place", "size", "partial", "done")
    places = last.groupBy("source", "place").agg(F.sum("size").alias("size"), F.first("partial").alias("partial"), F.first("done").alias("done"))
    until = F.col("done") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    cuts = places.withColumn("until", until).where(
        (F.col("until") > F.col("partial")) & (F.col("until") - F.col("size") <= F.col("partial"))
    ).groupBy("source").agg(F.min("place").alias("stop"), F.min(F.col("partial") - F.col("until") + F.col("size")).alias("rest"))
    return plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left").select(
        "p.source", "source_size", "target", "whole", F.coalesce("stop", F.lit(-1)).alias("stop"), F.coalesce("rest", F.lit(0)).alias("rest")
    )


def _with(left: DataFrame, right: DataFrame) -> DataFrame:
    """left joined to right on a source that may be null."""
    named = right.withColumnRenamed("source", "_source")
    return left.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def taken_words(size: str = "size") -> Column:
    """Words that the mix takes of a document, repeats counted, given its source's plan."""
    part = F.when(F.col("place") < F.col("stop"), F.col(size)).when(
        F.col("place") == F.col("stop"), F.least(F.col(size), F.col("rest"))
    )
    return (F.col("whole") * F.col(size) + F.coalesce(part, F.lit(0))).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Weigh the distinct sources, in order with null last, by the values of cycle in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    picked = F.element_at(F.array(*map(F.lit, cycle)), (turn % len(cycle) + 1).cast("int"))
    return sources.select("source").distinct().select("source", picked.alias("weight"))


def document_sizes(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", word_count("text").alias("size"), shuffle_place(seed).alias("place"))


def mix_documents(
    docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0), max_passes: float = 3.0, seed: int = 7
) -> DataFrame:
    """docs, each row as often as the mix takes it.

    Texts are never cut: the document that the partial pass ends in is taken whole. Documents without
    words come along with the whole passes and with the partial pass. A null source is a source; ids may be null or
    repeated.
    """
    sizes = stored(document_sizes(docs, seed), "mix-sizes")
    plan = stored(plan_mix(sizes, cycled_weights(sizes, cycle), max_passes), "mix-plan")
    rows = docs.select(
        whole_rows(docs).alias("row"), F.col("source"), shuffle_place(seed).alias("place")
    )
    extra = (F.col("place") < F.col("stop")) | ((F.col("place") == F.col("stop")) & (F.col("rest") > 0))
    times = (F.col("whole") + extra.cast("int")).cast("int")
    counted = _with(rows, plan).withColumn("times", times).where("times > 0")
    return counted.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("row.*")


def mix_plan_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of every document, with weights 5, 2 and 1 in turn and at most 3 passes."""
    sizes = stored(document_sizes(table(spark, folder, "documents"), seed=7), "mix-sizes")
    # stored, the plan is seen to be small and no document is shuffled to meet it
    plan = stored(plan_mix(sizes, cycled_weights(sizes, (5.0, 2.0, 1.0))), "mix-plan")
    return _with(sizes, plan).select("doc_id", "size", "source_size", "target", taken_words().alias("taken"))
