"""A Merkle manifest of a dataset, and the check of single rows against its root.

Every row is a leaf: the SHA-256 of its columns. Within each branch (a value of one column) the leaves stand in
key order, and every WIDTH consecutive nodes are hashed into their parent until one node is left. The last nodes
of the branches are joined into the dataset's root in the same way. Each level is one Spark job and one table, whose
rows name the place of their parent; no task sees more than WIDTH nodes at once.

To check rows, a recursive query climbs from every leaf to the root, all leaves at once: each step appends the
siblings it meets and hashes the row's claimed digest in among them. A claim holds if that ends in the root.
Leaves with one parent share a row of the climb, since they meet the same siblings above it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.storage import stored

#: So many consecutive nodes have one parent.
WIDTH = 8
#: The tree that joins the last nodes of the branches; the branches' own trees are numbered from 0.
TOP = -1
#: Every leaf meets the nodes near the root. From this level on, and in the top tree, each node has COPIES rows, and
#: a leaf meets one of them, so that no key of the climb's joins is hot.
_SPREAD_LEVEL, _COPIES = 4, 512

_CLIMB = """
WITH RECURSIVE climb (of_tree, of_place, tree, level, place, step, folded, siblings) AS (
    SELECT tree, family, up_tree, up_level, up_place, 0, folded, X'' FROM {leaves}
    UNION ALL
    SELECT c.of_tree, of_place, up_tree, up_level, up_place, step + 1,
           transform(folded, d -> unhex(sha2(concat(left(members, before), lower(hex(d)), substring(members, before + 65)), 256))),
           unhex(concat(left(members, before), substring(members, before + 65)))
    FROM (SELECT *, CAST(place % {width} AS INT) * 64 AS before, place DIV {width} AS family,
                 IF(tree = {top} OR level >= {spread_level}, CAST(of_place % {copies} AS INT), 0) AS met FROM climb) c
    JOIN {families} f ON f.tree = c.tree AND f.level = c.level AND f.family = c.family AND f.copy = c.met
)
SELECT of_tree AS tree, of_place AS family, max_by(folded, step) AS folded,
       transform(array_sort(collect_list(struct(step, siblings))), s -> s.siblings) AS siblings
FROM climb GROUP BY of_tree, of_place
"""


def record_digest(*columns: Column) -> Column:
    """SHA-256, in lowercase hex, of some columns: each `-` if null, else its UTF-8 byte count, `:` and its text."""
    parts = []
    for column in columns:
        value = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


@dataclass
class Manifest:
    """The levels of a manifest, as stored tables.

    leaves: (id, digest, claimed, tree, place, nodes) per row, nodes being the number of leaves of its tree.
    families: (tree, level, family, members, up_tree, up_level, up_place) per group of nodes with one parent: where
    they stand, their digests in order, and where their parent stands.
    tops: (tree, subroot) per branch. root: the dataset's digest; None if it has no rows.
    """

    leaves: DataFrame
    families: DataFrame
    tops: DataFrame
    root: str | None


def _in_place(rows: DataFrame) -> DataFrame:
    """rows (branch, id, digest, ...) with their `tree`, its number of `nodes` and their `place` in it.

    The rows are sorted over all partitions. Each partition holds a stretch of the order, so the counts by partition and
    branch, from which a row's place follows, are few more than the partitions and the branches.
    """
    order = ["branch", "id", "digest"]
    row = F.monotonically_increasing_id()  # the partition's number, then the row's in it, in 33 bits
    fixed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", row), "ordered")
    counts = fixed.groupBy("branch", F.shiftright("row", 33).alias("part")).agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    of_branch = Window.partitionBy("branch").orderBy("part")
    before = F.coalesce(F.sum("rows").over(of_branch.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select(
        F.col("branch").alias("of_branch"),
        "part",
        (before - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("branch")).alias("nodes"),
        (F.dense_rank().over(Window.orderBy("branch")) - 1).alias("tree"),
    )
    same = F.col("branch").eqNullSafe(F.col("of_branch")) & (F.shiftright("row", 33) == F.col("part"))
    placed = fixed.join(stored(starts, "starts"), same).withColumn("place", F.col("row") + F.col("shift"))
    return placed.drop("branch", "of_branch", "part", "row", "shift")


def _grown(nodes: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """(families, tops) of the trees over nodes (tree, place, nodes, digest)."""
    tops, levels, level = [nodes.where("nodes = 1")], [], 0
    left = nodes.agg(F.max("nodes")).first()[0] or 0
    while left > 1:
        family = nodes.where("nodes > 1").groupBy("tree", "nodes", F.floor(F.col("place") / WIDTH).alias("family"))
        members = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda m: m["digest"]), "")
        levels.append(stored(family.agg(members.alias("members")).withColumn("level", F.lit(level)), "level"))
        nodes = levels[-1].select(
            "tree", F.col("family").alias("place"), F.ceil(F.col("nodes") / WIDTH).alias("nodes"), F.sha2("members", 256).alias("digest")
        )
        tops.append(nodes.where("nodes = 1").select(*tops[0].columns))
        left, level = -(-left // WIDTH), level + 1
    families = reduce(DataFrame.unionAll, levels) if levels else None
    return families, stored(reduce(DataFrame.unionAll, tops).select("tree", F.col("digest").alias("subroot")), "tops")


def _parent(level: Column) -> list[Column]:
    """Where the parent of a family (tree, nodes, family) stands: one level up, or in the top tree if it is a branch's last node."""
    last = (F.col("nodes") <= WIDTH) & (F.col("tree") != TOP)
    return [
        F.when(last, TOP).otherwise(F.col("tree")).alias("up_tree"),
        F.when(last, 0).otherwise(level + 1).alias("up_level"),
        F.when(last, F.col("tree").cast("long")).otherwise(F.col("family")).alias("up_place"),
    ]


def build_manifest(rows: DataFrame, digest: Column, branch: str, key: str, claimed: Column | None = None) -> Manifest:
    """The manifest of rows whose leaf is `digest`, in one tree for each value of `branch`, in order of `key`.

    Null branches and null keys come first; rows that repeat a key stand in the order of their digests.
    claimed is the digest to check each row by; by default its own.
    """
    leaves = rows.select(F.col(branch).alias("branch"), F.col(key).alias("id"), digest.alias("digest"), (digest if claimed is None else claimed).alias("claimed"))
    leaves = stored(_in_place(stored(leaves, "leaves")), "leaves")
    families, tops = _grown(leaves.select("tree", "place", "nodes", "digest"))
    roots = tops.select(
        F.lit(TOP).alias("tree"),
        F.col("tree").cast("long").alias("place"),
        F.count("*").over(Window.partitionBy()).alias("nodes"),  # one row per branch
        F.col("subroot").alias("digest"),
    )
    joined, root = _grown(roots)
    both = [f.select("tree", "level", "family", "members", *_parent(F.col("level"))) for f in (families, joined) if f is not None]
    none = "tree int, level int, family long, members string, up_tree int, up_level int, up_place long"
    top = root.first()
    return Manifest(
        leaves,
        reduce(DataFrame.unionAll, both) if both else rows.sparkSession.createDataFrame([], none),
        tops,
        top["subroot"] if top else None,
    )


def verify(manifest: Manifest) -> DataFrame:
    """(id, leaf, subroot, root, proof, folded, verified) for every row of the manifest.

    proof holds the digests of all siblings from the leaf to the root; folded is the root that the claimed digest
    gives with them. A null claim is never verified.
    """
    spark = manifest.leaves.sparkSession
    hot = (F.col("tree") == TOP) | (F.col("level") >= _SPREAD_LEVEL)
    copies = F.explode(F.sequence(F.lit(0), F.when(hot, _COPIES - 1).otherwise(0)))
    above_leaves = manifest.families.where((F.col("tree") == TOP) | (F.col("level") > 0))

    near = manifest.leaves.groupBy("tree", "nodes", F.floor(F.col("place") / WIDTH).alias("family"))
    near = near.agg(F.array_sort(F.collect_list(F.struct("place", "digest", "claimed", "id"))).alias("leaves"))
    others = "array_join(transform(filter(leaves, (m, i) -> i {side} {at}), m -> m.digest), '')"
    before, after = others.format(side="<", at="k"), others.format(side=">", at="k")
    # the only leaf of a branch is its last node as it is
    first = F.expr(f"transform(leaves, (l, k) -> unhex(if(nodes = 1, l.claimed, sha2(concat({before}, l.claimed, {after}), 256))))")
    near = stored(near.select("tree", "family", "leaves", first.alias("folded"), *_parent(F.lit(0))), "near")

    views = {"leaves": near.drop("leaves"), "families": stored(above_leaves.withColumn("copy", copies), "families")}
    names = {name: f"{name}_{uuid.uuid4().hex}" for name in views}
    for name, view in views.items():
        view.createTempView(names[name])
    limit = "spark.sql.cteRecursionRowLimit"
    old = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # the climb has rows for every leaf and level
    try:
        climb = _CLIMB.format(top=TOP, width=WIDTH, spread_level=_SPREAD_LEVEL, copies=_COPIES, **names)
        climbed = stored(spark.sql(climb), "climbs")
    finally:
        spark.conf.set(limit, old)
        for name in names.values():
            spark.catalog.dropTempView(name)

    above = F.array_join(F.transform("siblings", lambda s: F.lower(F.hex(s))), "").alias("above")
    met = near.select("tree", "family", "leaves").join(climbed.select("tree", "family", F.col("folded"), above), ["tree", "family"])
    rows = met.join(manifest.tops, "tree").select("subroot", "above", "leaves", "folded", F.posexplode("leaves").alias("k", "leaf"))
    root, folded = F.lit(manifest.root).cast("string"), F.lower(F.hex(F.expr("folded[k]")))
    return rows.select(
        "leaf.id",
        F.col("leaf.digest").alias("leaf"),
        "subroot",
        root.alias("root"),
        F.concat(F.expr(before), F.expr(after), "above").alias("proof"),
        folded.alias("folded"),
        F.coalesce(folded == root, F.lit(False)).alias("verified"),
    )
