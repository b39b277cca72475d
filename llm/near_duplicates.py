"""Near-duplicate documents by ProbMinHash, banding and verification.

A text is the weighted set of its shingles (runs of SHINGLE words, weighted by how often they occur).
Each shingle sends a Poisson process of arrivals, faster for a larger weight, to the components of the
signature; the first to arrive in a component wins it. Two texts agree in a component with a
probability equal to their probability Jaccard similarity. Generating arrivals stops once no later
one can win, so a long signature costs little more than a short one.

Texts with the same words are one node from the start. Texts that share a band of the signature are first
compared with the one of them that has the smallest id. Where that leaves several groups in a band, texts without a rare
shingle in common with another group, such as strangers that hold the same long passage, are done: any similar pair
has one. The others are compared with each other, block by block: matrix products bound the similarity of all
pairs at once, and only those that may reach it, and are not linked yet, are verified. Every link holds for the whole texts, and
documents joined by links form a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.components import components
from llm.storage import map_batches, stored, table, whole_rows
from llm.tokens import hashed_words, mix, windows

SHINGLE = 5
SIMILARITY = 0.8
#: At similarity 0.8 a pair shares none of 24 bands of 6 components once in 1,500 times.
BANDS, BAND_SIZE = 24, 6
#: Texts are compared in blocks of about so many rows and bytes, and so many of their shingles at once.
_BLOCK_ROWS, _BLOCK_BYTES, _BLOCK_SHINGLES = 500, 2 << 20, 4096
#: Shingles are ranked by how many of this many texts hold them, and at most so many are ranked. Both
#: change how many texts are compared, never which similar ones are found.
_RANKED_TEXTS, _RANKED = 5_000, 1 << 20
#: Signatures are drawn for so much text at once, which bounds the memory for arrivals.
_SKETCHED_BYTES = 1 << 18
_LOW_BITS = np.uint64((1 << 52) - 1)


def _weighted(shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, shingle, weight) of the distinct shingles of each document of a slice."""
    doc = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
    keys = np.sort(doc << np.uint64(52) | shingles & _LOW_BITS)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    weight = np.diff(np.concatenate([first, [len(keys)]]))
    return (keys[first] >> np.uint64(52)).astype(np.int64), keys[first] & _LOW_BITS, weight.astype(np.float64)


def signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, docs: int, size: int) -> np.ndarray:
    """ProbMinHash signatures (docs x size): the shingle that arrives first in each component."""
    arrival = np.full(docs * size, np.inf)
    winner = np.zeros(docs * size, np.uint64)
    time = np.zeros(len(doc))
    state = mix(shingle)
    drawn, block = 0, 1
    while len(doc):
        # the next `block` arrivals of every shingle that may still win a component
        step = np.arange(drawn + 1, drawn + block + 1, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
        draws = mix(state[:, None] + step)
        gaps = -np.log(((draws >> np.uint64(12)) + np.uint64(1)).astype(np.float64) * 2.0**-52)
        times = time[:, None] + np.cumsum(gaps, axis=1) / weight[:, None]
        cell = (doc[:, None] * size + (mix(draws) % np.uint64(size)).astype(np.int64)).ravel()
        flat = times.ravel()
        np.minimum.at(arrival, cell, flat)
        won = np.flatnonzero(flat == arrival[cell])
        winner[cell[won]] = state[won // block]
        time = times[:, -1]
        last = arrival.reshape(docs, size).max(1)
        open_ = time < last[doc]
        doc, state, weight, time = doc[open_], state[open_], weight[open_], time[open_]
        drawn, block = drawn + block, block * 2
    return winner.reshape(docs, size)


def sketches(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(id, same, bands) per document with words: a hash of its words in order, and its band values."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), slice_bytes=_SKETCHED_BYTES):
                runs, starts = windows(words, shingle)
                signed = signatures(*_weighted(runs, starts), words.docs, BANDS * BAND_SIZE)
                bands = np.zeros((words.docs, BANDS), np.uint64)
                for i in range(BAND_SIZE):
                    bands = mix(bands + signed[:, i::BAND_SIZE]) + np.uint64(i)
                place = np.arange(len(words.hashes)) - words.starts[:-1].repeat(words.counts)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes + mix(place.astype(np.uint64))))])
                same = mix(sums[words.starts[1:]] - sums[words.starts[:-1]]) ^ words.counts.astype(np.uint64)
                held = np.flatnonzero(words.counts)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(held) + 1, dtype=np.int32) * BANDS), pa.array(bands[held].ravel().view(np.int64))
                )
                ids = batch.column(0).take(pa.array(held + words.first))
                yield pa.record_batch([ids, pa.array(same[held].view(np.int64)), lists], ["id", "same", "bands"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id is not null")
    return map_batches(rows, sketch, f"id {rows.schema['id'].dataType.simpleString()}, same long, bands array<long>")


def _similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard similarity of two weighted sets, each (sorted members, weights)."""
    members = np.union1d(a[0], b[0])
    x, y = np.zeros(len(members)), np.zeros(len(members))
    x[np.searchsorted(members, a[0])], y[np.searchsorted(members, b[0])] = a[1], b[1]
    shared = (x > 0) & (y > 0)
    if not shared.any():
        return 0.0
    with np.errstate(divide="ignore"):
        ratio = x / y
    order = np.argsort(ratio)
    ratio, x, y, shared = ratio[order], x[order], y[order], shared[order]
    below = np.concatenate([[0.0], np.cumsum(y)])
    above = x.sum() - np.concatenate([[0.0], np.cumsum(x)])
    at = np.searchsorted(ratio, ratio[shared])
    return float((1 / (above[at] / x[shared] + below[at] / y[shared])).sum())


def similar_links(pairs: DataFrame, docs: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The pairs (a, b) of document ids whose whole texts reach the similarity."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for words in hashed_words(column):
                doc, member, weight = _weighted(*windows(words, shingle))
                cuts = np.searchsorted(doc, np.arange(words.docs + 1))
                for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                    yield member[start:end], weight[start:end]

        for batch in batches:
            alike = [_similarity(a, b) >= similarity - 1e-9 for a, b in zip(sets(batch.column(2)), sets(batch.column(3)), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    joined = pairs.join(docs.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    joined = joined.join(docs.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return map_batches(joined.select("a", "b", "text_a", "text_b"), verify, f"a {kind}, b {kind}")


def _common_shingles(rows: DataFrame, texts: DataFrame, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, number of texts) of those that more than one of some rows' texts holds, by shingle."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(0)):
                _, member, _ = _weighted(*windows(words, shingle))
                yield pa.record_batch([pa.array(member.view(np.int64))], ["shingle"])

    every = -(-rows.count() // _RANKED_TEXTS) or 1
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("id")  # about _RANKED_TEXTS at most
    some = map_batches(texts.join(F.broadcast(picked), "id").select("text"), distinct, "shingle long")
    held = some.groupBy("shingle").count().where("count > 1").orderBy(F.desc("count"), "shingle").limit(_RANKED).toArrow()
    shingles, texts_with = (held[c].to_numpy() for c in ("shingle", "count"))
    order = np.argsort(shingles)
    return shingles[order].astype(np.uint64), texts_with[order]


def _rarest_shingles(rows: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """(shingle, before, id, root): for each text its rarest shingles, one of which any similar text has too.

    before is the share of the text's weight in still rarer shingles.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_common_shingles(rows, texts, shingle))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, texts_with = shared.value
        for batch in batches:
            for words in hashed_words(batch.column(2)):
                doc, member, weight = _weighted(*windows(words, shingle))
                rank = np.zeros(len(member), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, member), len(common) - 1)
                    rank = np.where(common[at] == member, texts_with[at], 0)
                order = np.lexsort((member, rank, doc))
                doc, member, weight = doc[order], member[order], weight[order]
                sums = np.concatenate([[0.0], np.cumsum(weight)])
                starts = sums[np.searchsorted(doc, np.arange(words.docs + 1))]
                before = (sums[:-1] - starts[doc]) / np.diff(starts)[doc]
                kept = before <= 1 - similarity + 1e-9
                names = batch.select([0, 1]).take(pa.array(doc[kept] + words.first))
                yield pa.record_batch([pa.array(member[kept].view(np.int64)), pa.array(before[kept]), *names.columns], ["shingle", "before", "id", "root"])

    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(rows.join(texts, "id").select("id", "root", "text"), pick, f"shingle long, before double, id {kind}, root {kind}")


def texts_to_compare(rows: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """(id) of the rows (id, root) that may be similar to one with another root.

    Let u and v be the shares of two texts' weights that lie in shingles which only one of them has. Their similarity
    is at most (1 - u)(1 - v) / (1 - uv). Up to the rarest shingle that both have, each has only shingles that
    the other lacks, which bounds u and v from below.
    """
    rarest = stored(_rarest_shingles(rows, texts, shingle, similarity), "rarest")
    held = rarest.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("before").alias("v"))
    near = F.expr("(1 - before) * (1 - v)") >= (similarity - 1e-9) * F.expr("1 - before * v")
    return rarest.join(held.where("low <> high").select("shingle", "v"), "shingle").where(near).select("id").distinct()


def _bounds(doc: np.ndarray, member: np.ndarray, share: np.ndarray, docs: int) -> np.ndarray:
    """Upper bounds (docs x docs) of the similarity of weighted sets, given as shares of each document's weight."""
    names, column, held = np.unique(member, return_inverse=True, return_counts=True)
    shared = held[column] > 1
    order = np.cumsum(held > 1) - 1
    doc, column, share = doc[shared], order[column[shared]], share[shared]
    sort = np.argsort(column, kind="stable")
    doc, column, share = doc[sort], column[sort], share[sort]
    common = np.zeros((docs, docs), np.float32)  # the share of a row's weight that a column's document has too
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _BLOCK_SHINGLES):
        start, end = np.searchsorted(column, [first, first + _BLOCK_SHINGLES])
        weights = np.zeros((docs, _BLOCK_SHINGLES), np.float32)
        weights[doc[start:end], column[start:end] - first] = share[start:end]
        common += weights @ (weights > 0).astype(np.float32).T
    both = common * common.T
    return both / np.maximum(common + common.T - both, 1e-9)


def links_between_groups(rows: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Links (a, b) that join all similar rows (head, id, root, text) of one head whose roots differ.

    Rows already joined by other links get none of their own. A large head's rows are dealt into blocks, and every two
    blocks meet in a task of their own.
    """
    sized = rows.groupBy("head").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")
    )
    blocks = F.ceil(F.greatest(F.col("rows") / _BLOCK_ROWS, F.col("bytes") / _BLOCK_BYTES)).cast("int").alias("blocks")
    dealt = rows.join(sized.where("low <> high").select("head", blocks), "head").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    met = dealt.select("head", "id", "root", "text", "block", other)
    met = met.select("head", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "block", "id", "root", "text")

    def compare(found: pa.Table) -> pa.Table:
        sets, parts = [], []
        for words in hashed_words(found["text"].combine_chunks()):
            doc, member, weight = _weighted(*windows(words, shingle))
            cuts = np.searchsorted(doc, np.arange(words.docs + 1))
            sets += [(member[a:b], weight[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            total = np.bincount(doc, weight, words.docs)
            parts.append((doc + words.first, member, weight / total[doc]))
        bounds = _bounds(*(np.concatenate(c) for c in zip(*parts, strict=True)), len(sets))
        ids, roots, block = found["id"], found["root"].combine_chunks().dictionary_encode().indices.to_numpy(), found["block"].to_numpy()
        possible = np.triu(bounds >= similarity - 1e-4, 1) & (roots[:, None] != roots)
        if block.min() < block.max():  # rows of one block meet elsewhere
            possible &= block[:, None] != block
        a, b = np.nonzero(possible)
        likeliest = np.argsort(-bounds[a, b], kind="stable")
        group, links = roots.copy(), []
        for i, j in zip(a[likeliest].tolist(), b[likeliest].tolist(), strict=True):
            if group[i] != group[j] and _similarity(sets[i], sets[j]) >= similarity - 1e-9:
                links.append((i, j))
                group[group == group[j]] = group[i]
        ends = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": ids.take(pa.array(ends[:, 0].copy())), "b": ids.take(pa.array(ends[:, 1].copy()))})

    kind = rows.schema["id"].dataType.simpleString()
    return met.groupBy("head", "x", "y").applyInArrow(compare, f"a {kind}, b {kind}")


def _open_bands(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members, with their root, of bands that hold several groups."""
    split = members.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    bands = split.groupBy("band", "value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return split.join(bands.select("band", "value"), ["band", "value"], "left_semi")


def duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, similarity: float = SIMILARITY
) -> DataFrame:
    """(id, group) of every document that is in a group and not its smallest id; group is that id.

    Texts of fewer words than a shingle count as one shingle. Texts without words and rows with a null
    id are in no group; rows that repeat an id are one document.
    """
    sketched = stored(sketches(docs, key, text, shingle), "sketches")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    first = stored(sketched.groupBy("same").agg(F.min("id").alias("id"), F.min_by("bands", "id").alias("bands")), "distinct")
    copies = sketched.select("same", "id").join(first.select("same", F.col("id").alias("group")), "same").where("id <> group")

    banded = first.select("id", F.posexplode("bands").alias("band", "value"))
    heads = banded.groupBy("band", "value").agg(F.min("id").alias("head"), F.count("*").alias("rows")).where("rows > 1")
    members = stored(banded.join(heads, ["band", "value"]), "bands")
    to_head = members.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    links = stored(similar_links(to_head, texts, shingle, similarity), "links")
    roots = components(links)

    # any two members of a band that are still in different groups may be alike
    apart = stored(_open_bands(members, roots).select("head", "id", "root").distinct(), "apart")
    near = texts_to_compare(apart.select("id", "root").distinct(), texts, shingle, similarity)
    named = apart.join(near, "id").join(texts, "id").select("head", "id", "root", "text")
    more = links_between_groups(stored(named, "near"), shingle, similarity)

    all_links = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(more)
    all_links = all_links.unionAll(copies.select(F.col("id").alias("a"), F.col("group").alias("b")))
    return components(all_links).select(F.col("node").alias("id"), F.col("root").alias("group"))


def _grouped(docs: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    named = groups.select(F.col("id").alias("_id"), F.col("group").alias("_group"))
    return docs.join(named, docs[key] == named["_id"], "left")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """docs with one document, the one with the smallest id, of each group.

    A row is told by its id and text: rows that share an id but not their text are documents of their own, and so are rows with
    a null id, which come after all others. Of rows that repeat both one is kept.
    """
    rows = docs.select(whole_rows(docs).alias("row"), F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(key, text).alias("node"))
    groups = stored(duplicate_groups(rows.select("node", "text"), "node", "text"), "groups")
    grouped = groups.unionAll(groups.select(F.col("group").alias("id"), "group").distinct())
    named = rows.select(F.col("node").alias("_node"), "id").join(grouped.withColumnRenamed("id", "_node"), "_node")
    stays = named.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "_node")).alias("first"))
    dropped = grouped.join(stays.select("group", F.col("first._node").alias("kept")), "group").where("id <> kept")
    left = rows.join(dropped.select(F.col("id").alias("node")), "node", "left_anti")
    repeat = F.row_number().over(Window.partitionBy("node").orderBy("node"))
    return left.select("row", "node").withColumn("repeat", repeat).where("repeat = 1").select("row.*")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document (class_id: its smallest doc_id) and whether it is the one to keep."""
    docs = table(spark, folder, "documents")
    found = _grouped(docs.select("doc_id"), duplicate_groups(docs), "doc_id")
    return found.select("doc_id", F.coalesce("_group", "doc_id").alias("class_id"), F.col("_group").isNull().alias("kept"))
