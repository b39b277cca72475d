"""Approximate nearest neighbours by cosine, through shifted Hilbert curves.

Each ordering turns the vectors at random, keeps a few dimensions, shifts them and sorts all vectors along a
Hilbert curve. A query is compared with the stretch of WINDOW of all vectors around its own place, in
each ordering, and the nearest of all stretches count. The orderings are cut into blocks of bounded size, and
blocks are compared as matrices.

WINDOW is a share of the vectors, so recall does not fall as their number grows. It is set for vectors
without any structure. Vectors that share a cell of the curve, as those of a dense cluster do, stand in another
random order in each ordering, so that a query meets other parts of its cluster each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.hilbert import hilbert_keys
from llm.storage import stored, table

ORDERINGS = 8
WINDOW = 0.2
_DIMS, _BITS, _TIE_BITS = 8, 5, 12
_BLOCK_ROWS = 1 << 16
_BLOCK_QUERIES = 20_000


def _matrix(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, vectors): those of the right length, finite and not all zero, in double precision."""
    right = np.flatnonzero(np.asarray(column.value_lengths().fill_null(-1)) == dims)
    values = column.take(pa.array(right)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dims)
    good = np.isfinite(values).all(1) & (values != 0).any(1)
    return right[good], values[good]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _curves(dims: int, orderings: int, seed: int) -> list[tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(seed)
    kept = min(_DIMS, dims)
    turns = [np.linalg.qr(rng.normal(size=(dims, dims)))[0][:, :kept] for _ in range(orderings)]
    return [(turn * np.sqrt(dims) / 6, rng.uniform(0.3, 0.7, kept)) for turn in turns]


def _index(vectors: DataFrame, dims: int, orderings: int, seed: int) -> DataFrame:
    """(id, vector, keys): the place of every usable vector along each curve."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curves = _curves(dims, orderings, seed)
        for batch in batches:
            rows, values = _matrix(batch.column(1), dims)
            if not len(rows):
                continue
            unit, keys = _unit(values), np.empty((len(rows), orderings), np.int64)
            for i, (turn, shift) in enumerate(curves):
                cells = np.clip((unit @ turn + shift) * (1 << _BITS), 0, (1 << _BITS) - 1)
                keys[:, i] = hilbert_keys(cells, _BITS)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * orderings), pa.array(keys.ravel()))
            kept = batch.take(pa.array(rows))
            yield pa.record_batch([kept.column(0), kept.column(1), lists], ["id", "vector", "keys"])

    kinds = [vectors.schema[c].dataType.simpleString() for c in ("id", "vector")]
    placed = vectors.where("id is not null").mapInArrow(place, f"id {kinds[0]}, vector {kinds[1]}, keys array<long>")

    def told_apart(key: Column, ordering: Column) -> Column:
        """Equal keys differ by a hash of the id, another one in each ordering: a crowded cell spreads over blocks."""
        return key * (1 << _TIE_BITS) + F.pmod(F.xxhash64("id", ordering), F.lit(1 << _TIE_BITS))

    return placed.withColumn("keys", F.transform("keys", told_apart))


def _nearest_in_block(dims: int, count: int):
    def compare(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids = group["id"].combine_chunks()
        _, vectors = _matrix(group["vector"].combine_chunks(), dims)
        query, known = np.flatnonzero(asks), np.flatnonzero(~asks)
        unit, order = _unit(vectors), np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        number = np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]
        found = []
        for begin in range(0, len(query) if len(known) else 0, 256):
            some = query[begin : begin + 256]
            near = unit[some] @ unit[known].T
            near[number[some][:, None] == number[known]] = -np.inf
            least = -np.partition(-near, min(count, len(known)) - 1, axis=1)[:, min(count, len(known)) - 1]
            q, v = np.nonzero((near >= least[:, None] - 1e-9) & (near > -np.inf))
            q, v = some[q], known[v]
            dots = np.einsum("ij,ij->i", vectors[q], vectors[v])
            score = dots / (np.linalg.norm(vectors[q], axis=1) * np.linalg.norm(vectors[v], axis=1))
            best = np.lexsort((order[v], -score, q))
            q, v, score = q[best], v[best], score[best]
            rank = np.arange(len(q)) - np.searchsorted(q, q)
            found.append((q[rank < count], v[rank < count], score[rank < count]))
        q, v, score = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query": ids.take(pa.array(q)), "id": ids.take(pa.array(v)), "score": score})

    return compare


def nearest(
    vectors: DataFrame, queries: DataFrame, count: int = 5, key: str = "vec_id", vector: str = "embedding",
    orderings: int = ORDERINGS, window: float = WINDOW, seed: int = 11,
) -> DataFrame:
    """(query, rank, id, score): the nearest vectors found for each query but the row of the query itself.

    Equal scores are ranked by id. Vectors that are null, zero, of another length than most, or hold null or
    non-finite values take no part, nor do rows with a null id.
    """
    named = [df.select(F.col(key).alias("id"), F.col(vector).alias("vector")) for df in (vectors, queries)]
    sizes = named[0].where(F.size("vector") > 0).groupBy(F.size("vector").alias("dims")).count()
    common = sizes.orderBy(F.desc("count"), "dims").first()
    dims = common["dims"] if common else 1
    asked = stored(_index(named[1], dims, orderings, seed), "queries")
    # of equal vectors only the first few ids can be among the nearest
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    known = stored(_index(named[0], dims, orderings, seed).withColumn("copy", copy).where(F.col("copy") <= count + 1), "vectors")

    rows, asking = known.count(), asked.count()
    blocks = max(1, min(32, rows // 256), -(-rows // _BLOCK_ROWS))
    reach = min(int(np.ceil(blocks * window / 2)), blocks)
    parts = 1 + asking * (2 * reach + 1) // blocks // _BLOCK_QUERIES
    cuts = [i / blocks for i in range(1, blocks)]
    bounds = np.zeros((orderings, 0))
    if cuts and rows:
        found = known.agg(*[F.percentile_approx(F.col("keys")[i], cuts, 100 * blocks) for i in range(orderings)]).first()
        bounds = np.array(found, dtype=np.int64)
    shared = vectors.sparkSession.sparkContext.broadcast(bounds)

    def dealt(asks: bool):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(2).flatten().to_numpy().reshape(-1, orderings)
                for i in range(orderings):
                    block = np.searchsorted(shared.value[i], keys[:, i], "right")
                    row = np.arange(len(block))
                    if asks:
                        first = np.clip(block - reach, 0, max(blocks - 2 * reach - 1, 0))
                        width = min(2 * reach + 1, blocks)
                        block, row = (first[:, None] + np.arange(width)).ravel(), np.repeat(row, width)
                        part = keys[row, i] % parts
                    else:
                        block, row, part = np.repeat(block, parts), np.repeat(row, parts), np.tile(np.arange(parts), len(row))
                    kept = batch.take(pa.array(row))
                    size = len(row)
                    yield pa.record_batch(
                        [pa.array(np.full(size, i, np.int32)), pa.array(block, pa.int32()), pa.array(part, pa.int32()), pa.array(np.full(size, asks)), kept.column(0), kept.column(1)],
                        ["ordering", "block", "part", "asks", "id", "vector"],
                    )

        return deal

    kinds = [known.schema[c].dataType.simpleString() for c in ("id", "vector")]
    columns = f"ordering int, block int, part int, asks boolean, id {kinds[0]}, vector {kinds[1]}"
    both = known.mapInArrow(dealt(False), columns).unionAll(asked.mapInArrow(dealt(True), columns))
    near = both.groupBy("ordering", "block", "part").applyInArrow(_nearest_in_block(dims, count), f"query {kinds[0]}, id {kinds[0]}, score double")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    merged = near.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("rank", rank)
    return merged.where(F.col("rank") <= count).select("query", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth embedding."""
    vectors = table(spark, folder, "embeddings")
    found = nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
