"""Benchmark passages in training text, found through a distributed positional inverted index.

The index is a table of segments. Each covers about a megabyte of consecutive documents and holds,
per distinct word, the sorted places where it stands. A phrase is looked up in every segment from
its rarest word there: the word's places, less its offset in the phrase, are possible beginnings, and
the lists of the other words, rarest first, strike out those that do not fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from llm.storage import map_batches, stored, table, whole_rows
from llm.tokens import Words, hashed_words

PHRASE_WORDS = 10
#: Test phrases are searched in blocks of this many, about 10 MB each, to bound what is broadcast.
BLOCK_PHRASES = 100_000


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the index of all texts; a row per segment.

    `ids` and `words` list the segment's documents, also those without text, and their word counts.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        for batch in batches:
            for words in hashed_words(batch.column(1)):
                places = np.argsort(words.hashes, kind="stable").astype(np.int32)
                ordered = words.hashes[places]
                first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(ordered)])
                rows = batch.column(0).slice(words.first, words.docs)
                lists = [0, words.docs]
                yield pa.record_batch(
                    [
                        pa.array([segment]),
                        pa.ListArray.from_arrays(pa.array(lists, pa.int32()), rows),
                        pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(words.counts, pa.int32())),
                        pa.array([ordered[first].tobytes()]),
                        pa.array([first.astype(np.int32).tobytes()]),
                        pa.array([places.tobytes()]),
                    ],
                    ["segment", "ids", "words", "terms", "firsts", "places"],
                )
                segment += 1

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    columns = f"segment long, ids array<{kind}>, words array<int>, terms binary, firsts binary, places binary"
    return stored(map_batches(rows, index, columns), "index")


@dataclass
class Phrases:
    """terms[i, :length[i]] are the words of phrase i, which comes from item items[i]."""

    items: np.ndarray
    terms: np.ndarray
    length: np.ndarray


def _phrases(words: Words, first_item: int, size: int) -> Phrases:
    """Every run of `size` words of each item; an item with fewer, but not none, is one phrase."""
    runs = np.where(words.counts >= size, words.counts - size + 1, np.minimum(words.counts, 1))
    items = np.repeat(np.arange(words.docs), runs)
    begin = words.starts[items] + np.arange(len(items)) - np.repeat(np.cumsum(runs) - runs, runs)
    length = np.minimum(words.counts[items], size)
    at = np.minimum(begin[:, None] + np.arange(size), max(len(words.hashes) - 1, 0))
    return Phrases(items + first_item, words.hashes[at] if len(items) else np.zeros((0, size), np.uint64), length)


def phrase_blocks(items: DataFrame, key: str, text: str, size: int) -> Iterator[tuple[list, Phrases]]:
    """(item keys, phrases) in blocks; only one block is on the driver at a time."""
    keys: list = []
    parts: list[Phrases] = []
    texts: list[str | None] = []

    def hashed() -> None:
        for words in hashed_words(pa.array(texts, pa.large_string())):
            parts.append(_phrases(words, len(keys) - len(texts) + words.first, size))
        texts.clear()

    def block() -> tuple[list, Phrases]:
        return keys, Phrases(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("items", "terms", "length")))

    for row in items.select(F.col(key).alias("key"), F.col(text).alias("text")).toLocalIterator():
        keys.append(row["key"])
        texts.append(row["text"])
        if len(texts) == 1000:
            hashed()
            if sum(len(p.items) for p in parts) >= BLOCK_PHRASES:
                yield block()
                keys, parts = [], []
    hashed()
    if parts:
        yield block()


def _matches(phrases: Phrases, starts: np.ndarray, terms: np.ndarray, firsts: np.ndarray, places: np.ndarray, slack: int):
    """(phrase, beginning, exact) of every occurrence in a segment."""
    size = phrases.terms.shape[1]
    firsts = np.append(firsts, len(places)).astype(np.int64)
    term = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    used = np.arange(size) < phrases.length[:, None]
    there = terms[term] == phrases.terms
    phrase = np.flatnonzero((there | ~used).all(1))
    count = np.where(used, firsts[term + 1] - firsts[term], np.iinfo(np.int64).max)
    rarest = np.argsort(count[phrase], axis=1, kind="stable")

    lists = term[phrase, rarest[:, 0]]
    many = firsts[lists + 1] - firsts[lists]
    at = np.repeat(firsts[lists] - np.cumsum(many) + many, many) + np.arange(many.sum())
    # the rarest word, too, may stand away from its place
    shift = np.tile(np.arange(-slack, slack + 1), len(at))
    posting = np.repeat(np.arange(len(at)), 2 * slack + 1)
    row = np.repeat(np.arange(len(phrase)), many)[posting]
    begin = places[at][posting].astype(np.int64) - rarest[row, 0] + shift
    doc = np.searchsorted(starts, places[at][posting], "right") - 1
    length = phrases.length[phrase]
    fits = (begin >= starts[doc]) & (begin + length[row] <= starts[doc + 1])
    row, begin, doc, posting, exact = row[fits], begin[fits], doc[fits], posting[fits], shift[fits] == 0

    # every posting as one sorted number: word, then place
    postings = np.repeat(np.arange(len(terms), dtype=np.int64) << 32, np.diff(firsts)) | places
    for step in range(1, size):
        more = step < length[row]
        word = rarest[row, step]
        wanted = (term[phrase[row], word].astype(np.int64) << 32) + begin + word
        low = np.maximum(wanted - slack, (wanted >> 32 << 32) + starts[doc])
        found = postings[np.minimum(np.searchsorted(postings, low), len(postings) - 1)]
        high = np.minimum(wanted + slack, (wanted >> 32 << 32) + starts[doc + 1] - 1)
        keep = ~more | ((found >= low) & (found <= high))
        if slack:
            same = postings[np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)] == wanted
            exact &= ~more | same
        row, begin, doc, posting, exact = row[keep], begin[keep], doc[keep], posting[keep], exact[keep]
    found_exactly = np.zeros(len(at), bool)
    found_exactly[posting[exact]] = True
    keep = exact | ~found_exactly[posting]
    return phrase[row[keep]], begin[keep], doc[keep], exact[keep]


def find_phrases(
    index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", size: int = PHRASE_WORDS, slack: int = 0
) -> DataFrame:
    """Where runs of `size` words of the items stand in the indexed documents.

    Returns segment, place (of the document in the segment), item, begin, end (words, end exclusive;
    overlapping runs of an item are one span) and exact. With slack, each word may stand up to so
    many places away from where the phrase has it; such proximity matches have exact = false.
    """
    spark = index.sparkSession
    kind = items.schema[key].dataType.simpleString()
    columns = f"segment long, place int, item {kind}, begin int, end int, exact boolean"

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, phrases = shared.value
            for batch in batches:
                for segment, words, terms, firsts, places in zip(*(batch.column(i) for i in range(5)), strict=True):
                    starts = np.concatenate([[0], np.cumsum(words.values.to_numpy())])
                    arrays = [np.frombuffer(x.as_py(), t) for x, t in ((terms, np.uint64), (firsts, np.int32), (places, np.int32))]
                    if not len(arrays[0]) or not len(phrases.items):
                        continue
                    phrase, begin, doc, exact = _matches(phrases, starts, *arrays, slack)
                    item, end = phrases.items[phrase], begin + phrases.length[phrase]
                    order = np.lexsort((begin, ~exact, item, doc))
                    item, begin, end, doc, exact = (x[order] for x in (item, begin, end, doc, exact))
                    new = np.ones(len(item), bool)
                    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (exact[1:] != exact[:-1]) | (begin[1:] > end[:-1])
                    first = np.flatnonzero(new)
                    last = np.append(first[1:], len(new)) - 1 if len(first) else first
                    yield pa.record_batch(
                        [
                            pa.array([segment.as_py()] * len(first), pa.int64()),
                            pa.array(doc[first], pa.int32()),
                            pa.array([keys[i] for i in item[first]], batch_kind),
                            pa.array(begin[first] - starts[doc[first]], pa.int32()),
                            pa.array(end[last] - starts[doc[first]], pa.int32()),
                            pa.array(exact[first]),
                        ],
                        ["segment", "place", "item", "begin", "end", "exact"],
                    )

        return run

    from pyspark.sql.pandas.types import to_arrow_type

    batch_kind = to_arrow_type(items.schema[key].dataType)
    found = spark.createDataFrame([], columns)
    lists = index.select("segment", "words", "terms", "firsts", "places")
    for block in phrase_blocks(items, key, text, size):
        found = found.unionAll(map_batches(lists, search(spark.sparkContext.broadcast(block)), columns))
    return found


def contamination(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """id, n_words, n_hit (words inside a found phrase) and the sorted items found, per row of docs.

    Rows that repeat an id are judged one by one. Items with a null key are found, but not listed.
    """
    index = build_index(docs, doc_key)
    spans = stored(find_phrases(index, items, item_key), "spans")
    before = Window.partitionBy("segment", "place").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest(F.col("begin"), F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = spans.withColumn("hit", F.greatest(F.col("end") - covered, F.lit(0))).groupBy("segment", "place").agg(
        F.sum("hit").alias("n_hit"), F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items")
    )
    listed = index.select("segment", F.posexplode(F.arrays_zip("ids", "words")).alias("place", "doc"))
    return listed.join(hits, ["segment", "place"], "left").select(
        F.col("doc.ids").alias("id"),
        F.col("doc.words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id") -> DataFrame:
    """docs without those that hold a phrase of the items."""
    identity = F.xxhash64(doc_key, "text")
    marked = contamination(docs.select(identity.alias("id"), "text"), items, "id", item_key).where("n_hit > 0")
    rows = docs.select(whole_rows(docs).alias("row"), identity.alias("id"))
    return rows.join(marked.select("id").distinct(), "id", "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark phrases in every document: word counts, and the items as a digest of their sorted ids."""
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
