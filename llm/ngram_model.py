"""Word bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and bigrams of all training texts. The counts are kept as sorted arrays in files of
the shared folder, which workers map into memory to look up what a text needs, so no worker loads the
whole model. The folder must be one that executors can open as a path, such as a mounted file system.

Words are numbered in the order of their hashes. A bigram is one 64-bit number (first word, second word),
and bigrams are dealt out by an estimate of their place among all bigrams, which also splits those of a
very frequent first word.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import new_folder, stored, table
from llm.tokens import NON_SPACE, Words, hashed_words

_END = np.uint64(0x5BD1E9955BD1E995)
_LOW = np.uint64(0xFFFFFFFF)
_SHIFT = np.uint64(32)
#: Text counted at once; repeats within it are shuffled as one.
_COUNTED_BYTES = 2 << 20
#: Tokens of training text behind each part of the model, which bounds what one task merges.
PART_TOKENS = 2_000_000
#: A part of the model, the number of its rows, and how many of their counts are 1, 2, 3 and 4.
_PART = "part int, name string, first binary, rows long, total long, ones long, twos long, threes long, fours long"
_AROUND = f"{_PART}, block int, field int, keys binary, counts binary"
_FIELDS = ("before", "one", "two", "more")


def _local(folder: str) -> str:
    where = urlparse(folder)
    if where.scheme not in ("", "file"):
        raise ValueError(f"executors can't map files of {folder}; name a mounted folder in spark.checkpoint.dir")
    os.makedirs(where.path, exist_ok=True)
    return where.path


@lru_cache(64)
def _mapped(name: str) -> np.ndarray:
    return np.load(name, mmap_mode="r")


def _write(folder: str, kind: str, part: int, **arrays: np.ndarray) -> str:
    """Each attempt of a task writes files of its own; the rows it returns name the ones that count."""
    name = f"{folder}/{kind}-{part}-{uuid4().hex}"
    for field, values in arrays.items():
        np.save(f"{name}-{field}.npy", values)
    return name


@dataclass(frozen=True)
class SortedParts:
    """Sorted numbers over several files; part i begins with number firsts[i] at position starts[i]."""

    names: list[str]
    firsts: np.ndarray
    starts: np.ndarray

    def find(self, wanted: np.ndarray, field: str | None = None) -> np.ndarray:
        """For sorted numbers, their position (or their value of a field); -1 (or 0) where missing."""
        out = np.full(len(wanted), -1 if field is None else 0, np.int64)
        cuts = np.append(np.searchsorted(wanted, self.firsts), len(wanted))
        for i, name in enumerate(self.names):
            here = wanted[cuts[i] : cuts[i + 1]]
            if not len(here):
                continue
            keys = _mapped(f"{name}-keys.npy")
            at = np.minimum(np.searchsorted(keys, here), len(keys) - 1)
            got = at + self.starts[i] if field is None else _mapped(f"{name}-{field}.npy")[at].astype(np.int64)
            out[cuts[i] : cuts[i + 1]] = np.where(keys[at] == here, got, out[cuts[i] : cuts[i + 1]])
        return out

    def take(self, positions: np.ndarray, field: str) -> np.ndarray:
        """Values of a field at sorted positions."""
        out = np.zeros(len(positions), np.int64)
        cuts = np.append(np.searchsorted(positions, self.starts), len(positions))
        for i, name in enumerate(self.names):
            if cuts[i] < cuts[i + 1]:
                out[cuts[i] : cuts[i + 1]] = _mapped(f"{name}-{field}.npy")[positions[cuts[i] : cuts[i + 1]] - self.starts[i]]
        return out


@dataclass(frozen=True)
class NgramModel:
    words: SortedParts  # of every word, by hash: count, and until (the tokens of its part up to it)
    places: SortedParts  # by word number: distinct words before it, and those after it once, twice, more often
    bigrams: SortedParts  # count of every bigram
    tokens: int
    vocabulary: int
    kinds: int  # distinct bigrams
    discounts: np.ndarray  # of counts 0, 1, 2 and more: of a bigram
    lower_discounts: np.ndarray  # of the distinct words before a word
    few_places: tuple[int, int]  # words that one word, and that two words, can come before


def _parts(rows: list) -> SortedParts:
    rows = sorted((r for r in rows if r["rows"]), key=lambda r: r["part"])
    firsts = np.array([np.frombuffer(r["first"], np.uint64)[0] for r in rows], np.uint64)
    return SortedParts([r["name"] for r in rows], firsts, np.cumsum([0, *(r["rows"] for r in rows)])[:-1])


def _discounts(rows: list) -> np.ndarray:
    """Modified Kneser-Ney discounts from the numbers of counts that are 1, 2, 3 and 4.

    Where too little text leaves one of these numbers at 0, half of each count is taken instead.
    """
    n = [sum(r[f] for r in rows) for f in ("ones", "twos", "threes", "fours")]
    if not all(n):
        return np.array([0.0, 0.5, 1.0, 1.5])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0.0, *(i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3))], 0.0, [0.0, 1.0, 2.0, 3.0])


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, starts) of each text's words followed by one end."""
    ends = words.starts[1:]
    return np.insert(words.hashes, ends, _END), words.starts + np.arange(words.docs + 1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _planes(values: np.ndarray) -> bytes:
    """The lowest bytes of all values, then the next ones: sorted and small numbers compress well so."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unplanes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def _dealt(part: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and counts as one row for each part; part is in order, too."""
    first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[: len(part)])
    cuts = [slice(a, b) for a, b in zip(first, np.append(first[1:], len(part)), strict=True)]
    deltas = [_planes(np.diff(keys[c], prepend=np.uint64(0))) for c in cuts]
    return pa.record_batch(
        [pa.array(part[first], pa.int32()), pa.array(deltas, pa.binary()), pa.array([_planes(counts[c].astype(np.uint32)) for c in cuts], pa.binary())],
        ["part", "keys", "counts"],
    )


def _merged(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = [np.cumsum(_unplanes(x.as_py(), np.uint64), dtype=np.uint64) for x in group["keys"]]
    return _summed(np.concatenate(keys), np.concatenate([_unplanes(x.as_py(), np.uint32) for x in group["counts"]]).astype(np.int64))


def _row(part: int, name: str, keys: np.ndarray, counts: np.ndarray) -> dict:
    few = np.bincount(np.minimum(counts, 5), minlength=6)
    return {
        "part": part, "name": name, "first": keys[:1].tobytes(), "rows": len(keys),
        "ones": int(few[1]), "twos": int(few[2]), "threes": int(few[3]), "fours": int(few[4]),
    }


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _count(texts: DataFrame, deal: Callable[[Words], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(0), NON_SPACE, _COUNTED_BYTES):
                yield _dealt(*deal(words))

    return texts.mapInArrow(run, "part int, keys binary, counts binary")


def _count_words(texts: DataFrame, folder: str, parts: int) -> list:
    """Write the counted words in parts of equal ranges of their hashes; a row for each part."""

    def by_hash(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes, _ = _tokens(words)
        hashes, counts = _summed(hashes, np.ones(len(hashes), np.int64))
        return (hashes >> _SHIFT).astype(np.int64) * parts >> 32, hashes, counts

    def merge(group: pa.Table) -> pa.Table:
        keys, counts = _merged(group)
        part = group["part"][0].as_py()
        name = _write(folder, "words", part, keys=keys, counts=counts, until=np.cumsum(counts))
        return pa.Table.from_pylist([_row(part, name, keys, counts) | {"total": int(counts.sum())}], _arrow(_PART))

    return stored(_count(texts, by_hash).groupBy("part").applyInArrow(merge, _PART), "ngram-words").collect()


def _count_bigrams(texts: DataFrame, folder: str, words: SortedParts, sums: np.ndarray, block: int) -> DataFrame:
    """Write the counted bigrams in parts of about equal numbers of tokens.

    Returns a row for each part, and for blocks of words what the part tells of the words around them.
    sums: tokens in the parts of words, added up.
    """
    tokens = int(sums[-1])
    parts = 1 + tokens // PART_TOKENS

    def by_share(texts_: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        number, _, before = _numbers(words, *_tokens(texts_))
        keys, counts = _summed((before << 32 | number).astype(np.uint64), np.ones(len(number), np.int64))
        first, second = (keys >> _SHIFT).astype(np.int64), (keys & _LOW).astype(np.int64)
        each, at = np.unique(np.concatenate([first, second]), return_inverse=True)
        own = words.take(each, "counts")
        begin = words.take(each, "until") - own + sums[np.searchsorted(words.starts, each, "right") - 1]
        a, b = np.split(at, 2)
        share = (begin[a] + own[a] * (begin[b] / tokens)) / tokens
        return np.minimum((share * parts).astype(np.int64), parts - 1), keys, counts

    def merge(group: pa.Table) -> pa.Table:
        keys, counts = _merged(group)
        part = group["part"][0].as_py()
        rows = [_row(part, _write(folder, "bigrams", part, keys=keys, counts=counts), keys, counts)]
        first = keys >> _SHIFT
        for field, ids in enumerate((np.sort(keys & _LOW), first[counts == 1], first[counts == 2], first[counts > 2])):
            ids, n = _summed(ids, np.ones(len(ids), np.int64))
            lists = _dealt((ids // np.uint64(block)).astype(np.int64), ids, n)
            rows += [{"block": r["part"], "field": field, "keys": r["keys"], "counts": r["counts"]} for r in lists.to_pylist()]
        return pa.Table.from_pylist(rows, _arrow(_AROUND))

    return stored(_count(texts, by_share).groupBy("part").applyInArrow(merge, _AROUND), "ngram-bigrams")


def _count_places(around: DataFrame, folder: str, vocabulary: int, block: int) -> list:
    def merge(group: pa.Table) -> pa.Table:
        part = group["block"][0].as_py()
        fields = np.zeros((len(_FIELDS), min(block, vocabulary - part * block)), np.int64)
        for field, ids, counts in zip(group["field"], group["keys"], group["counts"], strict=True):
            ids = np.cumsum(_unplanes(ids.as_py(), np.uint64), dtype=np.uint64).astype(np.int64)
            fields[field.as_py(), ids - part * block] += _unplanes(counts.as_py(), np.uint32)
        name = _write(folder, "places", part, **dict(zip(_FIELDS, fields, strict=True)))
        row = _row(part, name, np.array([part * block], np.uint64), fields[0]) | {"rows": fields.shape[1]}
        return pa.Table.from_pylist([row], _arrow(_PART))

    return stored(around.groupBy("block").applyInArrow(merge, _PART), "ngram-places").collect()


def train(texts: DataFrame, text: str = "text") -> NgramModel:
    """Count every text; a null one is an empty one, whose only token is its end."""
    folder = _local(new_folder(texts.sparkSession, "ngrams"))
    texts = texts.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    word_parts = 1 + size // (8 * PART_TOKENS)
    rows = _count_words(texts, folder, word_parts)
    words, vocabulary = _parts(rows), sum(r["rows"] for r in rows)
    sums = np.cumsum([0, *(r["total"] for r in sorted(rows, key=lambda r: r["part"]))])
    if not vocabulary:
        none = _parts([])
        return NgramModel(none, none, none, 0, 0, 0, _discounts([]), _discounts([]), (0, 0))

    block = -(-vocabulary // word_parts)
    found = _count_bigrams(texts, folder, words, sums, block)
    bigrams = found.where("field is null").select(*(c.split()[0] for c in _PART.split(", "))).collect()
    places = _count_places(found.where("field is not null").select("block", "field", "keys", "counts"), folder, vocabulary, block)
    kinds = sum(r["rows"] for r in bigrams)
    return NgramModel(
        words, _parts(places), _parts(bigrams), int(sums[-1]), vocabulary, kinds, _discounts(bigrams), _discounts(places),
        (sum(r["ones"] for r in places), sum(r["twos"] for r in places)),
    )


def _numbers(words: SortedParts, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(number, count, number of the word before) of each token; -1 and 0 for words not in training.

    Before the first word of a text stands the end of another.
    """
    each, at = np.unique(hashes, return_inverse=True)
    number, count = words.find(each)[at], words.find(each, "counts")[at]
    before = np.roll(number, 1)
    before[starts[:-1]] = number[starts[1:] - 1]
    return number, count, before


def log_probabilities(m: NgramModel, number: np.ndarray, before: np.ndarray) -> np.ndarray:
    """log10 of the probability of each word (by number, -1 if unknown) after the one before it."""
    each, at = np.unique(np.concatenate([number, before]), return_inverse=True)
    known = each >= 0
    fields = np.zeros((len(_FIELDS) + 1, len(each)))
    for i, field in enumerate(_FIELDS):
        fields[i, known] = m.places.take(each[known], field)
    fields[-1, known] = m.words.take(each[known], "counts")
    preceding = fields[0, at[: len(number)]].astype(np.int64)
    once, twice, more, total = fields[1:, at[len(number) :]]

    few = m.lower_discounts
    ones, twos = m.few_places
    spared = few[1] * ones + few[2] * twos + few[3] * (m.vocabulary - ones - twos)
    lower = (preceding - few[np.minimum(preceding, 3)] + spared / (m.vocabulary + 1)) / m.kinds

    both = (number >= 0) & (before >= 0)
    pairs, where = np.unique((before[both] << 32 | number[both]).astype(np.uint64), return_inverse=True)
    seen = np.zeros(len(number), np.int64)
    seen[both] = m.bigrams.find(pairs, "counts")[where]
    _, one, two, three = m.discounts
    freed = one * once + two * twice + three * more
    total = np.where(total > 0, total, 1.0)
    higher = (seen - m.discounts[np.minimum(seen, 3)] + freed * lower) / total
    return np.log10(np.where(before >= 0, higher, lower))


def score_texts(texts: DataFrame, model: NgramModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text: id, n_tokens, n_known (in training), base_score and score.

    score is the model's log10 probability of the text; base_score that of a unigram model with one added to
    each count. A text's perplexity is 10 ^ (-score / n_tokens). Under a model of no text the score of a
    token is that of one unknown word.
    """
    rows = texts.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch.column(1), NON_SPACE):
                hashes, starts = _tokens(words)
                number, count, before = _numbers(model.words, hashes, starts)
                base = np.log10((count + 1) / (model.tokens + model.vocabulary + 1))
                logs = log_probabilities(model, number, before) if model.tokens else base
                sums = [np.add.reduceat(x, starts[:-1]) for x in ((count > 0).astype(np.int64), base, logs)]
                ids = batch.column(0).slice(words.first, words.docs)
                yield pa.record_batch([ids, pa.array(np.diff(starts)), *map(pa.array, sums)], ["id", "n_tokens", "n_known", "base_score", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, n_tokens long, n_known long, base_score double, score double")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, by a model of the documents outside the held-out seventh."""
    docs = table(spark, folder, "documents")
    model = train(docs.where(~_held_out("doc_id")))
    scored = score_texts(docs, model)
    return scored.select(
        F.col("id").alias("doc_id"), _held_out("id").alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def _held_out(key: str) -> Column:
    fold = F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(7))
    return F.coalesce(fold == 2, F.lit(False))
