"""Stretches of text that repeat with a period, such as a phrase said over and over.

A run is a stretch of words in which words one period apart are the same, long enough, and not to be
extended on either side. Each text's suffixes are sorted, and its tree of LCP intervals (sets of places that
begin with the same words) is walked bottom-up. A maximal pair is two places of an interval that come from different
branches, so that the words they share end there, and from different classes by the word on their left, so that
these words begin there too. If the places lie close enough for the shared words to overlap by the repeats asked for, the pair spans a
run, and its distance is the period: nothing needs to be extended. Such places are neighbours in their interval: were a
third between them, the shared words would repeat with a smaller period. So an interval keeps one ordered list of
places with their classes, and the smaller list is always merged into the larger.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.tokens import mix, text_slices

MIN_WORDS, MIN_REPEATS = 6, 4
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_order(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, shared): the places in order of the words that follow them, and how many words each shares with the one before.

    Words are numbers. Ranks by 1, 2, 4, ... words are kept for the second result: 4 bytes a word for each doubling up to
    the longest repeated stretch.
    """
    n = len(words)
    rank = np.unique(words, return_inverse=True)[1]
    levels = [rank.astype(np.int32)]
    while rank.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[: -(1 << len(levels) - 1)] = rank[1 << len(levels) - 1 :] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
        levels.append(rank.astype(np.int32))
    places = np.empty(n, np.int64)
    places[rank] = np.arange(n)
    shared = np.zeros(n, np.int64)
    for size in range(len(levels) - 1, -1, -1):
        a, b = places[:-1] + shared[1:], places[1:] + shared[1:]
        inside = np.maximum(a, b) < n
        same = levels[size][np.where(inside, a, 0)] == levels[size][np.where(inside, b, 0)]
        shared[1:] += (inside & same).astype(np.int64) << size
    return places, shared


def _merge(small: list[int], large: list[int], shared: int, left: list[int], repeats: int, runs: list) -> list[int]:
    """The union of two ordered lists of places; new neighbours that span a run go to `runs`."""
    if len(small) > len(large):
        small, large = large, small
    reach = shared // (repeats - 1)
    for k, place in enumerate(small):
        at = bisect_left(large, place)
        if at:
            before = large[at - 1]
            # places of one list were neighbours before; their pair belongs to a deeper interval
            if place - before <= reach and left[before] != left[place] and not (k and small[k - 1] == before):
                runs.append((before, shared + place - before, place - before))
        if at < len(large):
            after = large[at]
            if after - place <= reach and left[after] != left[place] and not (k + 1 < len(small) and small[k + 1] < after):
                runs.append((place, shared + after - place, after - place))
        large.insert(at, place)
    return large


def find_runs(words: np.ndarray, left: np.ndarray, min_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs. left is the class of each place by the word before it."""
    least = min(max(min_words - p, (repeats - 1) * p) for p in range(1, min_words + 1))
    places, shared = suffix_order(words)
    near = np.flatnonzero((shared >= least) | (np.append(shared[1:], 0) >= least))
    classes, runs, open_ = left.tolist(), [], []
    ends = np.append(shared[1:], 0)[near]
    for place, length in zip(places[near].tolist(), np.where(ends >= least, ends, 0).tolist(), strict=True):
        found = [place]
        while open_ and open_[-1][0] > length:
            depth, others = open_.pop()
            found = _merge(found, others, depth, classes, repeats, runs)
        if length:
            if open_ and open_[-1][0] == length:
                open_[-1][1] = _merge(found, open_[-1][1], length, classes, repeats, runs)
            else:
                open_.append([length, found])
    return [run for run in runs if run[1] >= min_words]


def _recurring(words: np.ndarray, size: int) -> np.ndarray:
    """Places whose `size` words occur elsewhere too (or, very rarely, only seem to)."""
    padded = np.concatenate([words, -1 - np.arange(size)]).astype(np.uint64)
    sums = np.zeros(len(words), np.uint64)
    for step in range(size):
        sums = mix(sums + padded[step : step + len(words)])
    order = np.argsort(sums)
    same = sums[order[1:]] == sums[order[:-1]]
    return np.concatenate([order[1:][same], order[:-1][same]])


def _documents(column: pa.Array, min_words: int, repeats: int) -> Iterator[tuple[int, list[list[bytes]], list[list[tuple[int, int, int]]]]]:
    """(first row, words, runs) of the texts, slice by slice."""
    least = min(max(min_words - p, (repeats - 1) * p) for p in range(1, min_words + 1))
    for first, data, offsets in text_slices(column):
        raw = data.tobytes()
        docs = [raw[a:b].split() for a, b in pairwise(offsets.tolist())]  # bytes split at ASCII white space
        numbers: list[int] = []
        known = 0
        for words in docs:  # no number stands for words of two texts
            number = {word: known + k for k, word in enumerate(dict.fromkeys(words))}
            numbers.extend(map(number.__getitem__, words))
            known += len(number)
        words_of = np.array(numbers, np.int64)
        starts = np.concatenate([[0], np.cumsum([len(words) for words in docs])])
        found: list[list[tuple[int, int, int]]] = [[] for _ in docs]
        suspects = np.unique(np.searchsorted(starts, _recurring(words_of, least), "right") - 1)
        if len(suspects):
            at = np.concatenate([np.arange(starts[d], starts[d + 1]) for d in suspects])
            left = np.where(np.isin(at, starts), -1 - at, words_of[at - 1])  # a text's first place is a class of its own
            begins = np.concatenate([[0], np.cumsum(np.diff(starts)[suspects])])
            runs = find_runs(words_of[at], left, min_words, repeats)
            for (start, length, period), k in zip(runs, np.searchsorted(begins, [r[0] for r in runs], "right") - 1, strict=True):
                found[suspects[k]].append((start - int(begins[k]), length, period))
        yield first, docs, found


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that repeat a run's first period."""
    if runs:
        drop = np.zeros(len(words), bool)
        for start, length, period in runs:
            drop[start + period : start + length] = True
        words = [words[k] for k in np.flatnonzero(~drop)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """(id, words, runs, collapsed) for every row: the number of words, the runs (start, length, period) by start and then
    period, and the text with one space between words and each run cut down to its first period.

    Words are split at ASCII white space and counted from 0. A run has min_words words at least, and min_repeats times its
    smallest period, which is 3 times or more. Null and blank texts have no words and no runs.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be 3 or more")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts, runs in _documents(batch.column(1), min_words, min_repeats):
                flat = np.array([run for found in runs for run in sorted(found, key=lambda r: (r[0], r[2]))], np.int64).reshape(-1, 3)
                fields = pa.StructArray.from_arrays([pa.array(flat[:, k].copy()) for k in range(3)], fields=list(_RUN))
                sizes = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                columns = [
                    batch.column(0).slice(first, len(texts)),
                    pa.array([len(words) for words in texts], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(sizes), fields),
                    pa.array([_collapsed(w, r).decode() for w, r in zip(texts, runs, strict=True)], pa.string()),
                ]
                yield pa.record_batch(columns, ["id", "words", "runs", "collapsed"])

    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([rows.schema["id"], T.StructField("words", T.LongType()), T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed", T.StringType())])
    return rows.mapInArrow(find, schema)


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its number of runs, the longest one (ties: the first start, then the smallest period), and SHA-256 digests of the
    list of runs and of the collapsed text, to compare two versions of a corpus without keeping it."""
    longest = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs, key, text).withColumn("longest", F.get(longest, F.lit(0)))
    length, period = -F.col("longest.length"), F.col("longest.period")
    return found.select(
        F.col("id").alias(key),
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(length * 1000 / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
