"""Document quality by co-training two classifiers that see different sides of a document.

One sees which words the text holds, the other the page's metadata and layout: source, language, length, and
shares of letters, capitals and repeated words. Over some rounds each goes through all documents and labels those that it is
sure of for the other, which starts its next fit from how often these hold what it looks at. Both are then calibrated on
labelled documents kept aside, and their combined view scores all documents.

Toxicity is a target of its own: a few words make even a long text toxic, which would be lost among all its others. There the
text's view keeps to telling words and word beginnings, those that clearly more documents of one class hold than of the other.
Beginnings stand for all forms of a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.storage import stored, table
from llm.tokens import hashed_words, mix, text_slices

#: Labelled documents that the classifiers are fitted on, at most. All documents take part in the exchange.
LABELLED = 12_000
ROUNDS = 3
SURE = 0.95
#: How much the other view's labels count, and how many documents with average contents are added to each of their classes.
TRUST, SMOOTHING = 0.3, 20.0
#: A word, or its first bytes, is telling if its shares in the two classes are so many standard errors apart.
TELLING, BEGINNINGS = 6.0, (None, 3, 5)
_WORD_BINS = 1 << 16
_META_BINS = 1 << 10


@dataclass(frozen=True)
class Rows:
    """Sparse rows: those of `row` have a 1 / sqrt(number of entries), or 1 if not `spread`, in each column of `column`."""

    row: np.ndarray
    column: np.ndarray
    count: int
    spread: bool = True

    def scores(self, weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(self.row, weights[self.column], self.count)
        return sums * self.scale() + weights[-1]

    def only(self, columns: np.ndarray) -> Rows:
        """The rows without the columns for which `columns` is False. Each of those left counts in full."""
        held = columns[self.column]
        return Rows(self.row[held], self.column[held], self.count, False)

    def scale(self) -> np.ndarray:
        if not self.spread:
            return np.ones(self.count)
        return 1 / np.sqrt(np.maximum(np.bincount(self.row, minlength=self.count), 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(rows: Rows, prior: np.ndarray, good: np.ndarray, steps: int = 150) -> np.ndarray:
    """Logistic regression with the intercept last, by gradient steps sized per weight.

    Weights start from prior, and stay there for columns that no row has."""
    w = start = np.append(prior, 0.0)
    mean, square = np.zeros(len(w)), np.zeros(len(w))
    scale = rows.scale()
    for step in range(1, steps + 1):
        error = (_sigmoid(rows.scores(w)) - good) / len(good)
        gradient = np.append(np.bincount(rows.column, (error * scale)[rows.row], len(prior)), error.sum()) + 1e-7 * (w - start)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        w = w - 0.3 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return w


def _words(column: pa.Array, beginnings: tuple[int | None, ...] = (None,), only: np.ndarray | None = None) -> Rows:
    """The distinct words of each text, by hash; likewise their first bytes, for each number in beginnings.

    only: the columns to look for, if not all."""
    found = [np.zeros(0, np.int64)]
    for size in beginnings:
        for words in hashed_words(column, start_bytes=size):
            hashes = words.hashes if size is None else mix(words.hashes + np.uint64(size))
            column_of, doc = (hashes & np.uint64(_WORD_BINS - 1)).astype(np.int64), words.doc
            if only is not None:
                held = only[column_of]
                column_of, doc = column_of[held], doc[held]
            found.append(np.unique((doc + words.first) * _WORD_BINS + column_of))
    cells = np.concatenate(found) if len(beginnings) == 1 else np.unique(np.concatenate(found))
    return Rows(cells // _WORD_BINS, cells % _WORD_BINS, len(column))


def _page(text: pa.Array, *metadata: pa.Array) -> Rows:
    """Metadata values and layout measures, each measure cut into steps, by hash."""
    measures = np.zeros((len(text), 6), np.int64)
    for first, data, offsets in text_slices(text):
        size = np.diff(offsets)
        rows = slice(first, first + len(size))

        def share(kind: np.ndarray, of: np.ndarray = size, offsets: np.ndarray = offsets) -> np.ndarray:
            held = np.diff(np.concatenate([[0], np.cumsum(kind)])[offsets])
            return np.round(20 * held / np.maximum(of, 1)).astype(np.int64)

        letters = (data >= 97) & (data <= 122) | (data >= 65) & (data <= 90) | (data >= 128)
        measures[rows, 0] = np.round(2 * np.log2(size + 1))
        measures[rows, 1] = share(letters)
        measures[rows, 2] = share((data >= 65) & (data <= 90))
        measures[rows, 3] = share(~letters & (data > 32))
        measures[rows, 4] = share(data == 32)
    for words in hashed_words(text):
        keys = np.unique(words.doc.astype(np.uint64) << np.uint64(48) | words.hashes >> np.uint64(16))
        distinct = np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=words.docs)
        measures[words.first : words.first + words.docs, 5] = np.round(20 * distinct / np.maximum(words.counts, 1))
    values = [measures[:, i] for i in range(6)]
    for column in metadata:
        hashes = [words.hashes for words in hashed_words(column.cast(pa.string()).fill_null("null"))]
        starts = [words.counts for words in hashed_words(column.cast(pa.string()).fill_null("null"))]
        hashes, counts = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (hashes, starts))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes)])
        ends = np.cumsum(counts).astype(np.int64)
        values.append((sums[ends] - sums[ends - counts.astype(np.int64)]).view(np.int64))
    cells = np.stack([mix(v.astype(np.int64).view(np.uint64) * np.uint64(64) + np.uint64(i)) for i, v in enumerate(values)], 1)
    bins = (cells & np.uint64(_META_BINS - 1)).astype(np.int64)
    return Rows(np.repeat(np.arange(len(text)), bins.shape[1]), bins.ravel(), len(text))


@dataclass(frozen=True)
class QualityModel:
    words: np.ndarray
    page: np.ndarray
    combined: np.ndarray  # of the two views' scores, and an intercept
    telling: np.ndarray | None = None  # the words and beginnings that the text's view keeps to, if not all words

    def probability(self, words: Rows, page: Rows) -> np.ndarray:
        return _sigmoid(self.combined[0] * words.scores(self.words) + self.combined[1] * page.scores(self.page) + self.combined[2])


def _combine(scores: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Logistic calibration of both views' scores by Newton steps."""
    x, w = np.column_stack([scores, np.ones(len(good))]), np.array([0.5, 0.5, 0.0])
    for _ in range(25):
        p = _sigmoid(x @ w)
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(3)
        w = w - np.clip(np.linalg.solve(bend, x.T @ (p - good) + 1e-3 * w), -1, 1)
    return w


def _taken(rows: Rows, chosen: np.ndarray) -> Rows:
    place = np.full(rows.count, -1)
    place[chosen] = np.arange(len(chosen))
    held = place[rows.row] >= 0
    return Rows(place[rows.row[held]], rows.column[held], len(chosen), rows.spread)


def telling_words(words: Rows, good: np.ndarray) -> np.ndarray:
    """Which words have clearly different shares among the good and the other labelled rows."""
    sizes = [(good == kind).sum() for kind in (0, 1)]
    held = [np.bincount(words.column[good[words.row] == kind], minlength=_WORD_BINS) for kind in (0, 1)]
    share = (held[0] + held[1] + 1) / (sum(sizes) + 2)
    error = np.sqrt(share * (1 - share) * (1 / max(sizes[0], 1) + 1 / max(sizes[1], 1)))
    return np.abs(held[0] / max(sizes[0], 1) - held[1] / max(sizes[1], 1)) > TELLING * error


def _packed(rows: Rows) -> pa.Array:
    """Each row's columns as 16-bit numbers."""
    ends = 2 * np.cumsum(np.bincount(rows.row, minlength=rows.count))
    buffers = [np.append(0, ends).astype(np.int64), rows.column.astype(np.uint16)]
    return pa.Array.from_buffers(pa.large_binary(), rows.count, [None, *map(pa.py_buffer, buffers)]).cast(pa.binary())


def _unpacked(column: pa.Array | pa.ChunkedArray, spread: bool = True) -> Rows:
    sizes = pa.compute.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 2
    data = np.frombuffer(b"".join(column.to_pylist()), np.uint16)
    return Rows(np.repeat(np.arange(len(sizes)), sizes), data.astype(np.int64), len(sizes), spread)


class _Target:
    """What labelled rows tell of one target. Every fifth of them is kept aside for calibration."""

    def __init__(self, words: Rows, page: Rows, good: np.ndarray, telling: bool):
        aside = np.arange(len(good)) % 5 == 0
        self.good, self.aside = good[~aside], good[aside]
        self.constant = not len(self.good) or self.good.min() == self.good.max()
        self.telling = None
        if telling:
            kept = np.zeros(_WORD_BINS, bool) if self.constant else telling_words(_taken(words, np.flatnonzero(~aside)), self.good)
            self.telling, words = kept, words.only(kept)
        self.fitted = [_taken(rows, np.flatnonzero(~aside)) for rows in (words, page)]
        self.kept_aside = [_taken(rows, np.flatnonzero(aside)) for rows in (words, page)]

    def fit(self, priors: tuple[np.ndarray, np.ndarray]) -> QualityModel:
        if self.constant:
            share = (self.good.sum() + self.aside.sum() + 1) / (len(self.good) + len(self.aside) + 2)
            weights = np.zeros(_WORD_BINS + 1), np.zeros(_META_BINS + 1)
            return QualityModel(*weights, np.array([0, 0, np.log(share / (1 - share))]), self.telling)
        weights = [_fit(rows, prior, self.good) for rows, prior in zip(self.fitted, priors, strict=True)]
        scores = np.column_stack([rows.scores(w) for rows, w in zip(self.kept_aside, weights, strict=True)])
        return QualityModel(*weights, _combine(scores, self.aside), self.telling)


def _log_odds(held: np.ndarray) -> np.ndarray:
    """From how many sure documents, bad and good, have each column (and last, how many there are): the columns' weights."""
    sizes = held[:, -1:]
    if not sizes.all():
        return np.zeros(held.shape[1] - 1)
    average = (held[:, :-1].sum(0) + 1) / (sizes.sum() + 2)
    share = (held[:, :-1] + SMOOTHING * average) / (sizes + SMOOTHING)
    return TRUST * np.log(share[1] / share[0])


def _exchange(views: DataFrame, models: list[QualityModel]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each view's next starting weights, by target, from all documents of which the other view is sure."""
    shared = views.sparkSession.sparkContext.broadcast(models)
    widths = (_WORD_BINS + 1, _META_BINS + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[np.zeros((2, width), np.int64) for width in widths] for _ in shared.value]
        for batch in batches:
            page = _unpacked(batch.column(1))
            for model, column, sums in zip(shared.value, batch.columns[2:], held, strict=True):
                words = _unpacked(column, model.telling is None)
                by_words, by_page = _sigmoid(words.scores(model.words)), _sigmoid(page.scores(model.page))
                for rows, guess, total in ((words, by_page, sums[0]), (page, by_words, sums[1])):
                    for kind, sure in enumerate((guess < 1 - SURE, guess > SURE)):
                        total[kind, :-1] += np.bincount(rows.column[sure[rows.row]], minlength=total.shape[1] - 1)
                        total[kind, -1] += sure.sum()
        for target, sums in enumerate(held):
            for view, total in enumerate(sums):
                at = np.flatnonzero(total.any(0))
                same = [np.full(len(at), x, np.int32) for x in (target, view)]
                yield pa.record_batch([*map(pa.array, (*same, at.astype(np.int32), *total[:, at]))], ["target", "view", "at", "bad", "good"])

    counted = views.mapInArrow(count, "target int, view int, at int, bad long, good long")
    # at most one row per column of each view and target
    found = counted.groupBy("target", "view", "at").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    priors = []
    for target in range(len(models)):
        held = [np.zeros((2, width)) for width in widths]
        for view, total in enumerate(held):
            here = found[(found["target"] == target) & (found["view"] == view)]
            total[:, here["at"].to_numpy(int)] = here[["bad", "good"]].to_numpy(float).T
        priors.append(tuple(map(_log_odds, held)))
    return priors


def document_views(docs: DataFrame, telling: list[np.ndarray | None], metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """doc_id, what the page's view sees of each row, and what the text's view of each target does (see QualityModel.telling)."""

    def see(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, seen = None, [_packed(_page(*batch.columns[1:]))]
            for only in telling:
                if only is None:
                    every = every or _packed(_words(batch.column(1)))
                seen.append(every if only is None else _packed(_words(batch.column(1), BEGINNINGS, only)))
            yield pa.record_batch([batch.column(0), *seen], names)

    rows = docs.select("doc_id", "text", *metadata)
    names = ["doc_id", "page", *(f"text{i}" for i in range(len(telling)))]
    return rows.mapInArrow(see, T.StructType([rows.schema["doc_id"], *(T.StructField(name, T.BinaryType()) for name in names[1:])]))


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    telling: tuple[str, ...] = (),
    metadata: tuple[str, ...] = ("source", "lang"),
    rounds: int = ROUNDS,
) -> tuple[dict[str, QualityModel], DataFrame]:
    """A model for each target, and the views of all documents to score with them.

    labels: doc_id, and a column for each target: 1 if good, 0 if not, null if unknown. At most LABELLED of them are
    fitted on, picked by a hash of their id. telling: targets that judge texts by their telling words alone.
    """
    targets = [c for c in labels.columns if c != "doc_id"]
    known = labels.where(F.col("doc_id").isNotNull() & F.coalesce(*targets).isNotNull())
    some = known.orderBy(F.xxhash64("doc_id", F.lit(3))).limit(LABELLED)
    marks = some.select("doc_id", F.array(*(F.coalesce(F.col(c).cast("int"), F.lit(-1)) for c in targets)).alias("marks"))
    # some has at most LABELLED rows
    rows = docs.select("doc_id", "text", *metadata).join(F.broadcast(marks), "doc_id").select("marks", "text", *metadata)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(1)
            views = (_page(*batch.columns[1:]), _words(text), _words(text, BEGINNINGS) if telling else Rows(*np.zeros((2, 0), int), len(text)))
            yield pa.record_batch([batch.column(0), *map(_packed, views)], ["marks", "page", "words", "beginnings"])

    found = rows.mapInArrow(features, "marks array<int>, page binary, words binary, beginnings binary").toArrow()
    marks = np.array(found["marks"].to_pylist(), int).reshape(-1, len(targets))
    learners = []
    for i, name in enumerate(targets):
        own = found.filter(pa.array(marks[:, i] >= 0))
        words = _unpacked(own["beginnings" if name in telling else "words"])
        learners.append(_Target(words, _unpacked(own["page"]), marks[marks[:, i] >= 0, i], name in telling))

    views = stored(document_views(docs, [learner.telling for learner in learners], metadata), "quality-views")
    models = [learner.fit((np.zeros(_WORD_BINS), np.zeros(_META_BINS))) for learner in learners]
    for _ in range(rounds):
        models = [learner.fit(priors) for learner, priors in zip(learners, _exchange(views, models), strict=True)]
    return dict(zip(targets, models, strict=True)), views


def score_views(views: DataFrame, models: dict[str, QualityModel]) -> DataFrame:
    """doc_id and, under each model's name, the probability that a row is good, from document_views of the same models.

    Every row gets its scores, whether its id is null or repeated or not."""
    shared = views.sparkSession.sparkContext.broadcast(models)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            page = _unpacked(batch.column(1))
            pairs = zip(shared.value.values(), batch.columns[2:], strict=True)
            scores = [pa.array(model.probability(_unpacked(column, model.telling is None), page)) for model, column in pairs]
            yield pa.record_batch([batch.column(0), *scores], ["doc_id", *shared.value])

    fields = [T.StructField(name, T.DoubleType()) for name in models]
    return views.mapInArrow(score, T.StructType([views.schema["doc_id"], *fields]))


def score_quality(docs: DataFrame, models: dict[str, QualityModel], metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """doc_id and each model's probability for documents that need not be those learnt from. A null text counts as an empty one."""
    return score_views(document_views(docs, [model.telling for model in models.values()], metadata), models)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document and the chance that it isn't toxic, learnt from labels; those likely to be both stay."""
    good = F.when(F.col("toxic") == 1, 0).otherwise(F.col("quality")).alias("quality")
    labels = table(spark, folder, "labels").select("doc_id", good, (1 - F.col("toxic")).alias("clean"))
    models, views = co_train(table(spark, folder, "documents"), labels, telling=("clean",))
    return score_views(views, models).withColumn("keep", (F.col("quality") >= 0.5) & (F.col("clean") >= 0.5))
