"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of every n-gram per language are summed by Spark over all labelled texts. The resulting
matrix of log probabilities (languages x BINS values, whatever the number of texts) is broadcast,
and each batch of texts is scored with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from llm.storage import map_batches, table
from llm.tokens import mix, text_slices

BINS = 1 << 15
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
_LOWERED_ROWS = 500
#: N-grams take some hundred bytes of memory per byte of text; so much text is looked at together.
_NGRAM_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray  # BINS + 1 rows (the last, all zero, stands for "no n-gram")


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _ngram_bins(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, character offsets, letters per text, bins by order and character).

    Case is ignored and anything but a letter counts as a space. N-grams that start or end in two
    spaces or reach into the next text get the bin BINS.
    """
    lowered = ((row, pc.utf8_lower(column.slice(row, _LOWERED_ROWS))) for row in range(0, len(column), _LOWERED_ROWS))
    for first, data, offsets in ((row + first, *texts) for row, part in lowered for first, *texts in text_slices(part, _NGRAM_BYTES)):
        chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        ends = begins[offsets]
        letter = _letters()[chars]
        codes = np.where(letter, chars, np.uint32(32)).astype(np.uint64)
        per_text = np.diff(np.concatenate([[0], np.cumsum(letter)])[ends])
        left = np.repeat(ends[1:], np.diff(ends)) - np.arange(len(chars))
        bins = np.full((len(ORDERS), len(chars)), BINS, np.int32)
        for row, order in enumerate(ORDERS):
            n = len(chars) - order + 1
            if n <= 0:
                continue
            key = np.full(n, np.uint64(order))
            useful = np.zeros(n, bool)
            for i in range(order):
                key = key * np.uint64(0x110003) + codes[i : i + n]
                useful |= letter[i : i + n]
            found = (mix(key) & np.uint64(BINS - 1)).astype(np.int32)
            bins[row, :n] = np.where(useful & (left[:n] >= order), found, BINS)
        yield first, ends, per_text, bins


def train(texts: DataFrame, text: str = "text", lang: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Fit on every row of texts that has a text and a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for first, ends, _, bins in _ngram_bins(batch.column(0)):
                here = langs[first : first + len(ends) - 1]
                for name in set(here):
                    mine = np.repeat(here == name, np.diff(ends))
                    got = np.bincount(bins[:, mine].ravel(), minlength=BINS + 1)[:BINS]
                    totals[name] = totals.get(name, 0) + got
                    docs[name] = docs.get(name, 0) + int((here == name).sum())
        for name, counts in totals.items():
            held = np.flatnonzero(counts)
            yield pa.record_batch(
                [pa.array([name] * (len(held) + 1)), pa.array([-1, *held], pa.int32()), pa.array([docs[name], *counts[held]], pa.int64())],
                ["lang", "bin", "n"],
            )

    labelled = texts.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counts = map_batches(labelled, count, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    rows = counts.toPandas()
    languages = sorted(rows["lang"].unique())
    matrix, docs = np.zeros((BINS, len(languages))), np.zeros(len(languages))
    column = rows["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(int)
    is_gram = rows["bin"].to_numpy() >= 0
    matrix[rows["bin"].to_numpy()[is_gram], column[is_gram]] = rows["n"].to_numpy()[is_gram]
    docs[column[~is_gram]] = rows["n"].to_numpy()[~is_gram]
    probs = (matrix + smoothing) / (matrix.sum(0) + smoothing * BINS)
    log_probs = np.vstack([np.log(probs), np.zeros(len(languages))]).astype(np.float32)
    return LanguageModel(languages, np.log(docs / max(docs.sum(), 1)), log_probs)


def identify(
    texts: DataFrame, model: LanguageModel, text: str = "text", carried: Sequence[str] | None = None
) -> DataFrame:
    """The carried columns (default: all) of texts as a struct `row`, with `lang_pred` and `score`.

    The score is the posterior probability of the language.

    A null text, one without letters, and any text under a model that saw no language, are
    "und" with score 0.
    """
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(model)
    names = [*model.languages, UNDETERMINED]
    carried = carried or texts.columns
    inside = text in carried

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            best = np.full(batch.num_rows, len(m.languages))
            sure = np.zeros(batch.num_rows)
            texts_ = batch.column(0).field(text) if inside else batch.column(1)
            for first, ends, letters, bins in _ngram_bins(texts_) if m.languages else ():
                logs = np.tile(m.log_priors, (len(ends) - 1, 1))
                held = np.flatnonzero(np.diff(ends))
                for i in range(len(m.languages)):
                    values = m.log_probs[:, i][bins].sum(0, dtype=np.float64)
                    if len(held):
                        logs[held, i] += np.add.reduceat(values, ends[held])
                top = logs.max(1)
                known = letters > 0
                rows = slice(first, first + len(top))
                best[rows] = np.where(known, logs.argmax(1), len(m.languages))
                sure[rows] = np.where(known, 1 / np.exp(logs - top[:, None]).sum(1), 0.0)
            yield pa.record_batch(
                [batch.column(0), pa.array([names[i] for i in best], pa.string()), pa.array(sure)],
                ["row", "lang_pred", "score"],
            )

    rows = texts.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), *([] if inside else [text]))
    schema = T.StructType([rows.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return map_batches(rows, score, schema)


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """docs without those whose language can't be told, or not with at least that probability.

    The languages are learned from the documents that name theirs. Where none does, all documents with a letter stay.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, model)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select("row.*")


def held_out(key: Column, folds: int = 5) -> Column:
    """Whether a row belongs to the fold that training leaves out."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds)) == 0, F.lit(False))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out fold."""
    docs = table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs, model, carried=["doc_id"])
    return found.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
