"""Find licence notices, headers and texts by the Dice coefficient over word bigrams.

Each line, sentence and paragraph and the text as a whole is a passage. A passage can only be close to a template
of similar size: with a Dice coefficient of at least t, the smaller of two bigram sets holds at least
t / (2 - t) of the larger one's number. Templates are therefore joined by size before any bigrams are compared. A longer licence inside
a file is found in windows of each long template's number of words, one from every line and sentence on. Only texts with one of the words
that no template can do without are searched. All of it is built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.license_texts import NOTICES, SIGNS, TEXTS
from llm.storage import stored, table

SIMILARITY = 0.85

#: Templates of more words are looked for in windows of their length.
LONG = 25
_START = "\u00b6"  # marks the first word of a sentence or line


def normalised_words(text: str) -> Column:
    """Lower-case words without punctuation."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]+", " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def word_bigrams(words: str) -> Column:
    """The distinct pairs of neighbouring words; a single word is paired with nothing."""
    following = F.concat(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))), F.array().cast("array<string>"))
    pairs = F.when(F.size(words) > 1, F.arrays_zip(F.slice(F.col(words), F.lit(1), F.size(words) - 1).alias("a"), following.alias("b")))
    return F.array_distinct(F.transform(pairs, lambda p: F.concat(p["a"], F.lit(" "), p["b"])))


def templates(spark: SparkSession, notices: Iterable[tuple[str, str]] = NOTICES + TEXTS) -> DataFrame:
    """(license, notice, pairs, words) of wordings to look for: by default those in license_texts."""
    rows = spark.createDataFrame(list(notices), "license string, notice string").withColumn("all", normalised_words("notice"))
    return rows.select("license", "notice", word_bigrams("all").alias("pairs"), F.size("all").alias("words"))


def _dice(pairs: str, wanted: str) -> Column:
    return 2.0 * F.size(F.array_intersect(pairs, wanted)) / (F.size(pairs) + F.size(wanted))


def _windows(docs: DataFrame, notices: DataFrame, similarity: float) -> DataFrame:
    """(id, license, passage, similarity) of long templates in docs (id, text); a passage is given by its words.

    The words from each line or sentence on, as many as a template has, are compared with it. Licences share much of their
    wording: of windows that overlap the closest counts, and of a licence's windows likewise."""
    long = notices.where(F.col("words") > LONG).select("license", F.col("pairs").alias("wanted"), F.col("words").alias("length"))
    least = similarity / (2 - similarity) * F.size("wanted") - 1e-9  # the pairs that a close text has at least
    # the templates' own lengths and word pairs, whatever the documents
    own = long.select("length", "wanted", least.alias("least")).collect()
    lengths, pairs = sorted({r["length"] for r in own}), sorted({pair for r in own for pair in r["wanted"]})
    marked = F.regexp_replace(F.concat(F.lit("\n"), F.translate(F.lower("text"), _START, " ")), r"\R+|(?<=[.:;!?])\s+", f" {_START}")
    plain = F.regexp_replace(marked, rf"[^\p{{L}}\p{{M}}\p{{N}}{_START}]+", " ")
    words = F.filter(F.split(F.regexp_replace(plain, f"[ {_START}]*{_START}[ {_START}]*", f" {_START}"), " "), lambda w: ~w.isin("", _START))
    found = docs.select("id", words.alias("marked"))
    found = found.select("id", "marked", F.transform("marked", lambda w: F.ltrim(w, F.lit(_START))).alias("all"))
    held = F.array_intersect(word_bigrams("all"), F.array(*map(F.lit, pairs)).cast("array<string>"))
    starts = F.filter(F.transform("marked", lambda w, i: F.when(w.startswith(_START), i)), lambda i: i.isNotNull())
    found = found.select("id", "all", starts.alias("starts"), held.alias("held"))
    # few texts hold enough of a long template's pairs; only these are cut into windows
    found = stored(found.where(F.size("held") >= min((r["least"] for r in own), default=0)), "words")
    found = found.select("*", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("length")).join(F.broadcast(long), "length")
    found = found.where(F.size(F.array_intersect("held", "wanted")) >= least).select("id", "license", "wanted", "length", "all", F.explode("starts").alias("start"))
    found = found.select("id", "license", "wanted", "start", "length", F.slice("all", F.col("start") + 1, F.col("length")).alias("window"))
    close = found.withColumn("pairs", word_bigrams("window")).withColumn("similarity", _dice("pairs", "wanted")).where(F.col("similarity") >= similarity - 1e-9)
    order = F.struct((-F.col("similarity")).alias("far"), "license", "start")
    nearest = close.groupBy("id", "license").agg(F.min_by(F.struct(order.alias("order"), "start", "length", "window"), order).alias("w"))
    # a text has one window per licence at most
    every = nearest.groupBy("id").agg(F.collect_list("w").alias("ws"))

    def overlapped(w: Column, by: Column) -> Column:
        return (by["order"] < w["order"]) & (by["start"] < w["start"] + w["length"]) & (w["start"] < by["start"] + by["length"])

    left = F.filter("ws", lambda w: ~F.exists("ws", lambda other: overlapped(w, other)))
    return every.select("id", F.explode(left).alias("w")).select(
        "id", "w.order.license", F.array_join("w.window", " ").alias("passage"), (-F.col("w.order.far")).alias("similarity")
    )


def find_licenses(
    docs: DataFrame, notices: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """id, license, passage and similarity of every passage close to a notice; the closest one counts.

    Equal passages of a row are reported once, and so is a long licence, with its closest passage. Of equally close licences the
    first by name is given. Null and empty texts hold none. notices: see templates; of own ones, more than a quarter of
    the word pairs must hold one of SIGNS.
    """
    signs = F.lower(text).rlike("|".join(SIGNS))
    rows = docs.where(signs).select(F.col(key).alias("id"), F.col(text).alias("text"))

    shrink = similarity / (2 - similarity)
    size = F.size("pairs")
    lowest, highest = F.ceil(size * shrink - 1e-9).cast("int"), F.floor(size / shrink + 1e-9).cast("int")
    brief = notices.where((size > 0) & (F.col("words") <= LONG))
    by_size = brief.select(
        "license", F.col("pairs").alias("wanted"), F.explode(F.sequence(F.greatest(lowest, F.lit(1)), highest)).alias("size")
    )
    longest = brief.agg(F.max(F.floor(size / shrink + 1e-9))).first()[0] or 0

    whole = F.col("text")
    parts = F.concat(*[F.split(whole, p) for p in (r"\R", r"\R|(?<=[.!?])\s+", r"\R\s*\R")], F.array(whole))
    passages = rows.select("id", F.explode(F.array_distinct(parts)).alias("passage"))
    worded = passages.withColumn("words", normalised_words("passage")).where(F.size("words") > 1)
    # repeated pairs count once, so only a passage with few enough distinct words can be small enough
    short = worded.where(F.size(F.array_distinct("words")) <= longest + 1)
    sized = short.withColumn("pairs", word_bigrams("words")).withColumn("size", size)
    # templates are few, however many documents there are
    likely = sized.join(F.broadcast(by_size), "size")
    scored = likely.select("id", "passage", "license", _dice("pairs", "wanted").alias("similarity"))
    best = F.min_by(F.struct("license", "similarity"), F.struct(-F.col("similarity"), "license"))
    close = scored.where(F.col("similarity") >= similarity - 1e-9).groupBy("id", "passage").agg(best.alias("best"))
    named = close.select("id", "best.license", "passage", "best.similarity")

    return named.unionAll(_windows(rows, notices, similarity))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices, headers and texts in every document."""
    found = find_licenses(table(spark, folder, "documents"), templates(spark))
    return found.withColumnRenamed("id", "doc_id")
