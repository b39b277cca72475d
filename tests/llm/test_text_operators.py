"""Word hashes, language, contamination, licences and the n-gram model against plain Python."""

import collections
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from llm import contamination, language_id, license_texts, licenses, ngram_model
from llm.storage import BATCH_BYTES, map_batches
from llm.tokens import NON_SPACE, hashed_words, windows

ODD_TEXTS = [None, "", "--- !!", "Ab ab AB", "é ÀB x", "one", "a" * 100_000, "word " * 30_000, "😀😀 x\ty"]


def words_of(text, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("slice_bytes", [1, 50, 1 << 20])
def test_words_equal_regular_expression(slice_bytes):
    for table, pattern in ((None, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (NON_SPACE, r"[^\x20\x09-\x0D]+")):
        extra = {} if table is None else {"word_bytes": table}
        numbers, seen = {}, 0
        for words in hashed_words(pa.array(ODD_TEXTS), slice_bytes=slice_bytes, **extra):
            for d in range(words.docs):
                want = words_of(ODD_TEXTS[words.first + d], pattern)
                got = words.hashes[words.starts[d] : words.starts[d + 1]].tolist()
                assert len(got) == len(want)
                assert all(numbers.setdefault(w, h) == h for w, h in zip(want, got, strict=True))
                seen += 1
        assert seen == len(ODD_TEXTS) and len(set(numbers.values())) == len(numbers)


def test_windows_cover_every_run():
    (words,) = hashed_words(pa.array(["a b c d", "a b", "", "b c d"]))
    runs, starts = windows(words, 3)
    assert starts.tolist() == [0, 2, 3, 3, 4]
    assert runs[1] == runs[3] and len(set(runs.tolist())) == 3


def test_language_held_out_accuracy(spark):
    syllables = {"xx": "ba do ki lu".split(), "yy": "sch ein ung mit".split(), "zz": "ção ñe ío que".split()}
    rng = np.random.default_rng(5)

    def text(lang):
        return " ".join("".join(rng.choice(syllables[lang], 3)) for _ in range(12))

    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(df.where("doc_id % 4 > 0"))
    held = language_id.identify(df.where("doc_id % 4 = 0"), model).select("row.*", "lang_pred", "score").collect()
    assert len(held) == 30 and all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in held)


def test_language_of_odd_texts(spark):
    df = spark.createDataFrame([(t, "en", "x") for t in ODD_TEXTS], "text string, lang string, lang_pred string")
    found = language_id.identify(df, language_id.train(df)).collect()
    und = [r.row.text for r in found if r.lang_pred == "und"]
    assert sorted(map(str, und)) == ["", "--- !!", "None"]
    empty = language_id.train(df.limit(0))
    assert {(r.lang_pred, r.score) for r in language_id.identify(df, empty).collect()} == {("und", 0.0)}
    assert language_id.keep_identified(df).columns == df.columns


DOCS = [
    (1, "Start one two three four five six seven eight nine ten eleven end"),
    (2, "one two three four five, six; seven EIGHT nine ten one two three four five six seven eight nine ten"),
    (3, "short one"), (4, None), (5, ""), (6, "one two three four five six seven eight nine"), (6, "x short item x"),
    (7, "two one three four five six seven eight nine ten"), (8, "ten eleven two three " * 40),
]
ITEMS = [(10, "one two three four five six seven eight nine ten eleven"), (9, "short item"), (2, None), (None, "short item"), (3, "--")]


def test_contamination_equals_brute_force(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    want = []
    for key, text in DOCS:
        words, hit, found = words_of(text), set(), set()
        for item, phrase in ITEMS:
            run = words_of(phrase)
            for i in range(max(len(run) - 9, min(len(run), 1))):
                part = run[i : i + 10]
                for at in range(len(words) - len(part) + 1):
                    if words[at : at + len(part)] == part:
                        hit |= set(range(at, at + len(part)))
                        found |= {str(item)} - {"None"}
        want.append((key, len(words), len(hit), sorted(found)))
    got = [tuple(r) for r in contamination.contamination(docs, items).collect()]
    assert sorted(got) == sorted(want)
    clashing = docs.selectExpr("doc_id", "text", "1 as id", "2 as row")
    kept = contamination.drop_contaminated(clashing, items)
    assert kept.columns == clashing.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7, 8]


def test_proximity_matches(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    found = contamination.find_phrases(contamination.build_index(docs), items, slack=1).collect()
    assert {(r.place, r.exact) for r in found if not r.exact} == {(7, False)}
    assert contamination.find_phrases(contamination.build_index(docs.limit(0)), items).count() == 0
    assert contamination.find_phrases(contamination.build_index(docs), items.limit(0)).count() == 0


def test_licences(spark):
    texts = [
        "Some text.\nReleased under the MIT License.\nMore text.", "licensed under the APACHE license -- version 2.0",
        "Licensed under CC BY-NC 4.0.", "The licence of this bird is long and it flies far away.", None, "",
        "License", "Released under the MIT License.\nReleased under the MIT License.", "word " * 50_000,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_licenses(docs, licenses.templates(spark)).collect()
    assert {(r.id, r.license) for r in found} == {(0, "MIT"), (1, "Apache-2.0"), (2, "CC-BY-NC-4.0"), (7, "MIT")}

    def pairs(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(words, words[1:]))

    for r in found:
        best = max(2 * len(pairs(r.passage) & pairs(n)) / (len(pairs(r.passage)) + len(pairs(n))) for _, n in licenses.NOTICES)
        assert r.similarity == pytest.approx(best)
    assert licenses.find_licenses(docs.limit(0), licenses.templates(spark)).count() == 0


def test_licence_texts_inside_files(spark):
    texts = dict(license_texts.TEXTS)
    header = "\n".join(f" * {line}" for line in texts["GPL-3.0-or-later"].split("\n"))
    docs = [  # made-up files
        f"A project.\nCopyright (c) 2020 Somebody\n\n{texts['MIT']}\n\n" + "int main() { return 0; }\n" * 30,
        f"/*\n * tool.c\n *\n{header}\n */\nint x;" + " y z" * 200,
        "Hello there. Licensed under the MIT License. See LICENSE for details.",
        texts["BSD-3-Clause"].replace("the copyright holder nor", "Example Ltd. nor"),
        "x\n" + texts["BSD-2-Clause"] + "\nmore code " * 9 + texts["ISC"],
        "This software is a permission to dance, provided without a licence." * 3,
    ]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"), licenses.templates(spark)).collect()
    want = [(0, "MIT"), (1, "GPL-3.0-or-later"), (2, "MIT"), (3, "BSD-3-Clause"), (4, "BSD-2-Clause"), (4, "ISC")]
    assert sorted((r.id, r.license) for r in found) == want and all(r.similarity > 0.95 for r in found)


def test_no_wording_is_close_to_a_text_without_signs():
    for _, text in licenses.NOTICES + licenses.TEXTS:
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = set(zip(words, words[1:]))
        free = [p for p in pairs if not any(sign in word for sign in license_texts.SIGNS for word in p)]
        assert 2 * len(free) / (len(pairs) + len(free)) < licenses.SIMILARITY


def test_ngram_model_equals_plain_kneser_ney(spark):
    rng = np.random.default_rng(2)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [" ".join(vocabulary[i] for i in np.minimum(rng.geometric(0.12, 25), 40) - 1) for _ in range(60)] + [None, "", "w1  W1\nnew"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = ngram_model.train(df.where("doc_id % 3 > 0"))

    tokens = [[*words_of(t, r"[^\x20\x09-\x0D]+"), "</s>"] for t in texts]
    training = [t for i, t in enumerate(tokens) if i % 3]
    count = collections.Counter(w for t in training for w in t)
    pairs = collections.Counter(p for t in training for p in zip(["</s>", *t], t))
    before = collections.Counter(w for _, w in pairs)

    def discounts(counts):
        n = collections.Counter(counts)
        if not all(n[i] for i in (1, 2, 3, 4)):
            return [0, 0.5, 1, 1.5]
        y = n[1] / (n[1] + 2 * n[2])
        return [0, *(min(max(i - (i + 1) * y * n[i + 1] / n[i], 0), i) for i in (1, 2, 3))]

    high, low = discounts(pairs.values()), discounts(before.values())

    def probability(v, w):
        spared = sum(low[min(n, 3)] for n in before.values())
        lower = (before[w] - low[min(before[w], 3)] + spared / (len(count) + 1)) / len(pairs)
        if v not in count:
            return lower
        freed = sum(high[min(n, 3)] for (a, _), n in pairs.items() if a == v)
        return (pairs[v, w] - high[min(pairs[v, w], 3)] + freed * lower) / count[v]

    assert sum(probability("w3", w) for w in [*count, "unknown"]) == pytest.approx(1)
    total = sum(count.values())
    for r in ngram_model.score_texts(df, model).collect():
        t = tokens[r.id]
        assert (r.n_tokens, r.n_known) == (len(t), sum(w in count for w in t))
        assert r.score == pytest.approx(sum(math.log10(probability(v, w)) for v, w in zip(["</s>", *t], t)))
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t))
    nothing = ngram_model.score_texts(df, ngram_model.train(df.limit(0))).collect()
    assert len(nothing) == len(texts) and all(r.n_known == 0 for r in nothing)


def test_long_texts_reach_python_in_batches_of_bounded_size(spark):
    # made-up texts of 100 kB: 20 MB in one partition
    texts = spark.range(0, 200, 1, 1).select(F.repeat(F.lit("word "), 20_000).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["rows", "bytes"])

    found = map_batches(texts, sizes, "rows long, bytes long").collect()
    assert sum(r["rows"] for r in found) == 200
    assert max(r["bytes"] for r in found) <= BATCH_BYTES + 200_000
