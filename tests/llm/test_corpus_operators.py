"""Near-duplicates, mixing, sharding, urls, neighbours, quality and the whole pipeline."""

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from llm import mixing, near_duplicates, neighbours, quality, sharding, url_rules
from llm.components import components
from llm.hilbert import hilbert_keys


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_groups_equal_brute_force(spark):
    rng = np.random.default_rng(3)

    def text(n):
        return " ".join(f"w{i}" for i in rng.permutation(5000)[:n])

    base, rows = text(150), []
    for i in range(60):  # near copies of one text, each with a word of its own
        words = base.split()
        words[int(rng.integers(150))] = f"own{i}"
        rows.append(" ".join(words))
    rows += [base] * 5 + [text(80) for _ in range(60)] + ["only three words", "Only three, words!", None, "", "...", "one"]
    for _ in range(10):  # pairs on both sides of the threshold
        words = text(100).split()
        rows += [" ".join(words), " ".join(words[: int(rng.integers(80, 100))] + text(5).split())]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    root = list(range(len(rows)))
    sets = [shingles(t.replace(",", "").replace("!", "") if t else t) for t in rows]
    for i, j in itertools.combinations(range(len(rows)), 2):
        if sets[i] and rows[i] != "..." and rows[j] != "..." and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            old, new = max(root[i], root[j]), min(root[i], root[j])
            root = [new if r == old else r for r in root]
    want = {(i, r) for i, r in enumerate(root) if i != r}
    assert {tuple(r) for r in near_duplicates.duplicate_groups(df).collect()} == want
    # repeated rows, copies without an id, an id that stands for two texts, and texts of which none has an id
    odd = [*enumerate(rows[:3]), (None, rows[0]), (None, rows[1]), (200, "a second text under one id"), (200, "and a third"), (None, "no id"), (None, "No id!")]
    clashing = df.unionAll(spark.createDataFrame(odd, df.schema)).selectExpr("*", "1 as id", "2 as node", "3 as `repeat`")
    kept = near_duplicates.drop_near_duplicates(clashing)
    assert kept.columns == clashing.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted([*set(root), 200, 200])
    assert [r.text.lower().strip("!") for r in kept.where("doc_id is null").collect()] == ["no id"]
    assert near_duplicates.duplicate_groups(df.limit(0)).count() == 0


def test_pairs_among_strangers_with_a_common_passage(spark):
    rng = np.random.default_rng(12)
    passage, rows = " ".join(f"p{i}" for i in range(100)), []
    for i in range(1500):  # any two are 0.77 alike
        rows.append(f"{passage} " + " ".join(f"w{j}" for j in rng.integers(0, 10**9, 14)))
    for i in range(40):  # copies with other last words, 0.81 to 0.87 alike
        words = rows[i * 30].split()
        kept = 103 + i % 5
        rows.append(" ".join(words[:kept] + [f"v{i}x{j}" for j in range(114 - kept)]))
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {tuple(r) for r in near_duplicates.duplicate_groups(df).collect()}
    assert found == {(1500 + i, i * 30) for i in range(40)}


def test_near_copies_that_miss_their_head(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_ROWS", 30)  # several blocks
    rng = np.random.default_rng(8)
    base, rows = [f"b{i}" for i in range(150)], []
    for i in range(240):  # most are 0.6 to 0.8 alike; every fourth has a twin with one more change
        words = list(base)
        for at in rng.integers(0, 150, 5):
            words[at] = f"own{i}x{at}"
        rows.append(words)
        if i % 4 == 0:
            rows.append([*words[:75], f"twin{i}", *words[76:]])
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(rows)], "doc_id long, text string")
    sets = [shingles(" ".join(w)) for w in rows]
    links = [(i, j) for i, j in itertools.combinations(range(len(rows)), 2) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    root = list(range(len(rows)))
    for i, j in links:
        old, new = max(root[i], root[j]), min(root[i], root[j])
        root = [new if r == old else r for r in root]
    assert {tuple(r) for r in near_duplicates.duplicate_groups(df).collect()} == {(i, r) for i, r in enumerate(root) if i != r}
    assert len(links) >= 60 and len(set(root)) > 50


def test_signature_estimates_weighted_similarity():
    a = (np.arange(0, 100, dtype=np.uint64), np.ones(100))
    b = (np.arange(20, 120, dtype=np.uint64), np.where(np.arange(20, 120) < 60, 3.0, 1.0))
    doc = np.repeat([0, 1], 100)
    signed = near_duplicates.signatures(doc, np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]), 2, 4096)
    x = {int(k): w for k, w in zip(*a, strict=True)}
    y = {int(k): w for k, w in zip(*b, strict=True)}
    exact = sum(1 / sum(max(x.get(e, 0) / x[d], y.get(e, 0) / y[d]) for e in {**x, **y}) for d in x if d in y)
    assert near_duplicates._similarity(a, b) == pytest.approx(exact)
    assert (signed[0] == signed[1]).mean() == pytest.approx(exact, abs=0.04)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (159, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in [*range(101, 160), 200]}


def test_mix_meets_targets(spark):
    rng = np.random.default_rng(4)
    sources = ["a", "b", "c", None]
    rows = [(i, " ".join("w" * int(rng.integers(0, 40))), sources[min(int(rng.integers(0, 9)), 3)]) for i in range(400)] + [(400, None, "a"), (401, "x", "é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = mixing.document_sizes(docs, 1)
    weights = mixing.cycled_weights(sizes, (5.0, 2.0, 1.0))
    plan = {r.source: r for r in mixing.plan_mix(sizes, weights).collect()}

    size = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in {r[2] for r in rows}}
    weight = dict(zip(sorted(filter(None, size)) + [None], itertools.cycle((5, 2, 1))))
    level, free, left = 0.0, set(size), float(sum(size.values()))
    while True:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 3 * size[s]}
        if not full:
            break
        free, left = free - full, left - sum(3 * size[s] for s in full)
    for s in size:
        assert plan[s].target == pytest.approx(weight[s] * level if s in free else 3 * size[s])
    taken = mixing._with(sizes, mixing.plan_mix(sizes, weights)).select("source", "size", mixing.taken_words().alias("taken")).collect()
    assert all(r.taken <= 3 * r["size"] for r in taken)
    for s in size:
        assert sum(r.taken for r in taken if r.source == s) == pytest.approx(plan[s].target, abs=1)
    clashing = docs.selectExpr("*", "1 as place", "2 as whole", "3 as row")
    mixed = mixing.mix_documents(clashing)
    assert mixed.columns == clashing.columns and sorted(mixed.collect()) == sorted(mixing.mix_documents(clashing).collect())
    assert mixing.mix_documents(clashing.limit(0)).count() == 0


def test_target_just_below_a_whole_pass(spark):
    sizes = spark.createDataFrame([("a", 100, i * 2**58, i) for i in range(10)] + [("b", 1001, 5, 10)], "source string, size long, place long, doc_id long")
    weights = spark.createDataFrame([("a", 999.7), ("b", 1001.3)], "source string, weight double")
    plan = {r.source: r for r in mixing.plan_mix(sizes, weights).collect()}
    assert plan["a"].target == pytest.approx(999.7)
    assert (plan["a"].whole, plan["a"].stop, plan["a"].rest) in {(1, 0, 0), (1, -1, 0)}


def test_jump_hash_moves_only_into_new_shard(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000)
    for n in (1, 7, 24):
        old, new = sharding.jump_hash(keys, n), sharding.jump_hash(keys, n + 1)
        assert set(new[new != old]) <= {n} and np.bincount(old, minlength=n).min() > 0.8 * len(keys) / n
        assert (new != old).mean() == pytest.approx(1 / (n + 1), abs=0.02)
    rows = spark.range(3000).selectExpr("if(id % 100 = 0, null, id) as doc_id", "id as shard", "1 as slot")
    placed = sharding.assign_shards(rows, 5).collect()
    assert len(placed) == 3000 and len({r.shard for r in placed if r.row.doc_id is None}) == 1
    for shard in range(5):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(rows.limit(0), 5).count() == 0


def test_written_shards_hold_every_row(spark, scratch_dir):
    sharding.write_shards(spark.range(500).withColumnRenamed("id", "doc_id"), f"{scratch_dir}/shards", 4)
    assert len(os.listdir(f"{scratch_dir}/shards")) >= 4
    assert spark.read.parquet(f"{scratch_dir}/shards").select("doc_id").distinct().count() == 500


URLS = [
    "http://Example.ORG/es/x?q", "https://a.b.example.org/en/12", "http://example.org/en/2", "http://org/", "http://org", "x.org/es/",
    None, "", "ftp://user@x.com/de/a#b", "http://x.com/fr/é", "http://notexample.org/es/", "http://example.org-x.com/de/", "http://example.org:80/es/",
    "see http://a.com/de/?u=http://b.org/", "http://.org/", "http://a..org/x", "http://" + "a." * 300 + "com/de/" + "x/" * 3000,
] * 3


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_urls_equal_rule_by_rule_check(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        urls = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
        found = url_rules.judge_urls(urls, url_rules.rule_table(spark, url_rules.DEFAULT_RULES)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(URLS)
    for r in found:
        rest = (URLS[r.row] or "").partition("://")[2]
        host = rest.split("/")[0].split("?")[0].split("#")[0]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        host = host.lower()
        fits = [
            (len(rule), rule, verdict) for verdict, rule in url_rules.DEFAULT_RULES
            if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/") :])
        ]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(6)
    vectors = [v.tolist() for v in rng.normal(size=(3000, 16))]
    vectors[10] = vectors[20] = vectors[30] = vectors[0]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id % 50 = 0")).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        mine = sorted((r for r in found if r.query == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5] and all(r.id != q for r in mine)
        assert [r.score for r in mine] == pytest.approx([unit[q] @ unit[r.id] for r in mine])
        near = unit @ unit[q]
        near[q] = -2
        hits += len({r.id for r in mine} & set(np.argsort(-near)[:5].tolist()))
    assert hits >= 0.9 * 60 * 5
    assert [r.id for r in sorted(found, key=lambda r: r.rank) if r.query == 0][:3] == [10, 20, 30]
    few = df.where("vec_id < 3")
    assert neighbours.nearest(few, few).count() == 6
    assert neighbours.nearest(df.limit(0), df.limit(0)).count() == 0


def test_recall_in_a_dense_cluster(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(12_000, 16))
    vectors[::3] = vectors[0] + 0.001 * rng.normal(size=(4000, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(df, df.where("vec_id % 90 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = asked = 0
    for q in range(0, 12_000, 90):
        near = unit @ unit[q]
        near[q] = -2
        hits += len({r.id for r in found if r.query == q} & set(np.argsort(-near)[:5].tolist()))
        asked += 5
    assert hits >= 0.98 * asked


def test_quality_held_out_accuracy(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(600):  # made-up texts: poor ones repeat themselves, toxic ones hold a certain word
        kind = i % 3
        words = [f"w{j}" for j in rng.integers(0, 300, 60)]
        words = words[:4] * 15 if kind == 1 else words + ["badword"] if kind == 2 else words
        rows.append((i, " ".join(words), "s", None, int(kind == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, good int")
    models, views = quality.co_train(df, df.where("doc_id % 5 > 0").select("doc_id", F.col("good").alias("quality")))
    found = {r.doc_id: r.quality for r in quality.score_quality(df, models).collect()}
    assert found == {r.doc_id: r.quality for r in quality.score_views(views, models).collect()}
    held = [r for r in rows if r[0] % 5 == 0]
    assert np.mean([(found[r[0]] >= 0.5) == r[4] for r in held]) >= 0.9
    odd = spark.createDataFrame([(1, None, None, None), (1, "", "a", "b"), (None, "x" * 99_999, "a", "b")], df.select("doc_id", "text", "source", "lang").schema)
    assert all(0 <= r.quality <= 1 for r in quality.score_quality(odd, models).collect())
    unlabelled, views = quality.co_train(odd, df.selectExpr("doc_id", "good quality", "good clean").limit(0), telling=("clean",))
    assert {(r.quality, r.clean) for r in quality.score_views(views, unlabelled).collect()} == {(0.5, 0.5)}


def test_quality_learns_words_that_no_labelled_document_has(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(1500):  # made-up pages: their source tells good from poor; only unlabelled ones say fresh or stale
        good, labelled = i % 2, i < 300
        words = [f"w{j}" for j in rng.integers(0, 50, 20)] + ["fine" if good else "awful"] * (i % 3 > 0)
        rows.append((i, " ".join(words if labelled else [*words, "fresh" if good else "stale"]), "ab"[good], "en"))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = df.where("doc_id < 300").selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    asked = spark.createDataFrame([(0, "w1 w2 stale", "new", "en"), (1, "w1 w2 fresh", "new", "en")], df.schema)
    poor, good = (r.quality for r in quality.score_quality(asked, quality.co_train(df, labels)[0]).orderBy("doc_id").collect())
    alone = [r.quality for r in quality.score_quality(asked, quality.co_train(df, labels, rounds=0)[0]).orderBy("doc_id").collect()]
    assert good - poor > 0.05 and good - poor > alone[1] - alone[0] + 0.05


def test_page_features_ignore_slices():
    texts = pa.array(["one two", "", None, "Three THREE 3"])
    assert quality._page(texts, pa.array(["a", None, "b c", ""])).count == 4


def test_pipeline_on_small_and_odd_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        result = corpus_pipeline.run(spark, folder)
        assert result.columns == [*docs.columns, "shard", "slot"]
        assert 0 < result.select("doc_id").distinct().count() < docs.count()


def run_pipeline(spark, folder, rows, schema):
    """The pipeline's result over made-up documents, without benchmark items among them."""
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", "who asks " * 12)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def distinct_text(k):
    return " ".join(f"w{k}x{i}" for i in range(40))


def test_pipeline_keeps_extra_columns_and_every_distinct_text(spark, scratch_dir):
    ids = [None, None, None, 7, 7, 7, *range(8, 60)]
    rows = [(i, distinct_text(k), "en", "s", 1, k, "x", "y") for k, i in enumerate(ids)]
    rows += [rows[0], rows[3], (99, distinct_text(3), "en", "s", 1, 0, "x", "y"), (100, None, None, "s", 1, 0, "x", "y"), (101, "...", "en", None, 1, 0, "x", "y")]
    rows += [(102, "who asks " * 12, "en", "s", 1, 0, "x", "y")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, shard long, `a name` string, row string"
    result = run_pipeline(spark, scratch_dir, rows, schema)
    assert result.columns == ["doc_id", "text", "lang", "source", "n_chars", "a name", "row", "shard", "slot"]
    found = result.collect()
    assert sorted(r.text for r in found) == sorted({distinct_text(k) for k in range(len(ids))})
    assert all(0 <= r.shard < corpus_pipeline.SHARDS and r["a name"] == "x" for r in found)


@pytest.mark.parametrize("rows", [[], [(i, distinct_text(i), None, "s", 1) for i in range(50)]])
def test_pipeline_without_rows_or_known_languages(spark, scratch_dir, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    assert run_pipeline(spark, scratch_dir, rows, schema).count() == len(rows)


def test_mix_meets_targets_without_ids(spark):
    rows = [(None if i % 2 else i, " ".join(f"w{i}" for _ in range(20)), "a" if i % 5 else "b") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = mixing.document_sizes(docs, 7)
    plan = mixing.plan_mix(sizes, mixing.cycled_weights(sizes, (1.0, 1.0)))
    taken = mixing._with(sizes, plan).groupBy("source", "target").agg({"*": "count"}).collect()
    words = {r.source: r.words for r in mixing.mix_documents(docs, (1.0, 1.0)).groupBy("source").agg(mixing.F.sum(mixing.word_count("text")).alias("words")).collect()}
    assert len(taken) == 2 and all(words[r.source] == pytest.approx(r.target, abs=20) for r in taken)


def test_slots_of_equal_ids_do_not_change(spark):
    rows = spark.createDataFrame([(1, f"t{i}") for i in range(200)], "doc_id long, text string")
    first, second = (
        sorted((r.slot, r.row.text) for r in sharding.assign_shards(df, 3).collect()) for df in (rows.repartition(2), rows.repartition(9))
    )
    assert first == second
