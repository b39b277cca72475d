"""Exact copies, periodic runs and the Merkle manifest against plain Python versions. All texts are made up."""

import collections
import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from llm import exact_copies, manifest, periodic_runs

SPACE = r"[\x20\x09-\x0D]+"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def copies_by_hand(rows):
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[sha(re.sub(SPACE, " ", text or ""))].append(doc_id)
    out = []
    for digest, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        out += [(i, keep, len(ids), digest) for i in ids]
    return sorted(out, key=repr), len(groups)


def test_copies_equal_plain_version(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "FREQUENT", 8)  # so that a few rows make a text frequent
    rows = [(i, "said  by many") for i in range(60)] + [(100 + i, "said\tby many") for i in range(40)]
    rows += [(200 + i, f"text {i % 30}") for i in range(70)] + [(None, "text 1"), (None, "alone"), (None, "alone")]
    rows += [(5, "said by many"), (7, None), (8, ""), (9, " "), (10, "a b"), (11, "a b"), (12, " a b"), (13, "x " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    want, groups = copies_by_hand(rows)
    got = exact_copies.label_copies(docs).collect()
    assert sorted(((r.id, r.keep_id, r.group_size, r.digest) for r in got), key=repr) == want
    kept = [r for r in got if r.kept]
    assert len(kept) == groups == len({r.digest for r in kept}) and all(r.id == r.keep_id for r in kept)


def test_dropping_copies_keeps_whole_rows(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "FREQUENT", 8)
    rows = [(i, "many", "a", i) for i in range(50)] + [(i, f"t{i % 20}", "b", i) for i in range(50, 90)] + [(None, "many", None, 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, first long")  # names that clash with the operator's own
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect())) == sorted([rows[0], *rows[50:70]])
    assert exact_copies.drop_copies(docs.limit(0)).count() == 0 == exact_copies.label_copies(docs.limit(0)).count()


def runs_by_hand(words, min_words, repeats):
    found = {}
    for period in range(1, len(words)):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(min_words, repeats * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_text(rng):
    letters = "abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 26])]
    words = rng.choices(letters, k=rng.randint(0, 50))
    for _ in range(rng.randint(0, 3)):
        words += rng.choices(letters, k=rng.randint(1, 6)) * rng.randint(1, 7)
    return words * rng.randint(1, 2)


@pytest.mark.parametrize("limits", [(6, 4), (1, 3), (12, 5)])
def test_runs_equal_plain_version(limits):
    rng = random.Random(11)
    texts = [periodic_text(rng) for _ in range(400)]
    got = [sorted(r) for _, _, runs in periodic_runs._documents(pa.array([" ".join(t) for t in texts]), *limits) for r in runs]
    assert got == [runs_by_hand(t, *limits) for t in texts]
    assert sum(map(len, got)) > 100


def test_runs_of_odd_texts(spark):
    long = "go on " * 60_000
    rows = [(1, None), (2, ""), (None, "\t\n"), (4, "no no no no no no yes"), (4, "no no no no no no yes"), (5, "No no no no no no"), (6, "é é " * 6), (7, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: ([tuple(x) for x in r.runs], r.words, r.collapsed) for r in periodic_runs.periodic_runs(docs).collect()}
    assert got[1] == got[2] == got[None] == ([], 0, "")
    assert got[4] == ([(0, 6, 1)], 7, "no yes")
    assert got[5] == ([], 6, "No no no no no no")
    assert got[6] == ([(0, 6, 1)], 6, "é é")
    assert got[7] == ([(0, 120_000, 2)], 120_000, "go on")
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert tuple(report[7])[1:6] == (1, 0, 120_000, 2, 60_000_000)
    assert tuple(report[1])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert report[4].runs_sha256 == sha("0,6,1\n") and report[4].collapsed_sha256 == sha("no yes")
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def record(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_by_hand(nodes):
    """(root, proofs): for each node the (place, family) it meets on its way up."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        families = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for i, members in enumerate(below):
            for leaf in members:
                proofs[leaf].append((i % 8, families[i // 8]))
        nodes = [sha("".join(f)) for f in families]
        below = [sum(below[i : i + 8], []) for i in range(0, len(below), 8)]
    return nodes[0], proofs


def manifest_by_hand(rows, claims):
    branches = sorted({r[1] for r in rows}, key=lambda b: (b is not None, (b or "").encode()))
    trees = {}
    for b in branches:
        held = sorted((r[0] is not None, r[0] or 0, record(*r), claims[r]) for r in rows if r[1] == b)
        trees[b] = held, *tree_by_hand([h[2] for h in held])
    root, upper = tree_by_hand([trees[b][1] for b in branches])
    out = []
    for b, above in zip(branches, upper, strict=True):
        held, subroot, proofs = trees[b]
        for (_, _, leaf, folded), proof in zip(held, proofs, strict=True):
            for place, family in proof + above:
                folded = sha("".join(family[:place] + [folded] + family[place + 1 :]))
            siblings = "".join("".join(f[:k] + f[k + 1 :]) for k, f in proof + above)
            out.append((leaf, subroot, root, siblings, folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize("branches", [["en"], ["en", None, "de", "Zz", "é", "lone"] + [f"b{i}" for i in range(9)]])
def test_manifest_equals_plain_version(spark, branches):
    rng = random.Random(2)
    rows = [(i, "en" if i % 3 else rng.choice(branches[:-1] or branches), f"text {i}") for i in range(700)]
    rows += [(None, "en", "a"), (None, "en", None), (3, "en", "again"), (1000, branches[-1], "")]
    claims = {r: record(*r) if i % 4 else record(r[0], r[1], "changed") for i, r in enumerate(rows)}
    docs = spark.createDataFrame([(*r, claims[r]) for r in rows], "doc_id long, lang string, text string, claim string").repartition(7)
    digest = manifest.record_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    built = manifest.build_manifest(docs, digest, "lang", "doc_id", F.col("claim"))
    assert sorted(tuple(r)[1:] for r in manifest.verify(built).collect()) == manifest_by_hand(rows, claims)


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "en", None)], "doc_id long, lang string, claim string")
    digest = manifest.record_digest(F.col("doc_id"))
    (only,) = manifest.verify(manifest.build_manifest(docs, digest, "lang", "doc_id")).collect()
    assert only.verified and only.proof == "" and only.leaf == only.subroot == only.root == sha("1:1")
    (only,) = manifest.verify(manifest.build_manifest(docs, digest, "lang", "doc_id", F.col("claim"))).collect()
    assert not only.verified and only.folded is None
    empty = manifest.build_manifest(docs.limit(0), digest, "lang", "doc_id")
    assert empty.root is None and manifest.verify(empty).count() == 0
