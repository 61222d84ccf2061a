"""Approximate search, periodic runs and spelling variants against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm.approximate_search import nearest_found, rotated
from ledgerline.llm.periodic_runs import Catchers, periodic_runs
from ledgerline.llm.spelling import Acceptor, spelling_variants

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VECTORS = "vec_id long, vec array<double>, score string, rank int"


# ---------------------------------------------------------------- approximate search


def brute_nearest(rows, k):
    valid = {i: np.array(v, float) for i, v, *_ in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q in valid:
        others = [(-float(valid[q] @ x), i) for i, x in valid.items() if i != q and len(x) == len(valid[q])]
        out[q] = sorted(others)[:k]
    return out


def test_rotation_keeps_inner_products():
    x = np.random.default_rng(0).normal(size=(20, 11))
    turned = rotated(x, 3)
    assert turned.shape == (20, 16) and np.allclose(turned @ turned.T, x @ x.T)


def test_most_neighbours_are_found(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, size=(3000, 1))  # lengths differ
    rows = [(i, v.tolist(), "s", 0) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(5)
    expected = brute_nearest(rows, 20)
    got = {}
    for r in nearest_found(vectors, vectors.where("vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, []).append((r.rank, -r.score, r.vec_id))
    assert got.keys() == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        found.sort()
        assert [rank for rank, *_ in found] == list(range(1, 21))
        assert [f[1:] for f in found] == sorted(f[1:] for f in found)
        scores = dict((i, s) for s, i in brute_nearest([rows[q]] + [rows[i] for *_, i in found], 20)[q])
        assert all(s == pytest.approx(scores[i], abs=1e-12) for _, s, i in found)
        hits += len({i for *_, i in found} & {i for _, i in expected[q]})
    assert hits / (150 * 20) >= 0.9


def test_few_vectors_copies_and_odd_rows(spark):
    nan = float("nan")
    rows = [(i, [1.0, 0.0, 0.5], "s", 0) for i in range(40)]  # forty copies
    rows += [(50, [0.0, 2.0, 0.0], "s", 0), (51, [-1.0, 0.1, 0.0], None, None), (50, [0.0, 2.0, 0.0], "s", 0)]
    rows += [(60, None, "s", 0), (61, [], "s", 0), (62, [0.0, 0.0, 0.0], "s", 0), (63, [nan, 1.0, 0.0], "s", 0)]
    rows += [(64, [None, 1.0, 0.0], "s", 0), (None, [9.0, 9.0, 9.0], "s", 0), (70, [1.0, 1.0], "s", 0), (71, [2.0, 1.0], "s", 0)]
    vectors = spark.createDataFrame(rows, VECTORS)
    got = {}
    for r in nearest_found(vectors, vectors, k=5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert got == {q: found for q, found in brute_nearest(rows, 5).items()}
    assert nearest_found(vectors.limit(0), vectors.limit(0)).count() == 0


# ---------------------------------------------------------------- periodic runs


def brute_runs(w):
    found = {}
    for p in range(1, len(w) // 2 + 1):
        i = 0
        while i + p < len(w):
            start = i
            while i + p < len(w) and w[i] == w[i + p]:
                i += 1
            if i - start >= p:
                found.setdefault((start, i + p), p)
            i += 1
    return sorted(((s, e, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def test_catchers_find_runs_while_words_arrive():
    rng = random.Random(1)
    for _ in range(400):
        letters = rng.randint(1, 4)
        w = ([rng.randrange(letters) for _ in range(rng.randint(1, 25))] * rng.randint(1, 5))[:70]
        if rng.random() < 0.3:
            w[rng.randrange(len(w))] = 9
        catchers, at = Catchers(), 0
        while at < len(w):
            before, step = set(brute_runs(w[:at])), rng.randint(1, 9)
            new = {tuple(r) for r in catchers.append(np.array(w[at : at + step])).tolist()}
            at += step
            now = brute_runs(w[:at])
            assert [tuple(r) for r in catchers.runs().tolist()] == now
            assert set(now) - before <= new


def test_runs_of_documents(spark, odd_docs, no_docs):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 60))) for _ in range(80)]
    texts += ["x " + "la " * 40 + "end", "one two three four five six\n" * 3, "word " * 20_000]
    rows = [(1000 + i, t, None, None, i, None) for i, t in enumerate(texts)]
    docs = odd_docs.unionByName(spark.createDataFrame(rows, odd_docs.schema))
    got = Counter((r.doc_id, tuple((x.start, x.length, x.period) for x in r.runs), r.collapsed) for r in periodic_runs(docs).collect())
    expected = Counter()
    for d in docs.collect():
        w = WORD.findall(d.text or "")
        if len(w) > 5_000:  # too long for brute force: one word repeated, or words that never repeat long
            runs = [(0, len(w), 1)] if len(set(w)) == 1 else []
        else:
            runs = [r for r in brute_runs(w) if r[1] - r[0] >= 12]
        gone = {i for s, e, p in runs for i in range(s + p, e)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        expected[d.doc_id, tuple((s, e - s, p) for s, e, p in runs), kept] += 1
    assert got == expected
    assert periodic_runs(no_docs).count() == 0


# ---------------------------------------------------------------- spelling variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def test_acceptor_pairs():
    rng = random.Random(2)
    for _ in range(500):
        words = {"".join(rng.choice("abc") for _ in range(rng.randint(0, 6))) for _ in range(rng.randint(0, 15))}
        assert Acceptor(list(words)).one_edit_pairs() == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_equal_ends_share_states():
    assert len({id(e) for e in Acceptor(["walking", "talking"]).edges}) < 16
    a = Acceptor(["walking", "talking"])
    assert a.edges[0]["w"] == a.edges[0]["t"]


def test_variants(spark, no_docs):
    rng = random.Random(4)
    stems = ["".join(rng.choice("abcdé") for _ in range(rng.randint(5, 9))) for _ in range(60)]
    words = []
    for s in stems:  # made-up misspellings, some of them misspelt again
        once = s[:2] + "x" + s[3:]
        twice = once[:-1]
        words += [s] * rng.choice([5, 30, 150]) + [once] * rng.choice([1, 5, 6, 30]) + [twice.upper()] * rng.choice([1, 5, 6])
    words += ["y" * 5_000] * 5
    rng.shuffle(words)
    texts = [" 7 ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "- 12 -"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)

    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    number = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 6)
    number = {w: n for w, n in number.items() if n >= 5}
    form, near_count = {}, {}
    for w, n in number.items():
        near = [v for v in number if v != w and abs(len(v) - len(w)) < 2 and one_edit(v, w)]
        near_count[w] = len(near)
        best = min(near, key=lambda v: (-number[v], v), default=None)
        form[w] = best if best and number[best] >= 5 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    got = {r.word: r[1:] for r in spelling_variants(docs).collect()}
    assert got == {w: (n, near_count[w], form[w], number.get(form[w]), root(w)) for w, n in number.items()}
    assert any(form[w] and form[form[w]] for w in number)  # a chain was followed
    assert spelling_variants(no_docs).count() == 0
