"""Whitening, exact product search and source divergence against plain Python, on small rows made here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from entityflow.llm import divergence, inner_products, whitening

VECTORS = "vec_id long, embedding array<float>, score double, rank string, n int"
NAN = float("nan")


def rows_of(vectors, start=0):
    return [(start + k, [float(x) for x in v], 1.0, "kept", 7) for k, v in enumerate(vectors)]


#: Missing, empty, incomplete, endless and shorter vectors.
ODD = [(900, None), (901, []), (902, [1.0, None, 2.0]), (903, [1.0, NAN, 0.0]), (904, [1.0, float("inf"), 0.0]), (905, [1.0, 2.0])]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    plain = rng.normal(size=(700, 3)) @ np.array([[0.4, 0.1, 0], [0, 0.2, 0.1], [0, 0, 0.05]])
    rows = rows_of(plain) + rows_of([[0.5, -0.25, 0.125]] * 60, 1000) + rows_of([[0, 0, 0]], 2000)
    return spark.createDataFrame(rows + [(i, v, None, None, None) for i, v in ODD], VECTORS).repartition(5)


def usable(table):
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    return [(i, v) for i, v in rows if v and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]


def test_shared_bits_give_exact_products():
    numbers = np.random.default_rng(1).integers(0, 1 << 13, (1000, 5)).astype(np.uint64)
    found = whitening.cross_products(whitening.bit_planes(numbers, 13))
    assert (found == np.triu(numbers.T @ numbers).astype(np.int64)).all()


def test_whitened_vectors_are_uncorrelated(vectors):
    expected = usable(vectors)
    rows = whitening.whiten(vectors).collect()
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in expected], dtype=object)
    n, sums = len(x), x.sum(0)
    deviation = Counter((i, int(d)) for (i, _), d in zip(expected, ((n * x - sums) ** 2).sum(1), strict=True))
    assert Counter((r.vec_id, int(r.deviation)) for r in rows if r.component == 1) == deviation
    assert len(rows) == 3 * n and {r.n for r in rows} == {n}
    values = np.linalg.eigvalsh(np.cov(x.astype(float).T, bias=True))[::-1]
    assert [next(r.explained for r in rows if r.component == k) for k in (1, 2, 3)] == pytest.approx(values / values.sum(), rel=1e-9)
    by_component = {k: np.array([r.whitened for r in sorted(rows, key=lambda r: (r.vec_id, r.deviation)) if r.component == k]) for k in (1, 2, 3)}
    assert np.cov(np.array([by_component[k] for k in (1, 2, 3)]), bias=True) == pytest.approx(np.eye(3), abs=1e-9)
    assert {r.identity_error for r in rows}.pop() < 1e-9


def test_whitening_where_little_varies(spark, vectors):
    assert whitening.whiten(vectors.limit(0)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(i, v, None, None, None) for i, v in ODD[:5]], VECTORS)).count() == 0
    same = whitening.whiten(spark.createDataFrame(rows_of([[0.5, 1.0]] * 3), VECTORS)).collect()
    assert [(r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(0, None, None, None)] * 6
    line = whitening.whiten(spark.createDataFrame(rows_of([[0.5, 1.0], [0.25, 1.0], [1e30, 1.0]]), VECTORS)).collect()
    assert [r.whitened is None for r in line] == [False, True] * 3


@pytest.mark.parametrize("block_rows", [16_384, 150])
def test_largest_products_match_brute_force(vectors, block_rows):
    found = inner_products.largest_products(vectors, vectors.filter("vec_id % 5 = 0"), block_rows=block_rows).collect()
    whole = {i: np.array([math.floor(256 * c) for c in v]) for i, v in usable(vectors)}
    expected = []
    for q in (i for i in whole if i % 5 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_few_vectors_and_repeated_ids(spark):
    rows = rows_of([[1, 0], [0, 1], [1, 1]]) + rows_of([[5, 5]]) + [(None, [1.0, 1.0], None, None, None)]
    table = spark.createDataFrame(rows, VECTORS)
    found = inner_products.largest_products(table, table, k=5, scale=1).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 1), (0, 2, 1, 0), (1, 1, 2, 1), (1, 2, 0, 0), (2, 1, 0, 1), (2, 2, 1, 1)]
    assert inner_products.largest_products(table.limit(0), table).count() == 0
    assert inner_products.largest_products(table, table.limit(0)).count() == 0


def test_balls_out_of_reach_are_skipped():
    rng = np.random.default_rng(2)
    centres = rng.integers(-900, 900, (16, 8))
    rows = np.repeat(centres, 250, axis=0) + rng.integers(-20, 20, (4000, 8))
    tree = inner_products.BallTree(np.arange(4000), rows, 6)
    queries = rows[::200]
    ids, near, scores = tree.search(np.arange(0, 4000, 200) + 10_000, queries, np.full(20, np.iinfo(np.int64).min), 5)
    products = queries @ rows.T
    for k, q in enumerate(range(0, 4000, 200)):
        best = np.lexsort((np.arange(4000), -products[k]))[:5]
        assert near[ids == q + 10_000].tolist() == best.tolist()
        assert scores[ids == q + 10_000].tolist() == products[k][best].tolist()
    assert tree.visited < 4000 * 20 / 4


def expected_divergence(rows, min_docs, top):
    counts, holders, groups = Counter(), Counter(), set()
    for text, lang, source in ([x or "" for x in r[:3]] for r in rows):
        groups.add((lang, source))
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts.update((lang, source, w) for w in words)
        holders.update((lang, w) for w in set(words))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = sorted(w for (one, w), n in holders.items() if one == lang and n >= min_docs)
        sources = sorted(s for one, s in groups if one == lang)
        held = {s: [counts[lang, s, w] for w in kept] for s in sources}
        shares = lambda ns: [1 + 10**9 * (n + 2) // (sum(ns) + 2 * len(kept)) for n in ns]
        p = {s: shares(held[s]) for s in sources}
        q = shares([sum(ns) for ns in zip(*held.values())])
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(map(far, p[s], p[t])), t.encode(), t) for t in sources if t != s]
            own = [(-far(a, b), w.encode(), w) for w, n, a, b in zip(kept, held[s], p[s], q) if n and a > b]
            out |= {(lang, s, "pair", t, -v, k + 1) for k, (v, _, t) in enumerate(sorted(pairs))}
            out |= {(lang, s, "term", w, -v, k + 1) for k, (v, _, w) in enumerate(sorted(own)[:top])}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_divergence_matches_plain_python(spark, monkeypatch, small):
    if small:  # many parts of the index, and few terms gathered at a time
        monkeypatch.setattr(divergence, "PART_POSTINGS", 1)
        monkeypatch.setattr(divergence, "_GATHERED", 5)
        monkeypatch.setattr(divergence, "_HELD", 10)
    rng = random.Random(8)
    words = ["Ab", "ab", "Éa", "éa", "ñ", "漢字", "🙂", "x-y", "it's", "n0te", "{z}", "q", "wo", "su", "ti", " "]
    rows = [(" ".join(rng.choices(words[rng.randrange(6) :], k=rng.randrange(40))), rng.choice(["en", "EN", None, "de"]), rng.choice(["a", "b", "ß", "", None, "c"])) for _ in range(150)]
    rows += [(None, "en", "nothing"), ("", "en", "nothing"), ("12 34", "xx", "y"), (None, "xx", "z"), ("ab " * 30, "fr", "alone")] + rows[:20]
    docs = spark.createDataFrame([(*r, 1, "kept") for r in rows], "text string, lang string, source string, value int, item string").repartition(4)
    found = divergence.source_divergence(docs, min_docs=5, top_terms=4)
    assert {tuple(r) for r in found.collect()} == expected_divergence(rows, 5, 4)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "_SLICE", 10)
    text = "One twoTWO, three_fourteenth; é x " * 5 + "l" * 40
    slices = [*divergence.terms(text)]
    assert len(slices) > 5
    assert [w.decode() for s in slices for w in s] == ["one", "twotwo", "three", "fourteenth", "é", "x"] * 5 + ["l" * 40]


def test_shares_stay_exact_for_large_counts(spark):
    cases = [(0, 0, 0), (5, 100, 7), (10**12 + 7, 3 * 10**13 + 11, 10**6), (9 * 10**12, 9 * 10**12, 1)]
    got = spark.createDataFrame(cases, "n long, total long, kept long").select(divergence.share(F.col("n"), F.col("total"), F.col("kept")).alias("p"))
    assert [r.p for r in got.collect()] == [1 + 10**9 * (n + 2) // max(1, total + 2 * kept) for n, total, kept in cases]
