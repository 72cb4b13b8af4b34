"""Divergence, whitening and signature duplicates against brute-force versions on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from feedlens.llm import divergence, signatures, whitening

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def divergence_by_counting(rows, least, top):
    found, counts, in_docs = [], defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    for lang, docs in in_docs.items():
        vocabulary = [t for t, n in docs.items() if n >= least]
        own = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(c):
            total = sum(c[t] for t in vocabulary) + len(vocabulary)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in vocabulary}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = sorted((-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in vocabulary), o.encode()) for o in own if o != s)
            terms = sorted((-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in vocabulary if own[s][t] and p[s][t] > q[t])
            for part, items in (("pair", pairs), ("term", terms[:top])):
                found += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [128, 2])
def test_divergence_equals_counting(spark, monkeypatch, tile):
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile)
    r = random.Random(5)
    pool = [f"{a}{b}" for a in ("Stone", "éclair", "river", "ß", "x") for b in ("", "s", "Ω", "'s", " 7 b")]
    rows = [(" ".join(r.choices(pool, k=r.randint(0, 60))), r.choice(["en", "de", None]), r.choice(["a", "b", "c", "é", "", None])) for _ in range(80)]
    rows += [(None, "en", "silent"), ("", "fr", "one"), ("word", "fr", "two"), (None, None, None)] + rows[:3]
    docs = spark.createDataFrame([(*row, i, 0) for i, row in enumerate(rows)], "text string, lang string, source string, value int, rank int")
    found = divergence.source_divergence(docs, top_terms=9)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == divergence_by_counting(rows, 3, 9)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [2, 900, 2**45])
def test_cross_products_are_exact(size):
    x = np.random.default_rng(size).integers(0, size, (150, 4))
    assert (whitening.cross_products(x) == x.astype(object).T @ x.astype(object)).all()


def test_whitening_equals_direct_arithmetic(spark):
    r = np.random.default_rng(2)
    good = (r.normal(size=(300, 5)) @ r.normal(size=(5, 5)) + 3).astype(np.float32).astype(float).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf, 0.0, 0.0, 0.0, 0.0], [1.0, 2.0]]
    good.append(good[0])
    rows = [(i, v, 0) for i, v in enumerate(good + odd)]
    found = whitening.whitened_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int")).toPandas()
    n, x = len(good), np.array([[math.floor(1024 * c) + 100000 for c in v] for v in good], object)
    centred = n * x - x.sum(axis=0)
    variances = np.linalg.eigvalsh((centred / n).astype(float).T @ (centred / n).astype(float) / n)[::-1]
    white = found.pivot(index="vec_id", columns="component", values="whitened").sort_index()
    assert white.shape == (n, 5) and white.index.tolist() == list(range(n)) and set(found.n) == {n}
    assert np.abs(white.T @ white / n - np.eye(5)).max().max() < 1e-9 and found.identity_error.max() < 1e-9
    assert found.set_index("vec_id").deviation[[0, 7]].groupby(level=0).first().tolist() == [(centred[i] ** 2).sum() for i in (0, 7)]
    assert np.allclose(found.groupby("component").explained.first(), variances / variances.sum())
    # distances between whitened rows don't depend on the axes' signs
    assert np.isclose(((white.loc[1] - white.loc[2]) ** 2).sum(), ((d := (x[1] - x[2]).astype(float)) @ np.linalg.inv(np.cov(x.T.astype(float), bias=True)) @ d))


def test_whitening_without_variance_has_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]):
        assert whitening.whitened_embeddings(spark.createDataFrame(rows, schema)).count() == 0


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)} if len(words) > 3 else {tuple(words)} if words else set()


@pytest.mark.parametrize("block", [2000, 7])
def test_signature_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(signatures, "BLOCK_SETS", block)
    r = random.Random(8)
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "\x0bone two", "long " * 30_000]
    for size in (12, 80, 200):
        base = [f"w{r.randint(0, 5000)}" for _ in range(size)]
        for copy in range(40):
            text = base.copy()
            for _ in range(r.randint(0, size // 12)):
                text[r.randrange(size)] = f"x{r.randint(0, 5000)}"
            texts.append((" " if copy % 2 else "\n").join(text))
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    found = {row.doc_id: row for row in signatures.similar_documents(docs).collect()}
    sets, least = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0 and least[a] != least[b]:
            low, high = sorted((least[a], least[b]))
            least = [low if x == high else x for x in least]
    assert [tuple(found[i]) for i in range(len(texts))] == [(i, len(sets[i]), least[i], least[i] == i) for i in range(len(texts))]


def test_signature_groups_of_odd_rows(spark):
    rows = [(3, "one two three four five"), (3, "other words stand in this row"), (None, "one two three four five"), (None, "alone at last, all of it"),
            (None, None), (5, "other words stand in this row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in signatures.similar_documents(docs).collect())
    assert found == sorted([("3", 2, "3", True), ("3", 3, "3", True), ("None", 2, "3", False), ("None", 3, "None", True), ("None", 0, "None", True), ("5", 3, "3", False)])
    assert signatures.similar_documents(docs.limit(0)).count() == 0
